"""Test BPE against the tokenizers library and the lexicon transducer against its source entries."""

from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.errors import InvalidArgumentError
from quarterbook.llm.lexicon import Lexicon, compile_lexicon
from quarterbook.llm.tokenization import (
    decode_tokens,
    encode_texts,
    find_frequent_words,
    load_tokenizer,
)
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_sliced_array,
    documents,
    make_random_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\x1c\x85'!1²aSé日🙂",
    *"s t re ve m ll d <|endoftext|> <|endof".split(),
    "  ",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=20)


@pytest.fixture(scope="module")
def ours():
    return load_tokenizer()


def make_lexicon(tmp_path, entries) -> Lexicon:
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(tmp_path / "lexicon"))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=12))
def test_split_and_merge_match_reference_tokenizer(ours, library, texts):
    word_indices, words, offsets = ours.split(make_sliced_array(texts))
    token_ids = ours.merge(words).take(word_indices)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert token_ids[start:end].flatten().to_pylist() == library.encode(text).ids


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoinshr", "0123456789", "=-!", " \n", "é日本"]
)
def test_long_word_merge_matches_reference_tokenizer(ours, library, alphabet):
    word = "".join(Random(0).choices(alphabet, k=5000))
    _, words, _ = ours.split(make_sliced_array([word]))
    assert ours.merge(words).to_pylist() == [library.encode(word).ids]


@pytest.mark.parametrize("count", [0, 1, 60])
def test_lexicon_lookup_matches_only_compiled_entries(tmp_path, count):
    rng = Random(count)
    words = [
        bytes(word) for size in range(5) for word in product(b"\x00a\xc3", repeat=size)
    ]
    sampled_words = rng.sample(words, count)
    entries = {
        word: rng.choices(range(3), k=rng.randrange(4)) for word in sampled_words
    }
    hit_mask, token_ids = make_lexicon(tmp_path, entries).look_up(pa.array(words))
    assert list(hit_mask) == [word in entries for word in words]
    assert token_ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_common_suffixes_share_states(tmp_path):
    stems = {b"b": 1, b"t": 2, b"w": 3}
    suffixes = {b"alked": 8, b"alking": 9}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # Expected states: start, four after b/t/w, a, l and k, three after e, i and n, d/g, and end.
    assert make_lexicon(tmp_path, entries).states == 10


@pytest.mark.parametrize("lexicon_words", [0, 50])
def test_lexicon_size_does_not_affect_token_ids(spark, ours, library, lexicon_words):
    rng = Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 2000, 200),
        "a<|endoftext|>'s <|endoftext|>",
        " " * 999,
    ]
    texts += ["a" * 20_001, "".join(rng.choices("etaoin日", k=20_000))]
    encoded_df = encode_texts(documents(spark, enumerate(texts)), ours, lexicon_words)
    actual_df = decode_tokens(encoded_df, ours).select(
        "token_ids", "n_tokens", "decoded_text"
    )
    expected = [
        (ids := library.encode(text or "").ids, len(ids), text or "") for text in texts
    ]
    assert_rows(actual_df, expected)


def test_finds_most_frequent_words_across_documents(spark, ours):
    docs_df = documents(spark, enumerate([" b c a", " c b", " c a once"]))
    assert find_frequent_words(docs_df, ours, 2).to_pylist() == [b" c", b" a"]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, ours, library):
    rng = Random(7)
    sequences = [
        [],
        [50256, 99_999],
        *(rng.choices(range(300), k=9) for _ in range(200)),
    ]
    tokens_df = make_df(
        spark, "token_ids array<int>", zip([*sequences, None, [None, -1, 64]])
    )
    expected = [*library.decode_batch(sequences, skip_special_tokens=False), "", "a"]
    assert_rows(decode_tokens(tokens_df, ours).select("decoded_text"), zip(expected))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InvalidArgumentError, match="byte-level"):
        load_tokenizer("word_bpe_49k.json")
