"""Test line and passage deduplication against fixed cases and a brute-force reference."""

from random import Random

import pytest
from pyspark.sql import functions as F

from quarterbook.llm.line_dedup import drop_repeated_lines
from quarterbook.llm.spans import remove_spans
from quarterbook.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import mutate_text, documents, make_random_text


def test_keeps_duplicate_line_only_in_last_document(spark, as_if_large):
    shared = "twenty code points é"
    short = "nineteen codepointé"
    accented = "É is not lowered at all"
    repeated = "twice in one text, once in another"
    rows = [
        (1, f"{shared}\n{short}\n\n \t{shared.title()[:-1]}é\r\n{accented}\n"),
        (2, f"{repeated}\n{repeated}\n{short}\n{shared}\n{accented.lower()}"),
        (3, shared),
        (4, f"{shared}\n{short}\n{shared}\n{repeated}\n{accented}"),
    ]
    expected = [
        (1, 6, 2, f"{short}\n\n{accented}\n"),
        (2, 5, 1, f"{repeated}\n{repeated}\n{short}\n{accented.lower()}"),
        (3, 1, 1, ""),
        (4, 5, 0, rows[3][1]),
    ]
    assert_rows(drop_repeated_lines(documents(spark, rows)).drop("text"), expected)


def test_removes_all_passage_occurrences_and_reports_code_point_spans(spark):
    rows = [
        (1, "é🙂 a  b\nc d"),
        (2, "a b c"),
        (3, "A b c"),
        (4, "x x x x y"),
        (5, "b c"),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=3)
    expected = [
        (1, [(1, 4)], [(3, 9)], "é🙂 d", "é🙂 \n d"),
        (2, [(0, 3)], [(0, 5)], "", "\n"),
        (3, [], [], "A b c", "A b c"),
        (4, [(0, 4)], [(0, 7)], "y", "\n y"),
        (5, [], [], "b c", "b c"),
    ]
    remaining_text = remove_spans(F.col("spans"))
    assert_rows(
        deduped_df.select("doc_id", "word_spans", "spans", "kept_text", remaining_text),
        expected,
    )


@pytest.mark.parametrize(("window", "part_words"), [(1, 500), (9, 300), (35, 1000)])
def test_finds_duplicate_passages_across_splits_of_skewed_shards(
    spark, as_if_large, window, part_words
):
    rng = Random(window)
    passage = make_random_text(rng, 150)
    repeated_phrase = make_random_text(rng, 7) + " "
    texts = [mutate_text(rng, passage, rng.randrange(4)) for _ in range(25)]
    for _ in range(40):
        start, end = sorted(rng.sample(range(150), 2))
        texts.append(
            " ".join(
                [
                    make_random_text(rng, 9),
                    *passage.split(" ")[start:end],
                    make_random_text(rng, 9),
                ]
            )
        )
    texts += [repeated_phrase * repeats for repeats in (1, 5, 6, 30)] + [
        "z " * (window + 1),
        "q " * window,
    ]
    texts += [make_random_text(rng, 40, 2) for _ in range(15)]
    rows = list(enumerate(texts))

    deduped_df = remove_repeated_passages(documents(spark, rows), window, part_words)
    actual_df = deduped_df.select("doc_id", "n_words", "n_removed", "kept_text")
    assert_rows(actual_df, brute_force.remove_duplicate_passages(rows, window))
