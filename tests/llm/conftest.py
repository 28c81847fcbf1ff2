"""Fixtures for synthetic edge-case corpora and the reference tokenizer."""

import os
from random import Random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_text,
    make_random_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write a corpus with nulls in every column, duplicate rows and ids, extreme ids and multi-MB text."""
    rng = Random(0)
    footer = "\nA footer that many texts share. All rights reserved."
    question = make_random_text(rng, 30)
    text_a, text_b, text_c, text_d = (
        make_random_text(rng, 80) + footer for _ in range(4)
    )
    long_text = "\n".join(make_random_text(rng, 30) for _ in range(10_000))
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, ""),
        (22, "ONE"),
        (23, "z" * 100_000),
    ]
    docs += [
        (30, text_a),
        (30, text_a),
        (31, text_b),
        (31, text_c),
        (32, text_c),
        (None, text_d),
        (None, text_d),
    ]
    docs += [
        (None, None),
        (-(2**63), mutate_text(rng, text_b, 1)),
        (2**63 - 1, text_a.upper()),
    ]
    docs += [
        (40, f"{long_text} {question} token=made-up{footer}"),
        (41, long_text[1000:90_000]),
    ]
    items = [
        (1, question),
        (1, question),
        (None, "one"),
        (2, None),
        (3, ""),
        (10, question[20:]),
    ]
    labels = [
        (30, 1, 0),
        (30, 1, 0),
        (31, 0, 1),
        (31, 1, 0),
        (None, 1, 1),
        (32, None, None),
    ]
    labels += [(0, 0, 0), (1, 0, 1), (23, 0, 1), (41, 1, 0), (99, 1, 1)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), docs, items, labels)
