"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quarterbook.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.builders import make_arrow_table, make_df

# The most frequent words come first, so sampling from a short prefix produces repetitive text.
WORDS = [
    "a",
    "The",
    "é",
    "b,",
    "ÉCOLE",
    "x\u00a0y",
    "日本",
    "🙂",
    *(f"w{n}rd" for n in range(3000)),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "\x00",
    "\u00a0\u2028\x1c\x85",
    "İß K 🙂\r\n",
]


def make_random_text(rng: Random, num_words: int, vocab_size: int = len(WORDS)) -> str:
    return " ".join(rng.choices(WORDS[:vocab_size], k=num_words))


def mutate_text(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(WORDS)
    return " ".join(words)


def make_sliced_array(texts) -> pa.Array:
    """Return the texts as a slice of a larger Arrow array, as Spark tasks receive them."""
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def write_corpus(output_dir: Path, docs, items, labels) -> str:
    """Write a corpus as Parquet. ``docs`` holds ``(doc_id, text)``; language and source are null."""
    doc_rows = [
        (doc_id, text, None, None, len(text) if text else None) for doc_id, text in docs
    ]
    for table, rows in {DOCUMENTS: doc_rows, BENCHMARK: items, LABELS: labels}.items():
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)
