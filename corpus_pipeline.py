"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the previous stage's output. All stages but the last return only the columns of the documents
table. Null text is treated as empty, and an empty input produces an empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.decontamination import find_contamination
from quarterbook.llm.line_dedup import drop_repeated_lines
from quarterbook.llm.near_duplicates import drop_near_duplicates
from quarterbook.llm.quality_rules import apply_quality_rules
from quarterbook.llm.tables import BENCHMARK, DOCUMENTS
from quarterbook.llm.tokenization import encode_texts, load_tokenizer
from quarterbook.session import build_session, new_work_folder
from quarterbook.sources.tables import read_table, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null or empty text fails as too short."""
    return _select_document_columns(apply_quality_rules(docs).filter("kept"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents and update ``n_chars``.

    Rows with no such lines are unchanged. Rows with only such lines are kept with empty text.
    """
    has_dropped_lines = F.col("n_dropped") > 0
    cleaned_df = drop_repeated_lines(docs).withColumns(
        {
            "text": F.when(has_dropped_lines, F.col("kept_text")).otherwise(
                F.col("text")
            ),
            "n_chars": F.when(has_dropped_lines, F.length("kept_text")).otherwise(
                F.col("n_chars")
            ),
        }
    )
    return _select_document_columns(cleaned_df)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles.

    The lowest id in each cluster is kept. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=5, min_percent=80
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    The whole document is dropped because text around a test question tends to leak the answer.
    """
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, BENCHMARK))
    return _select_document_columns(flagged_df.filter(~F.col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and flag whether they decode to the original text."""
    encoded_df = encode_texts(docs, load_tokenizer(), round_trip=True)
    round_trips = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "n_tokens",
        "token_ids",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokenized result.

    Each stage writes to ``<output_dir>/<stage name>``. ``output_dir`` defaults to a new shared
    work directory.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    output_dir = output_dir or new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*DOCUMENTS.schema.names)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.corpus, options.out)
