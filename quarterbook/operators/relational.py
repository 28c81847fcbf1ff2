"""Skew-tolerant joins and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from math import ceil, exp

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.text import ColumnOrName, as_column
from quarterbook.session import SHUFFLE_PARTITIONS, materialize, get_materialized_size

BROADCAST_LIMIT = "spark.quarterbook.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20

# Fraction of rows at which a key counts as hot. The frequent-items sketch tracks 1 / share keys.
HOT_KEY_SHARE = 0.002

# Maximum number of keys to inline in an IN filter, which Parquet can use for data skipping.
FEW_KEYS = 200

# Maximum Bloom filter size in 64-bit words (one row each). Caps its broadcast at 20 MB.
SIEVE_WORDS = 1 << 19

# Target rows per task for in-memory grouping or sorting, and the minimum that justifies a task.
ROWS_PER_TASK = 250_000
MIN_ROWS_PER_TASK = 10_000


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that scales with ``row_count`` to keep partition size bounded."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(ceil(row_count / ROWS_PER_TASK), parallelism, 1)


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by ascending ``order``, nulls last.

    Partial aggregation reduces rows before the shuffle, regardless of key skew. For a
    deterministic result, end ``order`` with every column used downstream.
    """
    first_row = min_struct_by(rows.drop(*keys).columns, order)
    return rows.groupBy(*keys).agg(first_row.alias("best")).select(*keys, "best.*")


def min_struct_by(
    columns: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> Column:
    """Aggregate to a struct of ``columns`` from the row with the lowest ``order``, nulls last."""
    sort_keys = [
        expr for column in map(as_column, order) for expr in (column.isNull(), column)
    ]
    return F.min_by(F.struct(*columns), F.struct(*sort_keys))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    counted_by: str | None = None,
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup table with few rows per key.

    The lookup is materialized and measured first, because Spark's size estimates for aggregated,
    filtered or exploded tables are unreliable. A small lookup is broadcast to avoid shuffling
    ``rows``; otherwise ``salted_join`` is used. ``how`` is inner, left, left_semi or left_anti.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup = materialize(lookup)
    if fits_broadcast_limit(lookup):
        return rows.join(F.broadcast(lookup), join_keys, how)
    return salted_join(rows, lookup, join_keys, how, counted_by)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    counted_by: str | None = None,
) -> DataFrame:
    """Sort-merge join with hot keys salted across partitions and their lookup rows replicated.

    Detecting hot keys requires a scan of the keys in ``rows``, unless ``counted_by`` names a
    lookup column that already holds the row count per key.
    """
    lookup = materialize(lookup)
    key_hash = F.xxhash64(*keys)
    if counted_by:
        most_frequent = lookup.orderBy(F.desc(counted_by)).limit(
            round(1 / HOT_KEY_SHARE)
        )
        hot_keys = [key for (key,) in most_frequent.select(key_hash).collect()]
    else:
        hot_keys = (
            rows.select(key_hash.alias("key"))
            .freqItems(["key"], HOT_KEY_SHARE)
            .first()[0]
        )
    num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    num_salts = F.when(key_hash.isin(hot_keys), num_partitions).otherwise(1)
    salt_col = get_unique_column_name("_salt", rows, lookup)
    # Salt by input partition ID: it separates even identical rows and, unlike a random salt, is
    # stable across task retries.
    salted = rows.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, salt_col], how).drop(salt_col)


def fits_broadcast_limit(materialized: DataFrame) -> bool:
    """Check that a materialized table fits the session's size limit for a task or broadcast."""
    limit = materialized.sparkSession.conf.get(
        BROADCAST_LIMIT, str(DEFAULT_BROADCAST_LIMIT)
    )
    return get_materialized_size(materialized).bytes <= int(limit)


def with_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join optimized for few matching rows, filtering out the rest before any shuffle.

    If the key set is too large to broadcast, only rows that pass its Bloom filter are shuffled.
    """
    keys_df = materialize(keys_df.select(key))
    if not fits_broadcast_limit(keys_df):
        rows = _probe_bloom_filter(rows, _sieve(keys_df, key), key, caught=True)
    elif get_materialized_size(keys_df).rows <= FEW_KEYS:
        return rows.filter(
            F.col(key).isin([value for (value,) in keys_df.dropna().collect()])
        )
    return lookup_join(rows, keys_df, key, "left_semi")


def with_most_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join optimized for rows that mostly match and are too wide to shuffle.

    If the key set is too large to broadcast, build a Bloom filter of the excluded keys and keep
    every row that does not match it. Only the false positives are recovered with a join.
    """
    keys_df = materialize(keys_df.select(key))
    if fits_broadcast_limit(keys_df):
        return lookup_join(rows, keys_df, key, "left_semi")
    exclusion_filter = _sieve(
        rows.select(key).distinct().join(keys_df, key, "left_anti"), key
    )
    false_positives = with_keys(
        rows, _probe_bloom_filter(keys_df, exclusion_filter, key, caught=True), key
    )
    return _probe_bloom_filter(rows, exclusion_filter, key, caught=False).unionByName(
        false_positives
    )


def bloom_filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in ``keys_df`` (null-safe), plus some false positives.

    Only a Bloom filter is stored and broadcast, regardless of key count. The false positive rate
    grows with the number of keys, so callers must follow up with an exact comparison.
    """
    hash_col = get_unique_column_name("_key", rows)
    key_hash = F.xxhash64(*keys)
    bloom_filter = _sieve(keys_df.select(key_hash.alias(hash_col)), hash_col)
    return _probe_bloom_filter(
        rows.withColumn(hash_col, key_hash), bloom_filter, hash_col, caught=True
    ).drop(hash_col)


def estimate_false_positive_rate(key_count: int) -> float:
    """Estimate the false positive rate of ``bloom_filter_by_keys`` for ``key_count`` keys."""
    # Each key sets two bits, and a row passes if both of its bits are set.
    return (1 - exp(-2 * key_count / (64 * SIEVE_WORDS))) ** 2


def _sieve(keys_df: DataFrame, key: str) -> DataFrame:
    word_index, mask = _bloom_index_and_mask(key)
    return materialize(
        keys_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )


def _probe_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key: str, caught: bool
) -> DataFrame:
    (word_index, mask), bloom_col = _bloom_index_and_mask(key), get_unique_column_name(
        "_sieve", rows
    )
    bloom_words = F.broadcast(
        bloom_filter.select(F.struct("word", "bits").alias(bloom_col))
    )
    might_contain = F.col(bloom_col)["bits"].bitwiseAND(mask).eqNullSafe(mask)
    probed = rows.join(bloom_words, word_index == F.col(bloom_col)["word"], "left")
    return probed.filter(might_contain == caught).drop(bloom_col)


def _bloom_index_and_mask(key: str) -> tuple[Column, Column]:
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.hash(F.lit(seed), key)) for seed in range(2)
    )
    return F.pmod(F.xxhash64(key), F.lit(SIEVE_WORDS)), first_bit.bitwiseOR(second_bit)


def get_unique_column_name(name: str, *tables: DataFrame) -> str:
    """Append underscores to ``name`` until it matches no column in ``tables``, ignoring case."""
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_columns_computed_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but keep downstream filters from re-evaluating costly expressions.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    cannot push such a filter below a generator, so the columns go through a one-row ``explode``.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return (
        rows.withColumn("_once", values)
        .withColumn("_once", F.explode(F.array("_once")))
        .withColumns({name: F.col(f"_once.{name}") for name in columns})
        .drop("_once")
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column emitting one row per record. Values are columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))
