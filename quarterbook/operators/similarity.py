"""Find near-duplicate provider names with an exact Jaccard similarity join on character trigrams.

Uses prefix filtering (Chaudhuri et al. 2006; Wang et al. 2012). With trigrams sorted by ascending
frequency, the first trigram two similar names share lies within a short prefix of both, the second
within a prefix one longer, and so on. Names are therefore compared only within the *bucket* of a
rare trigram. Oversized buckets are split by the next shared trigram, and any that remain oversized
are divided into blocks for separate tasks. Each split multiplies a name's rows, so the last is
deferred until after the shuffle, and each row carries only a trigram prefix and a bitmap signature
of the full set. There are no false negatives, and similarity is computed on full names.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.errors import InvalidArgumentError
from quarterbook.operators.columns import union_by_name
from quarterbook.operators.relational import lookup_join, get_partition_count
from quarterbook.session import materialize

BLOCK_SIZE = 200
MAX_DEPTH = 3

_SIGNATURE_COLUMNS = tuple(f"bits_{word}" for word in range(4))


def find_similar_names(
    providers: DataFrame, threshold: float = 0.8, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return provider pairs whose normalized names have a ``similarity`` of at least ``threshold``.

    Names are deduplicated before comparison and expanded back to provider pairs at the end.
    """
    if not 0 < threshold <= 1:
        raise InvalidArgumentError(
            "The similarity threshold must be above 0 and at most 1."
        )
    normalized_name = F.regexp_replace(
        F.trim(F.upper("legal_name")), " {2,}", " "
    ).alias("name")
    provider_names = providers.select("tax_id", normalized_name)
    # The name ID also carries the number of blocks its providers are split across.
    num_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
    name_id = F.struct(F.min("tax_id").alias("id"), num_blocks)
    names = materialize(
        provider_names.groupBy("name").agg(
            name_id.alias("name_id"), F.count("*").alias("namesakes")
        )
    )
    min_similarity = Fraction(threshold).limit_denominator(1000)
    name_trigrams = materialize(
        _extract_trigrams_by_rarity(names).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    # Each task splits its bucket once more, so it can handle block_size squared names.
    candidates = _find_candidate_pairs(
        _assign_buckets(name_trigrams, min_similarity, block_size**2), min_similarity
    )
    exact_matches = names.filter(F.col("namesakes") > 1).select(
        F.col("name_id").alias("name_a"),
        F.col("name_id").alias("name_b"),
        F.lit(1.0).alias("similarity"),
    )
    name_pairs = _verify_pairs(candidates, name_trigrams, min_similarity).unionByName(
        exact_matches
    )
    return _expand_to_provider_pairs(
        name_pairs, lookup_join(provider_names, names, "name", "inner")
    )


def _extract_trigrams_by_rarity(names: DataFrame) -> DataFrame:
    """Return each name's distinct trigrams as ``grams``, sorted by ascending global frequency.

    Each trigram also flips one bit of the name's signature. Shared trigrams flip the same bit, so
    the Hamming distance between signatures is a lower bound on the number of differing trigrams.
    """
    trigrams = F.array_distinct(
        F.regexp_extract_all("name", F.lit("(?s)(?=(...))."), 1)
    )
    grams = F.when(F.length("name") < 3, F.array("name")).otherwise(trigrams)
    occurrences = names.select("name_id", F.explode(grams).alias("gram")).withColumn(
        "gram", _encode_trigram("gram")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "gram")))
    word_index = F.pmod(F.xxhash64("gram"), F.lit(len(_SIGNATURE_COLUMNS)))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.hash("gram"))
    signature = (
        F.bit_xor(F.when(word_index == index, mask).otherwise(0)).alias(column)
        for index, column in enumerate(_SIGNATURE_COLUMNS)
    )
    return (
        lookup_join(occurrences, occurrences.groupBy("gram").count(), "gram")
        .groupBy("name_id")
        .agg(by_frequency["gram"].alias("grams"), *signature)
    )


def _encode_trigram(gram_col: str) -> Column:
    """Pack up to three characters into a bigint, 21 bits each, for much faster comparisons."""
    characters = [F.substring(gram_col, position, 1) for position in (1, 2, 3)]
    codes = [
        (F.ascii(character) + F.length(character)).cast("bigint")
        for character in characters
    ]
    return sum(F.shiftleft(code, 21 * position) for position, code in enumerate(codes))


def _assign_buckets(
    names: DataFrame, min_similarity: Fraction, capacity: int
) -> DataFrame:
    """Return one row per name and ``bucket`` that could contain a similar name.

    A bucket represents the first ``depth`` trigrams two names share; ``place`` is the position of
    the last one in this name. ``blocks`` is how many blocks of about ``capacity`` names it needs.
    """
    size = F.size("grams")
    min_overlap = _min_overlap(size, min_similarity)
    # Compare each name with shorter names in their size band. This keeps the few very long names,
    # which would fan out heavily when split, out of the oversized buckets.
    size_bands = F.sequence(F.floor(F.log(4.0, min_overlap)), F.floor(F.log(4.0, size)))
    entries = names.withColumns({"bucket": F.explode(size_bands), "place": F.lit(0)})
    assignments = []
    for depth in range(1, MAX_DEPTH + 1):
        next_positions = F.sequence(
            F.col("place") + 1, F.least(size - min_overlap + depth, size)
        )
        entries = (
            entries.withColumn("place", F.explode(next_positions))
            .withColumn(
                "bucket", F.xxhash64("bucket", F.element_at("grams", F.col("place")))
            )
            .withColumn("depth", F.lit(depth))
        )
        oversized_buckets = materialize(
            entries.groupBy("bucket")
            .agg(F.ceil(F.count("*") / capacity).alias("blocks"))
            .filter(F.col("blocks") > 1)
        )
        if oversized_buckets.isEmpty():
            assignments.append(entries.withColumn("blocks", F.lit(1)))
            break
        entries = lookup_join(entries, oversized_buckets, "bucket").fillna(
            {"blocks": 1}
        )
        should_split = (F.col("blocks") > 1) & F.lit(depth < MAX_DEPTH)
        # A very short name may have no further trigram to share, so also keep it at this depth.
        assignments.append(entries.filter(~should_split | (min_overlap <= depth)))
        entries = entries.filter(should_split & (F.col("place") < size)).drop("blocks")
    return union_by_name(assignments)


def _find_candidate_pairs(buckets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return ``id_a`` and ``id_b`` for names that share a bucket and pass the signature filter."""
    size, position, depth, block = map(F.col, ("size", "place", "depth", "block"))
    min_overlap = _min_overlap(size, min_similarity)
    # A *tile* pairs two blocks of a bucket, or one block with itself.
    tile_keys = ("bucket", "low", "high")
    entries = (
        buckets.withColumn("size", F.size("grams"))
        .withColumn("grams", F.slice("grams", 1, size - min_overlap + depth + 1))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least(block, "other"), "high": F.greatest(block, "other")}
        )
    )
    # As in ``_assign_buckets``, a very short name also keeps its current position.
    next_positions = F.sequence(
        position + (min_overlap > depth).cast("int"), F.size("grams")
    )
    exploded_row_count = entries.agg(F.sum(F.size(next_positions))).first()[0] or 0
    member = F.struct(
        "id",
        size,
        block,
        *_SIGNATURE_COLUMNS,
        (depth + (F.col("next") > position).cast("int")).alias("depth"),
        (size - F.col("next")).alias("rest"),
        F.slice("grams", 1, F.col("next")).alias("start"),
    )
    groups = (
        entries.repartition(
            get_partition_count(buckets.sparkSession, exploded_row_count), *tile_keys
        )
        .withColumn("next", F.explode(next_positions))
        .groupBy(*tile_keys, F.element_at("grams", F.col("next")))
        .agg(F.collect_list(member).alias("members"))
    )

    a, b = F.col("a"), F.col("b")
    total_size = a["size"] + b["size"]
    hamming_distance = sum(
        F.bit_count(a[word].bitwiseXOR(b[word])) for word in _SIGNATURE_COLUMNS
    )
    max_overlap = F.least(
        a["depth"] + F.least(a["rest"], b["rest"]), (total_size - hamming_distance) / 2
    )
    belongs_to_tile = (a["block"] != b["block"]) | (F.col("low") == F.col("high"))
    # A pair can occur in several buckets; keep it only in the one for its first shared trigrams.
    is_first_bucket = F.size(F.array_intersect(a["start"], b["start"])) == a["depth"]
    return (
        groups.withColumn("a", F.explode("members"))
        .withColumn("b", F.explode("members"))
        .filter(
            (a["id"] < b["id"])
            & belongs_to_tile
            & _meets_similarity_threshold(max_overlap, total_size, min_similarity)
            & is_first_bucket
        )
        .select(a["id"].alias("id_a"), b["id"].alias("id_b"))
        .distinct()
    )


def _verify_pairs(
    candidates: DataFrame, names: DataFrame, min_similarity: Fraction
) -> DataFrame:
    pairs = candidates
    for side in "ab":
        name_trigrams = names.select(
            F.col("id").alias(f"id_{side}"),
            F.col("name_id").alias(f"name_{side}"),
            F.col("grams").alias(side),
        )
        pairs = pairs.join(name_trigrams.hint("merge"), f"id_{side}")
    overlap = F.size(F.array_intersect("a", "b"))
    total_size = F.size("a") + F.size("b")
    return pairs.filter(
        _meets_similarity_threshold(overlap, total_size, min_similarity)
    ).select("name_a", "name_b", (overlap / (total_size - overlap)).alias("similarity"))


def _min_overlap(size: Column, min_similarity: Fraction) -> Column:
    """Return the minimum overlap a name with ``size`` trigrams needs to meet the threshold."""
    return F.ceil(size * min_similarity.numerator / min_similarity.denominator).cast(
        "int"
    )


def _meets_similarity_threshold(
    overlap: Column, total_size: Column, min_similarity: Fraction
) -> Column:
    """Check the Jaccard threshold given two trigram sets' overlap and the sum of their sizes."""
    return (
        overlap * (min_similarity.numerator + min_similarity.denominator)
        >= total_size * min_similarity.numerator
    )


def _expand_to_provider_pairs(
    name_pairs: DataFrame, provider_names: DataFrame
) -> DataFrame:
    """Expand name pairs into provider pairs, joining on name and provider block."""
    pairs = name_pairs
    for side in "ab":
        block_ids = F.sequence(F.lit(0), F.col(f"name_{side}.blocks") - 1)
        pairs = pairs.withColumn(f"block_{side}", F.explode(block_ids))
    for side in "ab":
        block_providers = provider_names.select(
            F.col("name_id").alias(f"name_{side}"),
            F.pmod(F.xxhash64("tax_id"), F.col("name_id.blocks")).alias(
                f"block_{side}"
            ),
            F.col("tax_id").alias(side),
        )
        pairs = pairs.join(
            block_providers.hint("merge"), [f"name_{side}", f"block_{side}"]
        )
    return pairs.filter(
        (F.col("name_a") != F.col("name_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("tax_id_a"),
        F.greatest("a", "b").alias("tax_id_b"),
        "similarity",
    )
