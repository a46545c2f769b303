"""Exact similarity join of names on their trigram sets.

With each set sorted rarest trigram first, two sets with enough overlap must share two trigrams within
short prefixes of their sorted lists (the prefix, length and position filters of Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Names are joined only on these rare
trigram pairs, so a common word like "SHOP" generates no candidates, and no similar pair is missed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from cardtally.operators.joins import skew_join
from cardtally.parallel import repartition_across_cores
from cardtally.scratch import materialize

# Target number of names per join key. Signatures with more names are salted to spread them across tasks.
NAMES_PER_SHARD = 200

# Any consistent trigram order gives exact results, so the frequency table is capped and the rest rank as rarest.
MAX_COUNTED_TRIGRAMS = 1_000_000

# Each trigram sets one bit in these 64-bit words. A bit that differs between two names implies a trigram
# that only one of them has, which prunes most pairs without comparing their trigram sets.
_BITMAPS = ("bits_0", "bits_1")


def trigrams(name: Column | str) -> Column:
    """Return the distinct substrings of three code points."""
    return array_distinct(regexp_extract_all(name, lit("(?s)(?=(...)).")))


def _min_overlap_sql(ratio: Fraction, size_sql: str) -> str:
    """Return SQL for the ceiling of ``ratio`` times ``size_sql``, using integer arithmetic."""
    return f"((({size_sql}) * {ratio.numerator}L + {ratio.denominator - 1}) DIV {ratio.denominator})"


def _build_signatures(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a signature for each trigram pair that could be the first two a name shares with a similar name.

    ``reach`` is the upper bound on an overlap that starts with that pair.
    """
    name_trigrams = repartition_across_cores(names, "name").select(
        "name", explode(trigrams("name")).alias("trigram")
    )
    trigram_counts = broadcast(
        find_frequent_keys(name_trigrams, "trigram", MAX_COUNTED_TRIGRAMS)
    )
    rarest_first = sort_array(collect_list(struct("count", "trigram")))["trigram"]
    bitmaps = [
        expr(
            f"bit_or(IF(pmod(hash(trigram) >> 6, {len(_BITMAPS)}) = {word_idx}, 1L << hash(trigram), 0L)) AS {column}"
        )
        for word_idx, column in enumerate(_BITMAPS)
    ]
    trigram_lists = (
        name_trigrams.join(trigram_counts, "trigram", "left")
        .groupBy("name")
        .agg(rarest_first.alias("list"), count("*").cast("int").alias("size"), *bitmaps)
    )
    # A single-trigram set can only match an identical set; duplicate its trigram so that it forms a pair.
    padded_list_sql = "IF(size = 1, concat(list, list), list)"
    return (
        trigram_lists.selectExpr(
            "*", f"posexplode({padded_list_sql}) AS (place, second)"
        )
        .withColumn("reach", expr("size - place + 1"))
        .filter(f"reach >= {_min_overlap_sql(threshold, 'size')}")
        .withColumn("first", expr("explode(slice(list, 1, place))"))
        .select(
            "name",
            "size",
            "reach",
            *_BITMAPS,
            xxhash64("first", "second").alias("signature"),
        )
    )


def _find_candidate_pairs(
    signatures: DataFrame, threshold: Fraction, names_per_shard: int
) -> DataFrame:
    overlap_ratio = threshold / (1 + threshold)
    # The smaller name of a pair needs proportionally more overlap, so fewer of its signatures qualify.
    qualifies_as_smaller = expr(
        f"reach >= {_min_overlap_sql(overlap_ratio, '2 * size')}"
    )
    shard_counts = (
        signatures.groupBy("signature")
        .agg(
            count("*").alias("name_cnt"),
            ceil(count_if(qualifies_as_smaller) / names_per_shard).alias("shard_cnt"),
        )
        .filter("name_cnt > 1 AND shard_cnt > 0")
    )
    shared_signatures = skew_join(signatures, shard_counts, "signature")
    smaller = shared_signatures.filter(qualifies_as_smaller).withColumn(
        "shard", pmod(xxhash64("name"), "shard_cnt")
    )
    larger = shared_signatures.withColumn(
        "shard", expr("explode(sequence(0L, shard_cnt - 1))")
    )
    min_overlap = _min_overlap_sql(overlap_ratio, "a.size + b.size")
    hamming_distance = " + ".join(
        f"bit_count(a.{column} ^ b.{column})" for column in _BITMAPS
    )
    return (
        smaller.alias("a")
        .join(larger.alias("b"), ["signature", "shard"])
        .filter("a.size < b.size OR (a.size = b.size AND a.name < b.name)")
        .filter(
            f"least(a.reach, b.reach) >= {min_overlap} AND a.size + b.size - ({hamming_distance}) >= 2 * {min_overlap}"
        )
        .selectExpr(
            "least(a.name, b.name) AS name_a", "greatest(a.name, b.name) AS name_b"
        )
        .distinct()
    )


def find_similar_names(
    names: DataFrame, threshold: float = 0.7, names_per_shard: int = NAMES_PER_SHARD
) -> DataFrame:
    """Given one column of names, return all pairs ``name_a`` < ``name_b`` with Jaccard ``similarity`` >= ``threshold``."""
    exact_threshold = Fraction(str(threshold))
    if not Fraction(1, 2) < exact_threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0.5 and at most 1, not {threshold}"
        )
    signatures = materialize(
        _build_signatures(materialize(names.toDF("name").distinct()), exact_threshold)
    )
    candidates = _find_candidate_pairs(signatures, exact_threshold, names_per_shard)
    trigram_sets = candidates.withColumns(
        {"a": trigrams("name_a"), "b": trigrams("name_b")}
    )
    sizes_sql = "inline(array(named_struct('shared', size(array_intersect(a, b)), 'summed', size(a) + size(b))))"
    return (
        trigram_sets.selectExpr("name_a", "name_b", sizes_sql)
        .filter(f"shared >= {_min_overlap_sql(exact_threshold, 'summed - shared')}")
        .selectExpr("name_a", "name_b", "shared / (summed - shared) AS similarity")
    )


def find_frequent_keys(df: DataFrame, key: str, at_most: int) -> DataFrame:
    """Return the ``key`` values found in at least 1/``at_most`` of rows (so up to ``at_most``), with their ``count``."""
    counts = df.groupBy(key).count()
    return counts.filter(col("count") >= counts.agg(F.sum("count") / at_most).scalar())
