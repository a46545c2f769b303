"""Near-duplicate detection using an exact self-join on the Jaccard similarity of word shingles.

If A is the binary document-by-shingle matrix, A times its transpose gives the overlap of every pair of
documents. Rows are partitioned into blocks and the product is computed tile by tile. Bounds derived from
the set sizes prune nearly all of the work without missing a link. A set of n shingles needs an overlap
of at least t * n to reach similarity t, so:

- a shingle that occurs in only one document contributes to no overlap, and its column is dropped;
- a row with fewer than t * n remaining columns cannot have a link, and is dropped;
- two linked rows share one of their n - t * n + 1 rarest shingles (prefix filtering), so a row is only
  replicated to the tiles of blocks in which another row has one of its prefix columns.

Identical sets are deduplicated to one row. Each tile is bounded in size and returns only a link count and one linked
row per row. A large cluster of near-duplicates is therefore spread across tasks, none of which emits its pairs.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cardtally.llm import words
from cardtally.llm.arrays import (
    distinct_per_segment,
    from_list_array,
    sizes_to_offsets,
    segment_sums,
    sum_by_key,
)
from cardtally.llm.packs import Buckets, Columns, Packs, KeyCounts, lookup_global_counts
from cardtally.llm.sparse_product import find_min_reachable_ids, count_overlaps
from cardtally.operators.components import connected_components
from cardtally.operators.joins import skew_join
from cardtally.operators.ordering import GroupOrder
from cardtally.scratch import materialize

# Nearly all shingles are distinct, so larger packs would use more memory without reducing the shuffle.
PACK_BYTES = 8 << 20
BLOCK_ROWS = 512
# A row with more columns than this counts as multiple rows toward its block's capacity.
COLUMNS_PER_ROW = 512

_MATRIX_ROW_SCHEMA = (
    "id long, size long, digest binary, columns array<long>, prefix array<long>"
)
_TILE_ROW_SCHEMA = "digest binary, id long, reaches long, links long"


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns each document's id, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and
    ``n_links`` (the number of other rows linked to it). Words are split on ASCII whitespace, and only A to Z
    are lowercased. A text with fewer than ``width`` words has one shingle; a null, empty or blank text has no
    shingles or links. Texts are never truncated. Duplicate rows are treated like any other duplicate, rows
    with the same id share a component, and rows with a null id are dropped. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    normalized = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    packs = Packs.of(normalized.filter("id IS NOT NULL"), pack_bytes=PACK_BYTES)
    matrix = _ShingleMatrix(
        Fraction(threshold).limit_denominator(10_000), width, packs.buckets
    )

    frequencies = lookup_global_counts(packs.ask(matrix.tally_columns, short_keys=True))
    rows = materialize(
        packs.map_with(frequencies, matrix.rows, _MATRIX_ROW_SCHEMA).drop("pack")
    )
    sets = (
        rows.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    )
    sets = materialize(sets)

    tiles = _replicate_to_tiles(rows.filter("columns IS NOT NULL"), sets, block_rows)
    links = tiles.groupBy("low_block", "high_block").applyInArrow(
        lambda tile: matrix.multiply(tile), _TILE_ROW_SCHEMA
    )
    return _build_document_results(rows, sets, materialize(links)).withColumnRenamed(
        "id", id_column
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the minimum id from each ``jaccard_join`` component, preserving all columns.

    Documents without words form their own components and are kept, as are rows with a null id.
    """
    components = jaccard_join(docs, threshold, width, id_column, text_column)
    canonical_ids = components.filter(col(id_column) == col("component_id")).select(
        col(id_column).alias("id")
    )
    keyed_docs = docs.select(
        col(id_column).cast("long").alias("id"), struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(xxhash64(col("row")[text_column]))
    )
    deduplicated = (
        keyed_docs.join(canonical_ids, "id", "left_semi")
        .withColumn("nth", row_number)
        .filter("nth = 1")
    )
    return deduplicated.select("row.*").union(docs.filter(col(id_column).isNull()))


@dataclass(frozen=True)
class _ShingleMatrix:
    """Per-pack and per-tile operations on the document-by-shingle matrix."""

    threshold: Fraction
    width: int
    buckets: Buckets

    def tally_columns(self, pack: pa.Table) -> KeyCounts:
        """Count the distinct sets in the pack that contain each shingle."""
        return sum_by_key(np.concatenate(list(self._sets(pack)[1].values())))

    def rows(self, pack: pa.Table, global_counts: pa.Table) -> Columns:
        """Return each document's set size and digest, plus columns and prefix for one document per candidate set."""
        digests, sets = self._sets(pack)
        sizes = np.array([len(shingles) for shingles in sets.values()])
        offsets = sizes_to_offsets(sizes)
        keys, inverse = np.unique(
            np.concatenate(list(sets.values())), return_inverse=True
        )
        frequencies = self.buckets.answers_for(keys, global_counts)[inverse]
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        slack = segment_sums(frequencies > 1, offsets) - min_overlap

        candidates = {}
        for row, (digest, shingles) in enumerate(sets.items()):
            if len(shingles) and slack[row] >= 0:
                row_freqs = frequencies[offsets[row] : offsets[row + 1]]
                rarest_first = shingles[row_freqs > 1][
                    np.argsort(row_freqs[row_freqs > 1], kind="stable")
                ]
                candidates[digest] = rarest_first, rarest_first[: slack[row] + 1]
        # The pack is sorted by id, so each set's columns are assigned to its minimum id.
        columns, prefixes = zip(
            *(candidates.pop(digest, (None, None)) for digest in digests), strict=True
        )
        sizes = [len(sets[digest]) for digest in digests]
        return {
            "id": pack["id"],
            "size": sizes,
            "digest": digests,
            "columns": columns,
            "prefix": prefixes,
        }

    def multiply(self, tile: pa.Table) -> pa.Table:
        """Return the minimum reachable id (``reaches``) and linked document count (``links``) per linked tile row."""
        left, right = (
            tile.filter(pc.equal(tile["block"], tile[column]))
            for column in ("low_block", "high_block")
        )
        overlap = count_overlaps(
            from_list_array(left["columns"]), from_list_array(right["columns"])
        )
        union = (
            np.add.outer(np.asarray(left["size"]), np.asarray(right["size"])) - overlap
        )
        linked = (
            overlap * self.threshold.denominator >= union * self.threshold.numerator
        )
        left_roots, right_roots = find_min_reachable_ids(
            linked, np.asarray(left["id"]), np.asarray(right["id"])
        )

        def to_table(
            side: pa.Table, roots: np.ndarray, link_counts: np.ndarray
        ) -> pa.Table:
            columns = {
                "digest": side["digest"],
                "id": side["id"],
                "reaches": roots,
                "links": link_counts,
            }
            return pa.table(columns).filter(link_counts > 0)

        left_copies = np.asarray(left["copies"])
        right_copies = np.asarray(right["copies"])
        if tile["low_block"][0] == tile["high_block"][0]:
            return to_table(
                left,
                left_roots,
                linked @ right_copies - linked.diagonal() * left_copies,
            )
        tables = to_table(left, left_roots, linked @ right_copies), to_table(
            right, right_roots, left_copies @ linked
        )
        return pa.concat_tables(tables)

    def _sets(self, pack: pa.Table) -> tuple[list[bytes], dict[bytes, np.ndarray]]:
        """Return the digest of each document's shingle set, and the distinct sets keyed by digest."""
        digests, sets = [], {}
        for texts in words.iter_text_slices(pack["text"]):
            shingles, offsets = distinct_per_segment(
                *words.hash_shingles(words.lower_words(texts), self.width)
            )
            for shingle_set in np.split(shingles, offsets[1:-1]):
                digests.append(hashlib.blake2b(shingle_set, digest_size=16).digest())
                sets.setdefault(digests[-1], shingle_set)
        return digests, sets


def _replicate_to_tiles(rows: DataFrame, sets: DataFrame, block_rows: int) -> DataFrame:
    """Replicate one row per distinct set to every tile in which it could have a link."""
    canonical_ids = sets.withColumnRenamed("first_id", "id")
    row_cost = greatest(size("columns"), lit(COLUMNS_PER_ROW)).cast("long")
    summaries = rows.select(
        "digest",
        "id",
        "prefix",
        array_min("columns").alias("family"),
        row_cost.alias("room"),
    )
    summaries = summaries.join(canonical_ids, ["digest", "id"]).dropDuplicates(
        ["digest", "id"]
    )

    # Similar sets usually share their minimum hash, so this sort order puts most links in diagonal tiles.
    order = GroupOrder([], ["family", "room", "digest"])
    cum_costs = order.running_sums(order.cut(summaries), filled=col("room"))
    block = expr(f"(filled - room) DIV {block_rows * COLUMNS_PER_ROW}")
    postings = cum_costs.select(
        "digest",
        "id",
        "copies",
        block.alias("block"),
        explode("prefix").alias("column"),
    )

    inverted_index = postings.groupBy("column").agg(
        collect_set("block").alias("blocks"), count("*").alias("rows")
    )
    shared_columns = inverted_index.filter("rows > 1").select(
        "column", sort_array("blocks").alias("blocks")
    )
    matched = skew_join(postings, shared_columns, "column").drop("column").distinct()
    partners = matched.withColumn("partner", explode("blocks")).drop("blocks")
    partners = partners.groupBy("digest", "id", "copies", "block").agg(
        collect_set("partner").alias("partners")
    )

    full_rows = (
        rows.drop("prefix")
        .join(partners, ["digest", "id"])
        .dropDuplicates(["digest", "id"])
    )
    tile_keys = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return (
        full_rows.withColumn("partner", explode("partners"))
        .withColumns(tile_keys)
        .drop("partner", "partners")
    )


def _build_document_results(
    rows: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    members = skew_join(rows.select("digest", "id", "size"), sets, "digest", how="left")
    components = connected_components(
        links.select("id", "reaches").union(members.select("id", "first_id"))
    )
    degrees = links.groupBy("digest").agg(F.sum("links").alias("links"))
    with_degrees = skew_join(members, degrees, "digest", how="left")
    return with_degrees.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr(
        "id",
        "size AS n_shingles",
        "coalesce(root, id) AS component_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
    )
