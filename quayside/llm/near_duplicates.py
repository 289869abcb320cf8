"""Near-duplicate detection: cluster documents by the Jaccard similarity of their shingle sets.

1. Documents with identical sets are deduplicated, with the smallest id as their representative.
2. ``hamming`` buckets the representatives so that any two close signatures share a bucket.
3. Documents that share a bucket are partitioned into overlapping tiles of bounded size. Each task
   filters a tile by signature distance, verifies matches on the full sets, and returns a spanning
   forest. This connects a group of near-duplicates in linear time, regardless of its size.
4. Edges between different groups in the same bucket may still be missing. A second pass covers all
   of those, for the documents that share enough of their shingles with other documents.

Candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import minhash
from quayside.llm.hamming import SYMBOLS, assign_candidate_buckets
from quayside.llm.tasks import spread
from quayside.operators.graph import connected_components
from quayside.operators.joins import aggregate_for_skew_join
from quayside.operators.ranking import top_k
from quayside.session import store

# Fixed overhead added to each document's shingle count, which also bounds the documents per block.
_DOCUMENT_WEIGHT = 256

_SIMILARITY_SCALE = 10**6
_CONTENT = ("typicality", "signature", "text")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and task sizing for near-duplicate detection.

    ``similarity`` is the minimum Jaccard index between two sets of ``shingle_words``-word shingles. The
    signature filter misses a pair exactly at that threshold with probability ``miss_rate``, and more
    similar pairs far less often. Each task compares two blocks of about ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-6
    block_shingles: int = 200_000

    @property
    def max_distance(self) -> int:
        return minhash.max_distance(self.similarity, self.miss_rate)

    def holds_for(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether these intersection and union sizes meet the threshold, using integer arithmetic."""
        return (
            intersection * _SIMILARITY_SCALE
            >= round(self.similarity * _SIMILARITY_SCALE) * union
        )


def _deduplicate_by_key(
    rows: DataFrame, *keys: str, order: str = "version"
) -> DataFrame:
    return top_k(rows, keys, [F.asc(order)], 1).drop("position")


def _find_tile_edges(
    tile: pa.Table, likeness: SimilarityConfig, max_distance: int
) -> pa.Table:
    """Return edges between the ``group`` values of a tile's similar documents, skipping already connected pairs."""
    tile = tile.sort_by([("typicality", "descending")])
    symbols = (
        tile["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(minhash.SYMBOL_TYPE)
        .reshape(-1, SYMBOLS)
    )
    shingles, offsets = minhash.compute_shingle_sets(
        tile["text"].combine_chunks(), likeness.shingle_words
    )
    codes = pa.array(shingles).dictionary_encode().indices
    sizes = np.diff(offsets)
    shingle_sets = pa.LargeListArray.from_arrays(offsets, codes)
    last_seen_row = np.full(len(codes), -1, np.int32)

    initial_groups = tile["group"].to_numpy()
    groups = initial_groups.copy()
    for row in range(len(tile) - 1):
        candidates = row + np.flatnonzero(groups[row:] != groups[row])
        candidates = candidates[
            (symbols[candidates] != symbols[row]).sum(axis=1) <= max_distance
        ]
        if len(candidates):
            last_seen_row[shingle_sets[row].values.to_numpy()] = row
            candidate_sets = shingle_sets.take(candidates)
            is_shared = last_seen_row.take(candidate_sets.values.to_numpy()) == row
            intersection = np.add.reduceat(
                is_shared, candidate_sets.offsets.to_numpy()[:-1], dtype=np.int64
            )
            is_similar = likeness.holds_for(
                intersection, sizes[row] + sizes[candidates] - intersection
            )
            groups_to_merge = np.append(groups[candidates[is_similar]], groups[row])
            groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
    return pa.table(
        {
            "source": initial_groups[groups != initial_groups],
            "target": groups[groups != initial_groups],
        }
    )


def _link_tiles(tiled: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    max_distance = likeness.max_distance
    tiles = spread(tiled.select("tile", "group", *_CONTENT), "tile").groupBy("tile")
    edges = tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, likeness, max_distance),
        "source long, target long",
    )
    return store(edges, "near-links")


def _block_count(likeness: SimilarityConfig) -> Column:
    return F.ceil(F.sum("weight") / likeness.block_shingles).alias("blocks")


def _assign_block(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks")


def _find_primary_bucket_edges(
    candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find edges between candidates with the same primary bucket (``home``).

    A large bucket is hash-partitioned with two seeds so that its tiles overlap. The member with the highest
    ``typicality`` is replicated to every tile, since copies often match their original but not each other.
    """
    centre = F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("centre")
    members = candidates.join(
        aggregate_for_skew_join(candidates, "home", _block_count(likeness), centre),
        "home",
    )
    hash_blocks = F.array_distinct(F.array(_assign_block(1), _assign_block(2)))
    blocks = F.when(
        F.col("doc_id") == F.col("centre"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(hash_blocks)
    exploded = members.withColumn("block", F.explode(blocks))
    return _link_tiles(
        exploded.withColumns(
            {"tile": F.xxhash64("home", "block"), "group": F.col("doc_id")}
        ),
        likeness,
    )


def _filter_multi_group_buckets(bucketed: DataFrame) -> DataFrame:
    mixed = aggregate_for_skew_join(
        bucketed, "key", (F.min("group") != F.max("group")).alias("mixed")
    ).filter("mixed")
    return store(bucketed.join(mixed, "key", "left_semi"), "undecided")


def _find_unmatchable_members(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find members with too many unshared shingles to reach the similarity threshold with any other member.

    Pages generated from one template have close signatures, so pruning them avoids needless comparisons.
    """
    shingle = F.explode(minhash.shingle_hashes("text", likeness.shingle_words)).alias(
        "shingle"
    )
    by_shingle = members.select("doc_id", "n_shingles", shingle).groupBy("shingle")
    doc_freqs = by_shingle.agg(
        F.count("*").alias("holders"),
        *(F.min(name).alias(name) for name in ("doc_id", "n_shingles")),
    )
    unshared_counts = (
        doc_freqs.filter("holders = 1").groupBy("doc_id", "n_shingles").count()
    )
    return unshared_counts.filter(
        ~likeness.holds_for(F.col("n_shingles") - F.col("count"), F.col("n_shingles"))
    )


def _find_cross_group_edges(
    candidates: DataFrame,
    buckets: DataFrame,
    groups: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Find all edges between different ``groups`` whose members share a bucket.

    Members are partitioned into cells: by group for large groups, and by primary bucket otherwise. Cells
    that share a bucket are compared block by block, except that a large group isn't compared with itself.
    """
    labelled = candidates.join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.select(
        "doc_id", "home", "weight", F.coalesce("root", "doc_id").alias("group")
    )
    size_flags = aggregate_for_skew_join(
        labelled,
        "group",
        (4 * F.sum("weight") >= likeness.block_shingles).alias("large"),
    )
    cell = F.struct(
        "large",
        F.when(F.col("large"), F.col("group")).otherwise(F.col("home")).alias("id"),
    )
    cells = labelled.join(size_flags, "group").select(
        "doc_id", "group", "weight", cell.alias("cell")
    )
    unresolved = _filter_multi_group_buckets(
        buckets.select("key", "doc_id").join(cells, "doc_id")
    )
    unmatchable = _find_unmatchable_members(
        candidates.join(unresolved, "doc_id", "left_semi"), likeness
    )
    unresolved = _filter_multi_group_buckets(
        unresolved.join(store(unmatchable, "ruled-out"), "doc_id", "left_anti")
    )

    members = unresolved.drop("key").distinct()
    block_counts = aggregate_for_skew_join(members, "cell", _block_count(likeness))
    bucket_cells = (
        unresolved.select("key", "cell").distinct().join(block_counts, "cell")
    )
    cell_pairs = (
        bucket_cells.join(
            bucket_cells.withColumnsRenamed(
                {"cell": "other_cell", "blocks": "other_blocks"}
            ),
            "key",
        )
        .filter(~F.col("cell.large") | (F.col("cell") != F.col("other_cell")))
        .drop("key")
        .distinct()
    )
    replicated = members.join(candidates.select("doc_id", *_CONTENT), "doc_id").join(
        cell_pairs, "cell"
    )
    replicated = replicated.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    )
    block_keys = F.xxhash64("cell", _assign_block(1)), F.xxhash64(
        "other_cell", "other_block"
    )
    return _link_tiles(
        replicated.withColumn(
            "tile", F.xxhash64(F.least(*block_keys), F.greatest(*block_keys))
        ),
        likeness,
    )


def _cluster_shingle_sets(
    shingle_sets: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and its component's ``root`` for each distinct shingle set that has a near-duplicate."""
    buckets = store(
        assign_candidate_buckets(shingle_sets, likeness.max_distance), "buckets"
    )
    bucket_stats = aggregate_for_skew_join(
        buckets, "key", F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    # The primary bucket (``home``) is the smallest id in a document's buckets, so near-duplicates usually share it.
    collisions_by_doc = buckets.join(bucket_stats.filter("members > 1"), "key").groupBy(
        "doc_id"
    )
    primary_buckets = collisions_by_doc.agg(
        F.min("leader").alias("home"), F.sum("count").alias("typicality")
    )
    weight = (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    candidates = _deduplicate_by_key(
        shingle_sets.join(primary_buckets, "doc_id").join(texts, ["doc_id", "version"]),
        "doc_id",
        "version",
    )
    candidates = store(
        candidates.select("doc_id", "home", "n_shingles", weight, *_CONTENT),
        "candidates",
    )

    groups = connected_components(_find_primary_bucket_edges(candidates, likeness))
    cross_edges = _find_cross_group_edges(candidates, buckets, groups, likeness)
    return (
        groups
        if cross_edges.isEmpty()
        else connected_components(groups.toDF("source", "target").union(cross_edges))
    )


def _flag_near_duplicates(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    sketches = texts.select(
        "doc_id",
        "version",
        minhash.sketch("text", likeness.shingle_words).alias("sketch"),
    )
    sketches = store(sketches.select("doc_id", "version", "sketch.*"), "sketches")

    valid_docs = _deduplicate_by_key(
        sketches.filter("doc_id IS NOT NULL"), "doc_id"
    ).filter("n_shingles > 0")
    distinct_sets = store(
        _deduplicate_by_key(valid_docs, "digest", order="doc_id"), "distinct-sets"
    )
    representatives = valid_docs.join(
        distinct_sets.select("digest", F.col("doc_id").alias("node")), "digest"
    )
    clustered = representatives.join(
        _cluster_shingle_sets(distinct_sets, texts, likeness), "node", "left"
    )

    component = F.coalesce("root", "node", "doc_id")
    rows = sketches.join(clustered.select("doc_id", "node", "root"), "doc_id", "left")
    return rows.withColumns(
        {"component_id": component, "kept": component.eqNullSafe(F.col("doc_id"))}
    )


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Matching is case-insensitive for ASCII letters. ``component_id`` is the smallest id in the connected
    component, and the document with that id is kept. Rows with no words or a null id match nothing and
    are kept. Rows with the same id are treated as one document and get the same result; if their
    texts differ, the one with the smallest hash is used. Other columns are ignored.
    """
    return _flag_near_duplicates(docs, likeness).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicated by id and text."""
    duplicates = (
        _flag_near_duplicates(docs, likeness)
        .filter(~F.col("kept"))
        .select("doc_id", "version")
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    return _deduplicate_by_key(
        rows.join(duplicates, duplicates.columns, "left_anti"), *duplicates.columns
    ).select("row.*")
