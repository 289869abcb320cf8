"""Exact substring deduplication: remove spans that also occur in a document with a smaller id.

Comparing all windows would shuffle one row per word. Instead, shorter anchors are hashed only at the
positions of a difference cover (Burkhardt and Kärkkäinen, 2003). Whatever their offsets, two copies of a
window both contain an anchor at the same relative position. Only the windows around shared
anchors therefore need a full comparison, and the result is the same as comparing all windows.

Within a batch, later occurrences of an anchor or window are known duplicates, so their keys are salted.
This limits skew: even a span shared by a third of the corpus sends only one row per batch to its task.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import covered, mix64
from quayside.llm.tasks import batch_column, map_batches
from quayside.llm.words import WHITE_SPACE, WordBatch
from quayside.session import store

WINDOW = 50

# Perfect difference sets by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Shorter anchors would often match by chance.
MIN_ANCHOR_WORDS = 7

_WORD_AND_SPACE = re.compile(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*")
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))


class AnchorConfig(NamedTuple):
    window: int
    period: int

    @classmethod
    def sparsest(cls, window: int) -> AnchorConfig:
        valid_periods = (
            period
            for period in DIFFERENCE_COVERS
            if window - period + 1 >= MIN_ANCHOR_WORDS
        )
        return cls(window, max(valid_periods, default=1))

    @property
    def anchor_words(self) -> int:
        """Anchor length in words. An anchor starting in a window's first ``period`` words must end inside it."""
        return self.window - self.period + 1


def _first_occurrences(values: pa.Array) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    codes = values.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def _extract_anchors(batch: pa.RecordBatch, anchoring: AnchorConfig) -> dict:
    words = WordBatch(batch["text"])
    cover_mask = np.isin(
        np.arange(anchoring.period), DIFFERENCE_COVERS[anchoring.period]
    )
    starts = np.flatnonzero(
        cover_mask[words.positions % anchoring.period]
        & words.begins_window(anchoring.anchor_words)
    )
    keys = words.hashes(starts, anchoring.anchor_words)
    first_indices = _first_occurrences(pa.array(keys))
    indices = np.arange(len(keys))
    return {
        "key": np.where(
            first_indices == indices, keys, mix64(keys + indices.astype(np.uint64))
        ).view(np.int64),
        "doc_id": batch["doc_id"].take(words.owners[starts]),
        "position": words.positions[starts].astype(np.int32),
        "known": np.bincount(first_indices)[first_indices] > 1,
    }


def _hash_anchor_windows(batch: pa.RecordBatch, anchoring: AnchorConfig) -> dict:
    """Hash each document's distinct windows containing a shared anchor to 96 bits. The batch must be sorted by id."""
    words = WordBatch(batch["text"])
    position_lists = batch["positions"]
    doc_indices = position_lists.value_parent_indices().to_numpy()
    positions = position_lists.flatten().to_numpy()
    anchors = (words.offsets[doc_indices] + positions)[
        positions < words.counts[doc_indices]
    ]
    candidate_mask = covered(
        len(words), np.maximum(anchors - anchoring.period + 1, 0), anchors + 1
    )
    starts = np.flatnonzero(candidate_mask & words.begins_window(anchoring.window))

    keys, checks = (
        words.hashes(starts, anchoring.window, variant) for variant in (0, 1)
    )
    first_indices = _first_occurrences(
        pa.array(np.column_stack([keys, checks]).view("S16").ravel(), pa.binary(16))
    )
    doc_indices = words.owners[starts]
    is_distinct = _first_occurrences(
        pa.array(first_indices * len(batch) + doc_indices)
    ) == np.arange(len(starts))
    doc_ids = batch["doc_id"].to_numpy()[doc_indices]
    return {
        "key": keys[is_distinct].view(np.int64),
        "check": checks[is_distinct].astype(np.int32),
        "doc_id": doc_ids[is_distinct],
        "known": (doc_ids[first_indices] < doc_ids)[is_distinct],
    }


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each affected ``doc_id`` with the hashes (``keys``) of its windows that also occur under a smaller id."""
    anchoring = AnchorConfig.sparsest(window)
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()

    # Sorting makes batches deterministic, so a retried task sends each row to the same shuffle partition.
    anchors = map_batches(
        texts.sortWithinPartitions("doc_id", "text"),
        partial(_extract_anchors, anchoring=anchoring),
        "key long, doc_id long, position int, known boolean",
    )
    is_shared = F.col("known") | (F.count("*").over(Window.partitionBy("key")) > 1)
    shared_anchors = anchors.withColumn("shared", is_shared).filter("shared")
    shared_anchors = store(
        shared_anchors.groupBy("doc_id").agg(
            F.collect_set("position").alias("positions")
        ),
        "shared-anchors",
    )

    windows = map_batches(
        texts.join(shared_anchors, "doc_id").sortWithinPartitions("doc_id", "text"),
        partial(_hash_anchor_windows, anchoring=anchoring),
        "key long, check int, doc_id long, known boolean",
    )
    by_hash = Window.partitionBy(
        "key", "check", F.when(F.col("known"), F.col("doc_id"))
    )
    is_duplicate = F.col("known") | (F.min("doc_id").over(by_hash) < F.col("doc_id"))
    duplicates = windows.withColumn("repeat", is_duplicate).filter("repeat")
    return store(
        duplicates.groupBy("doc_id").agg(F.collect_set("key").alias("keys")),
        "repeated-windows",
    )


def _cut(texts: pa.Array, repeated: pa.Array, window: int) -> pa.Array:
    words = WordBatch(texts)
    starts = np.flatnonzero(words.begins_window(window))
    keys = words.hashes(starts, window).view(np.int64)
    window_offsets = np.searchsorted(starts, words.offsets)
    deduped_texts = texts.to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    spans = [[]] * len(texts)
    for row in np.flatnonzero(repeated.is_valid()):
        doc_keys = keys[window_offsets[row] : window_offsets[row + 1]]
        match_starts = np.flatnonzero(
            np.isin(doc_keys, repeated[row].values.to_numpy())
        )
        if len(match_starts):
            is_removed = covered(words.counts[row], match_starts, match_starts + window)
            span_bounds = np.flatnonzero(
                np.diff(is_removed, prepend=False, append=False)
            ).reshape(-1, 2)
            remaining_words = compress(
                _WORD_AND_SPACE.findall(deduped_texts[row]), (~is_removed).tolist()
            )
            deduped_texts[row], n_removed[row] = (
                "".join(remaining_words).rstrip(" \t\n\v\f\r"),
                is_removed.sum(),
            )
            spans[row] = [(start, stop - start) for start, stop in span_bounds.tolist()]
    columns = [
        pa.array(deduped_texts, pa.string()),
        words.counts,
        n_removed,
        pa.array(spans, _SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "removed_spans"]
    )


def _with_dedup_results(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        repeated_windows(docs, window), "doc_id", "left"
    )
    return joined.select(
        "row",
        batch_column(
            partial(_cut, window=window), _DEDUP_RESULT_SCHEMA, "row.text", "keys"
        ).alias("cut"),
    )


def find_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find and remove every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, the remaining ``text``, the original ``n_words``,
    ``n_removed``, and ``removed_spans`` measured in words. Windows are matched against the original
    input. Remaining words keep their trailing whitespace, and texts without duplicates, including
    nulls, are returned unchanged. Texts shorter than a window and repeats within a single document
    are not affected. Rows with the same id are not deduplicated against each other, and rows with a
    null id are excluded from matching. Other columns are ignored.
    """
    return _with_dedup_results(docs, window).select("row.doc_id", "cut.*")


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``docs`` with the texts from ``find_repeated_spans``, dropping rows whose words were all removed."""
    is_fully_removed = (F.col("cut.n_removed") > 0) & (
        F.col("cut.n_removed") == F.col("cut.n_words")
    )
    deduped_row = F.col("row").withField("text", F.col("cut.text"))
    # A filter would be pushed below the projection, evaluating the UDF twice for every text.
    output_rows = F.when(~is_fully_removed, F.array(deduped_row))
    return _with_dedup_results(docs, window).select(F.inline(output_rows))
