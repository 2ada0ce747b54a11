"""Removal of passages that an earlier document already holds.

A window is a run of consecutive words of one document. Each word covered by a
window that also starts in a document with a smaller id is removed. All windows
are compared by their hashes, packed so that they take about twice the space of
the texts at any corpus size; texts then move only if they may lose words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import split_by_keys, stored
from loglens.llm.hashing import sequence_hashes, text_slices, word_hashes
from loglens.llm.shared_hashes import shared_hashes
from loglens.sources.tables import read_table


def _windows(part: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window hashes, first word of each, row offsets) of a batch with a text column."""
    hashes, offsets = word_hashes(part.column("text"))
    return *sequence_hashes(hashes, offsets, words), offsets


def repeated_windows(docs: DataFrame, words: int) -> DataFrame:
    """(id, window) of each window that also starts in a document with a smaller id."""

    def all_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in text_slices(batch):
            windows, at, offsets = _windows(part, words)
            yield part.column("id").to_numpy()[np.searchsorted(offsets, at, side="right") - 1], windows

    texts = docs.where("id is not null")
    expected = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 5
    return shared_hashes(texts, all_of, int(expected), later=True).withColumnRenamed("hash", "window")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 13) -> DataFrame:
    """Texts without the passages that documents with smaller ids hold.

    Returns one row per row of ``docs``: ``id``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by one space. Windows are judged on the
    input, not on what is left. A null text has no words; rows without an id
    neither lose words nor cause a removal; rows that share an id don't affect
    each other. Windows are grouped by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = stored(repeated_windows(texts, words), "found-windows")
    repeated = stored(found.groupBy("id").agg(F.collect_set("window").alias("windows")), "repeated-windows")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                windows, at, offsets = _windows(part, words)
                cuts = np.searchsorted(at, offsets)
                totals, removed, kept = [], [], []
                for i, (text, marked) in enumerate(zip(part.column("text"), part.column("windows"), strict=True)):
                    own = text.as_buffer().to_pybytes().split() if text.is_valid else []
                    totals.append(len(own))
                    if marked.is_valid:
                        hit = at[cuts[i] : cuts[i + 1]][np.isin(windows[cuts[i] : cuts[i + 1]].view(np.int64), marked.values.to_numpy())] - offsets[i]
                        covers = np.zeros(len(own) + 1, np.int64)
                        np.add.at(covers, hit, 1)
                        np.add.at(covers, hit + words, -1)
                        own = [own[k] for k in np.flatnonzero(np.cumsum(covers)[:-1] == 0)]
                    removed.append(totals[-1] - len(own))
                    kept.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "kept"],
                )

    schema = "id long, n_words long, n_removed long, kept string"
    touched, rest = split_by_keys(texts, F.col("id"), repeated.select("id"))  # texts that can't lose words needn't move
    moved = touched.join(repeated, "id", "left").select("id", "text", "windows")
    still = rest.select("id", "text", F.lit(None).cast("array<long>").alias("windows"))
    return moved.mapInArrow(strip, schema).union(still.mapInArrow(strip, schema))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passage removal leaves of every document: doc_id, n_words, n_removed, kept_sha256."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
