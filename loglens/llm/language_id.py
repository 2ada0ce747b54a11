"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A three-letter sequence is
bound into one vector: the product of its letters' vectors, rotated by their
positions. A text is the sum of its sequences' vectors, and a language the sum
of its texts. Documents get the language whose centred prototype has the
largest cosine with theirs.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.hashing import text_slices
from loglens.sources.tables import read_table

DIMENSIONS = 512
UNDETERMINED = "und"
#: Letter classes: 0 is everything between words, 1 to 26 are a to z, other letters share the rest.
_CLASSES = 48


@lru_cache(1)
def _class_of() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (_CLASSES - 27)
    return table


@lru_cache(1)
def _letter_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Bound vectors of all letter pairs, and the vectors of third letters."""
    letters = np.random.default_rng(7).integers(0, 2, (_CLASSES, DIMENSIONS)).astype(np.float32) * 2 - 1
    pairs = np.roll(letters, 2, axis=1)[:, None, :] * np.roll(letters, 1, axis=1)[None, :, :]
    return pairs.reshape(-1, DIMENSIONS), letters


def _sequences(texts: pa.Array) -> Iterator[np.ndarray]:
    """Codes of all three-letter sequences of each text; empty if it has no letter."""
    for text in texts:
        classes = _class_of()[np.frombuffer(text.as_py().encode("utf-32-le", "replace"), np.uint32)] if text.is_valid else np.zeros(0, np.uint8)
        if not classes.any():
            yield np.zeros(0, np.int32)
            continue
        around = np.zeros(len(classes) + 2, np.int32)
        around[1:-1] = classes
        around = around[np.concatenate([[True], (around[1:] > 0) | (around[:-1] > 0)])]
        yield (around[:-2] * _CLASSES + around[1:-1]) * _CLASSES + around[2:]


def _bundle(sequences: np.ndarray) -> np.ndarray:
    """Sum of the vectors of all sequences."""
    codes, counts = np.unique(sequences, return_counts=True)
    pairs, letters = _letter_vectors()
    last = codes % _CLASSES
    total = np.zeros(DIMENSIONS, np.float32)
    order = np.argsort(last, kind="stable")
    cuts = np.searchsorted(last[order], np.arange(_CLASSES + 1))
    for letter in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[letter] : cuts[letter + 1]]
        total += letters[letter] * (counts[own].astype(np.float32) @ pairs[codes[own] // _CLASSES])
    return total


def language_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit vectors of the languages of labelled ``docs`` (text, lang), centred on their mean.

    All labels are learned, from all their texts; each takes 4 KB of the model. Rows
    without a label or text are left out.
    """
    docs = docs.where("lang is not null and text is not null").select("text", "lang")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch):
                found: dict[str, list] = {}
                for lang, codes in zip(part.column("lang").to_pylist(), _sequences(part.column("text")), strict=True):
                    found.setdefault(lang, []).append(codes)
                for lang, codes in found.items():
                    sums[lang] = sums.get(lang, 0) + _bundle(np.concatenate(codes)).astype(np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([total.tobytes()])], ["lang", "total"])

    def combine(parts: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(part) for part in parts.column("total").to_pylist()], axis=0)
        return pa.table({"lang": parts.column("lang")[:1], "total": [total.tobytes()]})

    schema = "lang string, total binary"
    sums = {row.lang: np.frombuffer(row.total) for row in docs.mapInArrow(add_up, schema).groupBy("lang").applyInArrow(combine, schema).collect()}
    units = {lang: v / np.linalg.norm(v) for lang, v in sorted(sums.items()) if np.any(v)}
    if len(units) < 2:
        return units
    centre = np.mean(list(units.values()), axis=0)
    return {lang: (v - centre) / max(np.linalg.norm(v - centre), 1e-12) for lang, v in units.items()}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``.

    The score is the cosine with the chosen prototype, 0 if it is negative. Null
    texts, texts without a letter and everything under an empty model get "und"
    and 0. Columns of these names are replaced.
    """
    names = sorted(prototypes)
    model = np.array([prototypes[name] for name in names]).reshape(len(names), DIMENSIONS)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            langs, scores = [], []
            for codes in _sequences(pa.array(batch, pa.string(), from_pandas=True)):
                best, score = UNDETERMINED, 0.0
                if len(codes) and names:
                    own = _bundle(codes)
                    cosines = shared.value @ own / max(float(np.linalg.norm(own)), 1e-12)
                    at = int(np.argmax(cosines))
                    best, score = names[at], float(np.clip(cosines[at], 0, 1))
                langs.append(best)
                scores.append(score)
            yield pd.DataFrame({"lang_pred": langs, "score": scores})

    found = docs.withColumn("lang_pred", identify(F.col(text_col).cast("string")))
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame, languages: Collection[str] | None = None) -> DataFrame:
    """The documents whose text is in one of ``languages``, or in any known one if none are given.

    The model learns from the labelled documents among ``docs`` themselves, other
    languages included. The prediction counts, not the label. Texts that are null or
    have no letters go.
    """
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = predict_language(whole, language_prototypes(docs))
    wanted = F.col("lang_pred") != UNDETERMINED if languages is None else F.col("lang_pred").isin(*languages)
    return found.where(wanted).select("doc.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, data_dir, "documents")
    prototypes = language_prototypes(docs.where(~held_out()))
    return predict_language(docs.select("doc_id", "text"), prototypes).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
