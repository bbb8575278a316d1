"""Toxicity scores from logistic regression over hashed words, trained with FTRL-proximal.

A document is the set of its words, neighbouring word pairs and pairs with one
word left out, hashed to a fixed number of coordinates. Every coordinate has its
own learning rate, and the L1 penalty keeps nearly all weights at zero, so the
model that tasks receive is a short list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import ALPHANUMERIC, mix, pieces, row_of, text_bytes, word_hashes

COORDINATES = 1 << 20
_GAP, _NEXT = np.uint64(0x632BE59BD9B4E019), np.uint64(0xD6E8FEB86659FD93)


@dataclass
class ToxicityModel:
    """Non-zero weights by coordinate; coordinate 0 is the intercept."""

    coordinates: np.ndarray
    weights: np.ndarray


def features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, coordinate) of every word, word pair and pair around one word."""
    words, bounds = word_hashes(raw, offsets, ALPHANUMERIC, fold_case=True)
    row = row_of(bounds)
    rows, found = [row], [words]
    for gap, factor in ((1, _NEXT), (2, _GAP)):
        if len(words) > gap:
            same = row[gap:] == row[:-gap]
            rows.append(row[gap:][same])
            found.append(mix(words[:-gap] * factor + words[gap:])[same])
    return np.concatenate(rows), (np.concatenate(found) % np.uint64(COORDINATES - 1)).astype(np.int64) + 1


def train(examples: list[np.ndarray], labels: np.ndarray, epochs: int = 4, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 6.0, l2: float = 0.0, seed: int = 3) -> ToxicityModel:
    """Fit to examples given as arrays of distinct coordinates."""
    z, n = np.zeros(COORDINATES), np.zeros(COORDINATES)

    def weight(at: np.ndarray) -> np.ndarray:
        pull = z[at]
        return np.where(np.abs(pull) <= l1, 0, (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            at = examples[i]
            w = weight(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    final = weight(np.arange(COORDINATES))
    kept = np.flatnonzero(final)
    return ToxicityModel(kept, final[kept])


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", id_column: str = "doc_id",
        sample_rows: int = 8000) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled rows, chosen by their ids; none give the score 0.5 to all."""
    chance = F.xxhash64(F.col(id_column), F.lit("sample"))
    known = labelled.where(F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).cast("double").alias("label"), chance.alias("chance"))
    # Only ids and their chances are ordered; texts of the chosen rows are read afterwards.
    last = known.select("chance").orderBy("chance").limit(sample_rows).agg(F.max("chance")).first()[0]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            raw, offsets = text_bytes(batch.column(0))
            for low, high in pieces(offsets):
                row, at = features(raw[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                both = np.unique(row * COORDINATES + at)
                cuts = np.searchsorted(both, np.arange(high - low + 1) * COORDINATES)
                packed += [(both[a:b] % COORDINATES).astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(packed, pa.binary())], ["label", "chance", "found"])

    if last is None:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0))
    rows = (
        known.where(F.col("chance") <= last).select("text", "label", "chance")
        .mapInArrow(extract, "label double, chance long, found binary").collect()
    )
    rows.sort(key=lambda r: (r["chance"], bytes(r["found"])))
    examples = [np.concatenate([[0], np.frombuffer(r["found"], np.int32)]) for r in rows]
    return train(examples, np.array([r["label"] for r in rows]))


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``score``) per row, 0 to 1: how likely the text is toxic. Null counts as empty;
    an empty text gets what the intercept says."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(COORDINATES, np.float32)
        weights[model.coordinates] = model.weights
        for batch in batches:
            total = np.full(batch.num_rows, float(weights[0]))
            raw, offsets = text_bytes(batch.column(1))
            for low, high in pieces(offsets):
                row, at = features(raw[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                telling = np.flatnonzero(weights[at])
                both = np.unique(row[telling] * COORDINATES + at[telling])  # presence counts, not repetition
                total[low:high] += np.bincount(both // COORDINATES, weights[both % COORDINATES], high - low)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-total)))], ["id", "score"])

    slim = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return slim.mapInArrow(predict, "id long, score double").withColumnRenamed("id", id_column)
