"""Text quality by compression.

Two Zstandard dictionaries are built, one from good and one from bad labelled texts. A text
that the good dictionary shortens more than the bad one is likely good. The size difference
per byte, calibrated on labelled texts that took no part in the dictionaries, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import first_by_hash, ship_code

# Texts are compressed piece by piece, so that the dictionary matters as much at the end of
# a long text as at its start.
PIECE_BYTES = 500
DICTIONARY_BYTES = 112_640
# A short text says little: it counts as if so many typical good bytes came with it.
PRIOR_BYTES = 100


def _pieces(data: bytes) -> list[bytes]:
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: their raw content serves as well
        return b"".join(pieces)[-DICTIONARY_BYTES:]


class _Compressors:
    def __init__(self, good: bytes, bad: bytes) -> None:
        self.good, self.bad = self._compressor(good), self._compressor(bad)

    @staticmethod
    def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        loaded = zstandard.ZstdCompressionDict(dictionary)
        loaded.precompute_compress(level=3)
        return zstandard.ZstdCompressor(dict_data=loaded, write_content_size=False, write_dict_id=False)

    def saving(self, data: bytes) -> int:
        """Bytes by which the good dictionary compresses `data` further than the bad one."""
        return sum(len(self.bad.compress(p)) - len(self.good.compress(p)) for p in _pieces(data))


@dataclass(frozen=True)
class CompressionClassifier:
    """Both dictionaries and the calibration of the saving per byte."""

    good: bytes
    bad: bytes
    typical_saving: float
    slope: float
    intercept: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality of each text; null counts as empty."""
        if not self.slope:
            return np.full(len(texts), 0.5)
        compressors = _Compressors(self.good, self.bad)
        data = [(t or "").encode("utf-8", "replace") for t in texts]
        saving = np.array([compressors.saving(d) for d in data], dtype=float)
        rate = _rate(saving, np.array([len(d) for d in data], dtype=float), self.typical_saving)
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * rate, -500, 500)))


def _rate(saving: np.ndarray, size: np.ndarray, typical: float) -> np.ndarray:
    return (saving + typical * PRIOR_BYTES) / (size + PRIOR_BYTES)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression (Newton's method)."""
    centre, spread = x.mean(), x.std() or 1.0
    a = np.column_stack([np.ones(len(x)), (x - centre) / spread])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -500, 500)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2)
        w -= np.linalg.solve(hessian, a.T @ (p - y) + 0.01 * w)
    return w[1] / spread, w[0] - w[1] * centre / spread


def fit(good: list[str], bad: list[str]) -> CompressionClassifier:
    """Fit on texts of either kind.

    Each half of the texts is scored with dictionaries of the other half to calibrate. With
    fewer than two texts of a kind there is nothing to learn, and every score is one half.
    """
    if min(len(good), len(bad)) < 2:
        return CompressionClassifier(b"", b"", 0.0, 0.0, 0.0)
    kinds = [[t.encode("utf-8", "replace") for t in texts] for texts in (good, bad)]
    seen = []
    for half in (0, 1):
        compressors = _Compressors(*(_dictionary(texts[half::2]) for texts in kinds))
        seen += [(compressors.saving(t), len(t), label) for texts, label in zip(kinds, (1, 0)) for t in texts[1 - half :: 2]]
    saving, size, label = np.array(seen, dtype=float).T
    typical = float(np.median((saving / np.maximum(size, 1))[label == 1]))
    slope, intercept = _logistic(_rate(saving, size, typical), label)
    return CompressionClassifier(_dictionary(kinds[0]), _dictionary(kinds[1]), typical, float(slope), float(intercept))


def training_texts(
    docs: DataFrame, labels: DataFrame, texts_per_class: int = 1000, max_chars: int = 20_000
) -> tuple[list[str], list[str]]:
    """A fixed sample of good (quality 1) and bad (quality 0) labelled texts.

    At most `texts_per_class` labels of each kind are taken in the order of a hash of their
    doc_id; empty texts and those over `max_chars` are then left out. The sample, and so what
    reaches the driver, is bounded by these two parameters. Of repeated rows of a document, the
    first text counts. Null labels take no part.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(F.col("doc_id").isNotNull())
    chosen = [first_by_hash(known.where(F.col("quality") == q), "doc_id", texts_per_class) for q in (1, 0)]
    texts = docs.select("doc_id", "text").where(F.char_length("text").between(1, max_chars))
    found = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = found.groupBy("doc_id", "quality").agg(F.min("text").alias("text")).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").collect()
    return [r.text for r in rows if r.quality == 1], [r.text for r in rows if r.quality == 0]


def with_quality_score(docs: DataFrame, model: CompressionClassifier, column: str = "quality_score") -> DataFrame:
    """`docs` with the score of each whole text; only the text is looked at."""
    ship_code(__name__)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()))

    return docs.withColumn(column, score(F.col("text")))
