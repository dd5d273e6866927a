"""Document quality by regularised quadratic discriminant analysis.

Statistics of every whole text are put on scales on which they are roughly normal.  Each
class is a normal distribution whose covariance is shrunk towards the pooled covariance
and its diagonal.  A document's score is the posterior probability of the good class:
the logistic function of the difference of the two log densities, whose Mahalanobis terms
use Cholesky factors computed once when the model is fitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.quality_rules import repeated_words
from vigil.llm.text import map_arrow, per_slice, text_bytes

FEATURES = ["length", "word_length", "word_length_spread", "distinct_words", "repeated_neighbours", "repeated_windows",
            "capitals", "punctuation", "symbols", "digits", "line_length"]
#: Weight of the pooled covariance, and of the diagonal, in each class's covariance.
SHRINK_POOLED = 0.1
SHRINK_DIAGONAL = 0.05

_CAPITALS = bytes(range(65, 91))
_PUNCTUATION = b"!?;:\"'()[]{}"
_SYMBOLS = b"#*$%&|<>=_~^/\\@+"
_DIGITS = b"0123456789"


def _share(part: float, whole: float) -> float:
    """Log odds of a share, kept finite for shares of none and all."""
    return float(np.log((part + 0.5) / (max(whole - part, 0) + 0.5 + whole * 0.01)))


def document_features(text: bytes) -> list[float]:
    """The transformed statistics of one text, in the order of ``FEATURES``."""
    words, size = text.split(), len(text)
    count = len(words)
    lengths = np.fromiter(map(len, words), np.float64, count) if count else np.zeros(1)
    held = lambda chars: size - len(text.translate(None, chars))
    neighbours = sum(map(bytes.__eq__, words, words[1:]))
    return [float(np.log1p(count)), float(np.log1p(lengths.mean())), float(np.log1p(lengths.std())),
            float(np.log((len(set(words)) + 1) / (count + 1))), _share(neighbours, count), _share(repeated_words(words), count),
            _share(held(_CAPITALS), size), _share(held(_PUNCTUATION), size), _share(held(_SYMBOLS), size),
            _share(held(_DIGITS), size), float(np.log1p(size / (text.count(b"\n") + 1)))]


def _features(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = np.array([document_features(t) for t in text_bytes(batch, 1)])
    return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T)], ["id", *FEATURES])


def quality_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the features of every row; a null text counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_arrow(rows, per_slice(_features, 1), f"id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


@dataclass(frozen=True)
class QualityModel:
    """Means and inverse Cholesky factors of both classes, and what the densities leave out."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1 for every row of features."""
        density = [o - 0.5 * (((rows - m) @ f.T) ** 2).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -500, 500)))


def fit_quality_model(labelled: DataFrame, label_col: str = "label") -> QualityModel:
    """Fit on feature rows with a label of 0 or 1; rows with any other label are left out.

    Counts, sums and products are aggregated by Spark; only these moments reach the
    driver.  A class without rows takes the other's moments, so that scores then follow
    the counts alone; without any labelled rows every score is one half.
    """
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    moments = {int(r[0]): r for r in labelled.where(F.col(label_col).isin(0, 1)).groupBy(label_col).agg(
        F.count("*"), *(F.sum(f) for f in FEATURES), *(F.sum(F.col(a) * F.col(b)) for a, b in pairs)).collect()}
    size = len(FEATURES)
    counts, means, scatter = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for label, row in moments.items():
        counts[label] = row[1]
        means[label] = np.array(row[2:2 + size]) / row[1]
        scatter[label][np.triu_indices(size)] = row[2 + size:]
        scatter[label] += np.triu(scatter[label], 1).T
        scatter[label] -= row[1] * np.outer(means[label], means[label])
    pooled = scatter.sum(0) / max(counts.sum(), 1) + 1e-4 * np.eye(size)
    fitted = []
    for label in (0, 1):
        known = counts[label] > 0
        own = scatter[label] / counts[label] if known else pooled
        mixed = (1 - SHRINK_POOLED) * own + SHRINK_POOLED * pooled
        mixed = (1 - SHRINK_DIAGONAL) * mixed + SHRINK_DIAGONAL * np.diag(np.diag(mixed))
        factor = np.linalg.inv(np.linalg.cholesky(mixed))
        prior = np.log((counts[label] + 1) / (counts.sum() + 2))
        fitted.append((means[label] if known else means[1 - label], factor, float(prior + np.log(np.diag(factor)).sum())))
    return QualityModel(*map(list, zip(*fitted)))


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher: class 1 is likelier) of every feature row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(f).to_numpy() for f in FEATURES])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.probability(rows))], ["id", "score"])
    kind = features.schema["id"].dataType.simpleString()
    return map_arrow(features.select("id", *FEATURES), run, f"id {kind}, score double")
