"""Quality classifier: labelled neighbours vote in a latent-semantic space.

A text's features are its trigrams of character classes, which show layout, shouting, symbol
noise and markup in any language, and the share of its words that repeat. Their weighted
counts are projected on the leading singular vectors of a bounded labelled sample. The sample's
vectors are broadcast; every document is compared with all of them as blocked matrix products,
and its nearest ones vote with weights that grow with their similarity.

Defined results for odd rows: null and empty texts have no neighbours and score 0.5, as does
every text when nothing is labelled; repeated rows each give a row; an empty table gives
no rows; extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.labelled import labelled_sample
from tablewright.llm.text_arrays import FOLDED_VALUES, prefix_sums, string_hashes, text_chunks, word_bounds

_CLASS = np.full(256, 1, dtype=np.int32)
for _code, _characters in enumerate(["\t \r\x0b\x0c", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n", ".", ",", "!?", "|", "#*$%&", "<>=/", "\"'`", "()[]{}", ":;", "-_+~^\\@"]):
    _CLASS[np.frombuffer(_characters.encode(), np.uint8)] = _code
_TRIGRAMS = 16**3
_LEVELS = 10
_REPEAT_WEIGHT = 12.0
BLOCK_ROWS = 512


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped trigram counts and the level of word repetition, one row per text."""
    kinds = _CLASS[data]
    trigrams = (kinds[:-2] * 16 + kinds[1:-1]) * 16 + kinds[2:] if len(kinds) > 2 else kinds[:0]
    starts, ends, bounds = word_bounds(data, offsets)
    words = string_hashes(prefix_sums(data, FOLDED_VALUES), starts, ends)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    out = np.zeros((len(offsets) - 1, _TRIGRAMS + _LEVELS), dtype=np.float32)
    for i in range(len(out)):
        a, b = offsets[i], offsets[i + 1]
        if b - a > 2:
            out[i, :_TRIGRAMS] = np.bincount(trigrams[a : b - 2], minlength=_TRIGRAMS) * (1000.0 / (b - a))
        first, last = bounds[i], bounds[i + 1]
        if last - first > 1:
            repeated = 1 - len(np.unique(pairs[first : last - 1])) / (last - first - 1)
            out[i, _TRIGRAMS + min(int(repeated * _LEVELS), _LEVELS - 1)] = np.e**_REPEAT_WEIGHT - 1 if repeated >= 0.3 else 0
    return np.log1p(out)


def _normalised(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)


@dataclass(frozen=True)
class QualityModel:
    """Term weights times singular vectors, and the labelled texts' vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        out = np.full(len(offsets) - 1, 0.5)
        for k in range(0, len(out) if len(self.labels) else 0, BLOCK_ROWS):
            part = offsets[k : k + BLOCK_ROWS + 1]
            latent = _normalised(_features(data[part[0] : part[-1]], part - part[0]) @ self.projection)
            similarity = latent @ self.vectors.T
            if self.neighbours < len(self.labels):
                nearest = np.argpartition(-similarity, self.neighbours, axis=1)[:, : self.neighbours]
            else:
                nearest = np.broadcast_to(np.arange(len(self.labels)), similarity.shape)
            weight = np.clip(np.take_along_axis(similarity, nearest, axis=1), 0, 1).astype(float) ** 8
            total = weight.sum(axis=1)
            known = total > 1e-12
            out[k : k + BLOCK_ROWS][known] = (weight * self.labels[nearest]).sum(axis=1)[known] / total[known]
        return out


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1500, dimensions: int = 48, neighbours: int = 15) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class."""
    sample = labelled_sample(docs, labels, label, per_class)
    blocks = [_features(data, offsets) for batch in sample.select(["text"]).to_batches() for _, data, offsets in text_chunks(batch)]
    if not blocks:
        empty = np.zeros((0, dimensions), np.float32)
        return QualityModel(np.zeros((_TRIGRAMS + _LEVELS, dimensions), np.float32), empty, np.zeros(0), neighbours)
    counts = np.concatenate(blocks)
    weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    weighted = _normalised(counts * weight)
    # Randomised range finder: the leading right singular vectors without a full decomposition.
    basis = weighted.T @ np.random.default_rng(7).standard_normal((len(weighted), min(dimensions + 16, len(weighted)))).astype(np.float32)
    for _ in range(3):
        basis = weighted.T @ (weighted @ np.linalg.qr(basis)[0])
    basis = np.linalg.qr(basis)[0]
    _, _, turned = np.linalg.svd(weighted @ basis, full_matrices=False)
    projection = weight[:, None] * (basis @ turned[:dimensions].T)
    return QualityModel(projection, _normalised(counts @ projection), sample["label"].to_numpy().astype(float), neighbours)


def score_quality(docs: DataFrame, model: QualityModel, score: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``score``: the weighted share of good texts among the neighbours."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c != score]
    position = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch.rename_columns([str(i) for i in range(len(columns))]), str(position)):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shared.value.scores(data, offsets))], [*columns, score])

    rows = docs.select(columns).withColumn("text", F.col("text").cast("string"))
    return rows.mapInArrow(run, rows.withColumn(score, F.lit(0.0)).schema)
