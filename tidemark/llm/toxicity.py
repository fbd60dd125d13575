"""Toxic documents found by compression distance.

Two zstandard dictionaries are trained on labelled texts. Both end in the same ordinary text; the
toxic one also holds the word beginnings that toxic documents use far more often than others, the
ordinary one holds neutral bytes in their place. A window of text that compresses better with the
toxic dictionary therefore repeats toxic wording, and other windows compress alike. How many
windows of a document gain how many bytes is turned into a probability that is calibrated on
labelled documents which the dictionaries have not seen.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = range(4, 13)
_WINDOW, _OVERLAP = 64, 16
_DICTIONARY_BYTES = 4_000
_COMMON_BYTES = 100_000
_LEAST_Z, _LEAST_RATIO = 4.5, 20
_STEPS = np.arange(1, 9)


def _beginnings(text: str) -> set[str]:
    return {word[:n] for word in set(_WORD.findall(text)) for n in _BEGINNINGS if len(word) >= n}


def _distinct(texts: list[str], labels: np.ndarray) -> list[int]:
    """Positions of texts without near copies: one per smallest hash of three words in a row, and label."""
    seen = {}
    for i, text in enumerate(texts):
        words = _WORD.findall(text)
        rows = [zlib.crc32(" ".join(words[k:k + 3]).encode()) for k in range(len(words) - 2)]
        seen.setdefault((min(rows, default=zlib.crc32(text.encode())), labels[i]), i)
    return sorted(seen.values())


def _telling(toxic: list[str], other: list[str]) -> list[str]:
    """Word beginnings that are typical of the toxic texts, the most telling first."""
    here, there = Counter(), Counter()
    for counts, texts in ((here, toxic), (there, other)):
        for text in texts:
            counts.update(_beginnings(text))
    n, m = len(toxic), len(other)
    ranked = []
    for piece, count in here.items():
        p, q = (count + 0.5) / (n + 1), (there[piece] + 0.5) / (m + 1)
        both = (count + there[piece] + 1) / (n + m + 2)
        z = (p - q) / np.sqrt(both * (1 - both) * (1 / n + 1 / m)) if both < 1 else 0.0
        if count >= 4 and z > _LEAST_Z and p > _LEAST_RATIO * q:
            ranked.append((-z, -len(piece), piece))
    out, covered, size = [], set(), 0
    for *_, piece in sorted(ranked):
        if piece not in covered and size < _DICTIONARY_BYTES:
            out.append(piece)
            covered.update(piece[:n] for n in range(len(piece)))
            size += len(piece.encode()) + 1
    return out


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Only repeats of six bytes or more count, so chance matches of a few letters do not."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, chain_log=17, hash_log=17, search_log=6, min_match=6, target_length=64, strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    trained = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=settings)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the weights that turn window gains into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def scorer(self):
        """A function from text to the probability that it is toxic."""
        gains = _gains(self.toxic, self.ordinary)
        return lambda text: float(1 / (1 + np.exp(-np.clip(_features(gains(text)) @ self.weights, -30, 30))))


def _gains(toxic: bytes, ordinary: bytes):
    """A function from text to the bytes that each window saves with the toxic dictionary."""
    a, b = _compressor(ordinary).compress, _compressor(toxic).compress

    def gains(text: str) -> np.ndarray:
        data = text.lower().encode()
        windows = (data[i:i + _WINDOW + _OVERLAP] for i in range(0, len(data), _WINDOW))
        return np.fromiter((len(a(w)) - len(b(w)) for w in windows), np.int64)

    return gains


def _features(gains: np.ndarray) -> np.ndarray:
    """How many windows gain at least 1 to 8 bytes, the number of windows, and a constant."""
    reached = (gains[:, None] >= _STEPS).sum(0)
    return np.concatenate([np.log1p(reached), reached / max(1, len(gains)), [np.log1p(len(gains)) / 8, 1.0]])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(texts: list[str], labels: np.ndarray) -> ToxicityModel | None:
    """Train on labelled texts (1: toxic); None if either label is missing.

    Near copies count once. The probability is fitted on gains with dictionaries of the other half.
    """
    texts = [t.lower() for t in texts]
    rows = _distinct(texts, labels)
    halves = rows[::2], rows[1::2]
    if any(len({int(labels[i]) for i in half}) < 2 for half in halves):
        return None
    x, y = [], []
    for known, unseen in (halves, halves[::-1]):
        gains = _gains(*_dictionaries([texts[i] for i in known], labels[known]))
        x += [_features(gains(texts[i])) for i in unseen]
        y += [float(labels[i]) for i in unseen]
    return ToxicityModel(*_dictionaries([texts[i] for i in rows], labels[rows]), _logistic(np.array(x), np.array(y)))


def _dictionaries(texts: list[str], labels: np.ndarray) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary of labelled texts."""
    toxic, other = ([t for t, label in zip(texts, labels) if label == k] for k in (1, 0))
    pieces = (" " + " ".join(reversed(_telling(toxic, other))) + " ").encode()
    common = " ".join(t[:400] for t in other[:_COMMON_BYTES // 200]).encode()[:_COMMON_BYTES]
    neutral = np.random.default_rng(1).integers(1, 9, len(pieces)).astype(np.uint8).tobytes()
    return common + pieces, common + neutral


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> ToxicityModel | None:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their doc_id.

    Only documents whose crc32(doc_id) mod 4 is not 2 are used; the others are held out.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    return train(sample.column("text").to_pylist(), (sample.column("toxic").to_numpy() > 0).astype(int))


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text): doc_id, held_out, score (0 to 1), predicted.

    ``labels`` (doc_id, toxic) trains the model. ``predicted`` is 1 from ``threshold`` on. Null and
    empty texts get the score of a text without any window. Without labels of both kinds every
    score is 0. One row per row of ``docs``; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probability = model.value.scorer() if model.value else lambda text: 0.0
        for batch in batches:
            scores = pa.array([probability(text.as_py() or "") for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), scores], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    scored = rows.mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns, in one pass.

    Rows are judged by their texts, one by one, so null and repeated doc_ids make no difference. Only the
    texts go to Python and only the verdicts come back.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    @F.arrow_udf("boolean")
    def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        probability = model.value.scorer() if model.value else lambda text: 0.0
        for batch in texts:
            yield pa.array([probability(text.as_py() or "") < threshold for text in batch], pa.bool_())
            pa.default_memory_pool().release_unused()  # the worker outlives the stage

    return docs.where(clean("text"))
