"""Languages of texts by error-correcting output codes.

Every language gets a codeword. One binary classifier per bit, over byte n-grams, tells the
languages whose codewords have the bit from the others. A text gets the language whose codeword
loses least against all bits; a bit weighs by how well its classifier separates the training texts.
A few wrong bits are corrected by the distance between codewords, and near ties are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import byte_blocks

_SIZE = 1 << 16
_GRAMS = (1, 2, 3)
_EVIDENCE = 30
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to 6 languages get every way to part them in two, which is the largest distance there is.
    More get random halves, 12 bits for each doubling of their number.
    """
    if n <= 6:
        bits = [[1 if (split >> i) & 1 else -1 for i in range(n)] for split in range(1, 1 << max(0, n - 1))]
    else:
        rng = np.random.default_rng(n)
        half = np.repeat([1, -1], [n - n // 2, n // 2])
        bits = [rng.permutation(half) for _ in range(12 * int(np.ceil(np.log2(n))))]
    return np.array(bits, np.float32).reshape(-1, n).T


def _indices(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, the table row of the n-gram at each byte; the last row where it would cross texts."""
    low = _LOWER[data].astype(np.uint32)
    ends = offsets[1:][np.diff(offsets) > 0]
    for n in _GRAMS:
        h = np.zeros(len(low), np.uint32)
        for k in range(n):
            h[:len(low) - k] = h[:len(low) - k] * np.uint32(0x9E3779B1) + low[k:] + np.uint32(1)
        h = (h * np.uint32(0x85EBCA6B)) >> np.uint32(16)
        for k in range(1, n):
            h[np.maximum(ends - k, 0)] = _SIZE
        yield h


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    tables: list[np.ndarray]
    bit_weights: np.ndarray

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and bit, the evidence for the bit; whole texts count, up to a fixed certainty."""
        sizes = np.diff(offsets)
        out = np.zeros((len(sizes), self.codes.shape[1]), np.float64)
        full = np.flatnonzero(sizes)
        if len(full):
            for table, rows in zip(self.tables, _indices(data, offsets)):
                out[full] += np.add.reduceat(table[rows], offsets[full], axis=0, dtype=np.float64)
        return out / np.maximum(sizes, 1)[:, None] * np.minimum(sizes, _EVIDENCE)[:, None]

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest codeword, and its share against the others."""
        loss = np.stack([np.logaddexp(0, -margins * code) @ self.bit_weights for code in self.codes], 1)
        share = np.exp(loss.min(1, keepdims=True) - loss)
        return loss.argmin(1), 1 / share.sum(1)


def train(texts: pa.ChunkedArray, languages: list[str]) -> LanguageModel | None:
    """Train on texts and their languages; None without any."""
    names, label = np.unique(np.array(languages, object).astype(str), return_inverse=True)
    if not len(names):
        return None
    codes = codewords(len(names))
    counts = [np.zeros((len(names), _SIZE + 1)) for _ in _GRAMS]
    for first, end, data, offsets in byte_blocks(texts):
        owner = np.repeat(label[first:end], np.diff(offsets))
        for count, rows in zip(counts, _indices(data, offsets)):
            np.add.at(count, (owner, rows), 1)
    tables = []
    for count in counts:
        count = count[:, :_SIZE]
        share = (count + 0.05) / (count.sum(1, keepdims=True) + 0.05 * _SIZE)
        table = np.zeros((_SIZE + 1, codes.shape[1]), np.float32)
        for bit, side in enumerate(codes.T):
            table[:_SIZE, bit] = np.log(share[side > 0].mean(0)) - np.log(share[side < 0].mean(0))
        tables.append(table)
    model = LanguageModel(list(names), codes, tables, np.ones(codes.shape[1]))
    right = [(np.sign(model.margins(data, offsets)) == codes[label[first:end]]) for first, end, data, offsets in byte_blocks(texts)]
    rate = np.clip(np.concatenate(right).mean(0), 0.5, 0.999) if codes.shape[1] else np.ones(0)
    weights = np.log(rate / (1 - rate)) + 1e-3
    return LanguageModel(list(names), codes, tables, weights / max(weights.sum(), 1e-9))


def fit(docs: DataFrame, per_language: int = 1_000) -> LanguageModel | None:
    """Train on at most ``per_language`` documents of each language, chosen by a hash of their doc_id.

    Only documents with a language whose crc32(doc_id) mod 5 is not 0 are used; the others are held out.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where(F.col("lang").isNotNull() & ~held_out()).select("doc_id", "lang")
    chosen = known.withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language).select("doc_id", F.col("lang").alias("known"))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    return train(texts.column("text"), texts.column("known").to_pylist())


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def identify_languages(docs: DataFrame, ambiguous_below: float = 0.7) -> DataFrame:
    """The language of every whole text of ``docs`` (doc_id, text, lang).

    Columns: doc_id, held_out, lang_pred, score (share of the nearest codeword, 0 to 1) and ambiguous
    (a score below ``ambiguous_below``). A null text, or one without a letter, is ``und`` with score 0,
    and so is every text when no language is known. One row per row of ``docs``; other columns are
    ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            names, scores = [], []
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            for first, end, data, offsets in byte_blocks(batch.column("text")):
                if known is None:
                    best, score = np.zeros(end - first, int), np.zeros(end - first)
                else:
                    best, score = known.decode(known.margins(data, offsets))
                some = letters[first:end] & (known is not None)
                names += [known.languages[b] if ok else "und" for b, ok in zip(best, some)]
                scores.append(np.where(some, score, 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()),
                 pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    found = rows.mapInArrow(identify, "doc_id long, held_out boolean, lang_pred string, score double")
    return found.withColumn("ambiguous", F.col("score") < ambiguous_below)
