"""Benchmark items that leaked into documents, word for word or paraphrased.

Passages of 48 words, every 16 words of every text, are compared with all benchmark items in a latent
space. It comes from a randomised singular value decomposition of the TF-IDF matrix of the passages,
stacked on that of the items, so it holds the directions in which the corpus varies most and those of
the items. Passages with a high enough cosine are candidates. They are verified where they stand: by
the longest common subsequence of the telling words of the item and of the text around the passage,
and, for paraphrases that keep less of it, by whether the end of the item, its answer, is there. A
long item is searched for in pieces, as a passage has little in common with all of it, but verified
as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.row_keys import keyed, without_rows
from tidemark.llm.shingle_join import words
from tidemark.llm.sums import summed
from tidemark.llm.texts import byte_blocks

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_STEP, _STEPS = 16, 3
_CORPUS_RANK = 16
_PIECE = 256
_PIECES_AT_ONCE = 192
_ROWS_AT_ONCE = 1 << 12
_BLOCK_BYTES = 1 << 18


def _features(word: np.ndarray) -> np.ndarray:
    return (word >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)


def word_counts(texts: DataFrame) -> np.ndarray:
    """How often the words of each feature occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        cells = np.zeros(_FEATURES, np.int64)
        for batch in batches:
            for _, _, data, offsets in byte_blocks(batch.column("text")):
                cells += np.bincount(_features(words(data, offsets)[0]), minlength=_FEATURES)
        return cells

    return summed(texts, count, _FEATURES, "<i8")


def word_weights(counts: np.ndarray) -> np.ndarray:
    """Inverse frequency of each feature; those above a thousandth of all words hardly count."""
    return np.log1p(counts.sum() / (1000.0 * (1 + counts)))


def _steps(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the steps of 16 words in texts laid end to end, and the text of each."""
    n = -(-np.diff(first) // _STEP)
    text = np.repeat(np.arange(len(n)), n)
    return first[text] + _STEP * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)), text


def _rows(at: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The features of every step, one step a column; short steps are filled with the empty feature."""
    place = start + np.arange(_STEP)[:, None]
    return np.where(place < end, np.append(at, np.zeros(_STEP, np.int64))[place], _FEATURES)


def _sums(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the table's rows for each step. The table's last row is zero."""
    out = table[rows[0]]
    for row in rows[1:]:
        out += table[row]
    return out


def _with_empty(table: np.ndarray) -> np.ndarray:
    return np.concatenate([table, np.zeros((1, *table.shape[1:]), table.dtype)])


def corpus_directions(texts: DataFrame, weight: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix A, scaled by their singular values.

    One pass: every task adds A'A times a random matrix over its passages; the vectors follow from
    that product alone.
    """
    test = np.random.default_rng(11).standard_normal((_FEATURES, _CORPUS_RANK)).astype(np.float32)
    shared = texts.sparkSession.sparkContext.broadcast((_with_empty(weight.astype(np.float32) ** 2), _with_empty(test * weight[:, None].astype(np.float32))))

    def multiply(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        squares, weighted = shared.value
        out = np.zeros((_FEATURES + 1, _CORPUS_RANK), np.float32)
        for batch in batches:
            for _, _, data, offsets in byte_blocks(batch.column("text"), _BLOCK_BYTES):
                word, first = words(data, offsets)
                if not len(word):
                    continue
                start, text = _steps(first)
                rows = _rows(_features(word), start, first[text + 1])
                passage = _sums(weighted, rows) / np.maximum(_sums(squares, rows), 1e-6)[:, None]
                # Add each passage to the rows of its words: sort by word, then take differences of running sums.
                order = np.argsort(rows, axis=None, kind="stable")
                at = rows.ravel()[order]
                new = np.flatnonzero(np.diff(at, prepend=-1))
                sums = np.cumsum(passage[order % len(start)], axis=0, dtype=np.float64)
                last = np.append(new[1:], len(at)) - 1
                out[at[new]] += np.diff(sums[last], axis=0, prepend=np.zeros((1, _CORPUS_RANK)))
        return (out[:-1] * np.sqrt(squares[:-1])[:, None]).ravel()

    product = summed(texts, multiply, _FEATURES * _CORPUS_RANK, "<f4").reshape(_FEATURES, _CORPUS_RANK)
    if not product.any():
        return product
    values, turn = np.linalg.eigh(test.T @ product)
    kept = values > values.max() * 1e-6
    return product @ (turn[:, kept] / np.sqrt(values[kept]))


@dataclass(frozen=True)
class _Items:
    """A block of benchmark items, or pieces of long ones: vectors in the latent space, and telling words.

    All but the vector is that of the whole item. ``owner`` is the first piece of the same item.
    ``row`` leads from a feature to its row in ``table``, which has a column for each item. ``most`` is
    the largest entry of that row, ``square`` the squared weight of the feature.
    """

    ids: list
    row: np.ndarray
    table: np.ndarray
    most: np.ndarray
    square: np.ndarray
    words: list[list[int]]
    sets: list[set[int]]
    answers: list[list[int]]
    plain: list[bool]
    length: list[int]
    owner: list[int]


def _common_length(pattern: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, one machine word of bits at a time."""
    places: dict[int, int] = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(pattern)) - 1
    open_ = full
    for word in text:
        hit = open_ & places.get(word, 0)
        if hit:
            open_ = ((open_ + hit) | (open_ - hit)) & full
    return len(pattern) - open_.bit_count()


def _prepared(items: list, counts: np.ndarray, weight: np.ndarray, corpus: np.ndarray) -> _Items | None:
    telling = _telling(counts)
    ids, vectors, content, answers, plain, length, owner = [], [], [], [], [], [], []
    for item in items:
        data = np.frombuffer((item["text"] or "").encode(), np.uint8)
        word, _ = words(data, np.array([0, len(data)]))
        at = _features(word)
        kept = word[telling[at]]
        if not len(word):
            continue
        # An item of common words only is compared by all of them.
        common = len(kept) < 4
        compared = (word if common else kept).tolist()
        first = len(ids)
        for piece in np.array_split(at, -(-len(at) // _PIECE)):
            vector = np.bincount(piece, minlength=_FEATURES) * weight
            if not vector.any():
                continue
            ids.append(item["item_id"])
            vectors.append((np.flatnonzero(vector), vector[vector != 0] / np.linalg.norm(vector)))
            plain.append(common)
            content.append(compared)
            answers.append(compared[-max(2, len(compared) // 4):])
            length.append(len(word))
            owner.append(first)
    if not ids:
        return None
    stacked = np.empty((_FEATURES, len(ids) + corpus.shape[1]), np.float32)
    stacked[:, len(ids):] = corpus / (np.linalg.norm(corpus, axis=0).max(initial=0) or 1.0)
    stacked[:, :len(ids)] = 0
    for k, (at, values) in enumerate(vectors):
        stacked[at, k] = values
    # The singular value decomposition of a tall matrix, by way of its small product with itself.
    # Weak directions of the latent space count less; words that often stand by an item's words gain weight.
    product = (stacked.T @ stacked).astype(np.float64)
    square, turn = np.linalg.eigh(product)
    kept = square > square.max() * 1e-8
    turn, square = turn[:, kept], square[kept]
    into = (turn / (square + 0.1)) @ (turn.T @ product[:, :len(ids)])
    into /= np.sqrt(np.einsum("ij,ij->j", into, product @ into))
    # Few features have a say in an item. The others are left out block by block, never held all at once.
    used, entries = [], []
    for begin in range(0, _FEATURES, _ROWS_AT_ONCE):
        latent = stacked[begin:begin + _ROWS_AT_ONCE] @ into.astype(np.float32)
        latent[np.abs(latent) < 0.01] = 0
        some = np.flatnonzero(latent.any(1))
        used.append(begin + some)
        entries.append(latent[some] * weight[begin + some, None].astype(np.float32))
    used = np.concatenate(used)
    table = np.concatenate([*entries, np.zeros((1, len(ids)), np.float32)])
    row = np.full(_FEATURES + 1, len(used))
    row[used] = np.arange(len(used))
    return _Items(ids, row, table, table.max(1)[row], np.append(weight ** 2, 0), content, [set(c) for c in content], answers, plain, length, owner)


def _telling(counts: np.ndarray) -> np.ndarray:
    """Features that make up less than a thousandth of all words, or less than three occurrences."""
    return counts < np.maximum(counts.sum() / 1000, 3)


def _reach(length: int) -> tuple[int, int]:
    """How many words before and after the start of a passage an item of so many words can take, with a quarter added.

    The passage at the start of an item that ends within five steps has all of it in a fixed range.
    """
    length += length // 4
    return (_STEP * 2, _STEP * (_STEPS + 2)) if length <= _STEP * (_STEPS + 2) else (length, length + _STEP * _STEPS)


def _matches(items: _Items, telling: np.ndarray, data: np.ndarray, offsets: np.ndarray, cosine: float, shared: float, paraphrased: float) -> list[tuple]:
    """Leaks (text, item, cosine, share of the item, whether its answer is there) in one block of texts."""
    word, first = words(data, offsets)
    if not len(word):
        return []
    at = _features(word)
    start, text = _steps(first)
    rows = _rows(at, start, first[text + 1])
    most, square = items.most[rows].sum(0), items.square[rows].sum(0)
    follows = [np.flatnonzero(text[k:] == text[:-k]) for k in range(1, _STEPS)]
    bound, norm = most.copy(), square.copy()
    for k, step in enumerate(follows, 1):
        bound[step] += most[step + k]
        norm[step] += square[step + k]
    # No item can reach the cosine where even the largest entries together do not.
    near_any = np.flatnonzero(bound >= cosine * np.sqrt(np.maximum(norm, 1e-12)))
    if not len(near_any):
        return []
    scores = _sums(items.table, items.row[rows[:, near_any]])
    for k, step in enumerate(follows, 1):
        more = np.flatnonzero(np.isin(near_any, step))
        scores[more] += _sums(items.table, items.row[rows[:, near_any[more] + k]])
    scores /= np.sqrt(np.maximum(norm[near_any], 1e-12))[:, None]
    told = telling[at]
    found: dict[tuple[int, int], tuple] = {}
    seen = set()
    for at_score, piece in np.argwhere(scores >= cosine).tolist():
        step, item = near_any[at_score], items.owner[piece]
        key = (int(text[step]), item)
        if found.get(key, (0, 0, 0, 0))[3] == 1:
            continue
        content = items.words[item]
        before, after = _reach(items.length[item])
        low = max(first[key[0]], start[step] - before)
        high = min(first[key[0] + 1], start[step] + after)
        if (item, low, high) in seen:
            continue
        seen.add((item, low, high))
        near = word[low:high] if items.plain[item] else word[low:high][told[low:high]]
        near = near.tolist()
        if len(items.sets[item].intersection(near)) < paraphrased * len(items.sets[item]) * 0.5:
            continue
        share = _common_length(content, near) / len(content)
        answer = share >= paraphrased and _common_length(items.answers[item], near) >= 0.8 * len(items.answers[item])
        if (share >= shared or (share >= paraphrased and answer)) and share > found.get(key, (0, 0, 0, 0))[3]:
            found[key] = (*key, float(scores[at_score, piece]), share, answer)
    return list(found.values())


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.1, shared: float = 0.6, paraphrased: float = 0.45) -> DataFrame:
    """Benchmark items in the whole texts of ``docs`` (doc_id, text): doc_id, item_id, cosine, share, answer.

    An item leaked if ``share`` of its telling words, in order, is at least ``shared``, or at least
    ``paraphrased`` with its last quarter there (``answer``). ``benchmark``: item_id, text; it is
    searched in blocks of 192 items, so its size is not limited, nor is that of an item. Null and empty texts and items
    match nothing; repeated items count once. Other columns are ignored.
    """
    texts = docs.select("text")
    spark = docs.sparkSession
    counts = word_counts(texts)
    weight = word_weights(counts)
    corpus = corpus_directions(texts, weight)
    telling = _telling(counts)
    out = spark.createDataFrame([], "doc_id long, item_id long, cosine double, share double, answer boolean")
    for block in _blocks(benchmark.select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text").toLocalIterator()):
        prepared = _prepared(block, counts, weight, corpus)
        if prepared:
            out = out.union(_searched(docs, spark.sparkContext.broadcast((prepared, telling)), cosine, shared, paraphrased))
    return out


def _blocks(items: Iterator) -> Iterator[list]:
    """Whole items, up to 192 pieces at once; an item of more pieces is a block of its own."""
    block, size = [], 0
    for item in items:
        pieces = max(1, -(-len((item["text"] or "").split()) // _PIECE))
        if block and size + pieces > _PIECES_AT_ONCE:
            yield block
            block, size = [], 0
        block.append(item)
        size += pieces
    if block:
        yield block


def _searched(docs: DataFrame, items, cosine: float, shared: float, paraphrased: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, telling = items.value
        for batch in batches:
            ids = batch.column("doc_id")
            for begin, _, data, offsets in byte_blocks(batch.column("text"), _BLOCK_BYTES):
                found = _matches(block, telling, data, offsets, cosine, shared, paraphrased)
                if found:
                    text, item, score, share, answer = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([begin + t for t in text])), pa.array([block.ids[i] for i in item], pa.int64()),
                         pa.array(score, pa.float64()), pa.array(share, pa.float64()), pa.array(answer, pa.bool_())],
                        ["doc_id", "item_id", "cosine", "share", "answer"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, cosine double, share double, answer boolean")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str | None = None) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    ``key`` names a stored column of numbers that tells the rows apart; without it, ``docs`` is written
    once with such a column. A doc_id may be missing or repeat.
    """
    rows, by = keyed(docs, key)
    leaked = find_leaks(rows.select(F.col(by).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(by)).distinct()
    return without_rows(rows, leaked, by).select(docs.columns)
