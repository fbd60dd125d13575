"""Log probabilities of texts under a self-attention model and under word counts of the corpus.

1. Texts are cut into words. A block of texts keeps its distinct words once, and each text as places in
   that list, with an end mark after its last word.
2. The lists are dealt by a hash of the words, in parcels. Where all parcels with a word meet, it is counted
   over the training texts and encoded into subwords of a given vocabulary, once.
3. The attention model starts from some of the training texts. Then tasks fit it to every training text, each
   to its own, and their weights are averaged. How often subwords occur comes from all of them too.
4. Every block gets the counts and subwords of its own words back and scores its texts.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import attention
from tidemark.llm.bpe import SPLIT
from tidemark.llm.hashing import SubstringHasher
from tidemark.llm.sums import summed
from tidemark.llm.texts import byte_blocks
from tidemark.workspace import stored

END = "\n"  # no word holds white space, so this stands for the end of a text
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_SPACE = re.compile(r"\s")
_COUNTED = 1 << 16  # subword ids are below this


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; one without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


@lru_cache(maxsize=2)
def _encoder(ranks: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder, and for every subword whether it begins with a blank."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    known = {base64.b64decode(token): int(rank) for token, rank in pairs}
    begins = np.zeros(_COUNTED, bool)
    begins[[rank for token, rank in known.items() if token[:1] == b" "]] = True
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={}, mergeable_ranks=known), begins


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Cut texts into lower-case words and an END each: places in a list of words, the list, tokens per text."""
    data = _LOWER[data]
    solid = ~_BLANK[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    solid_before = np.cumsum(solid) - solid
    bounds = np.append(solid_before[starts], solid.sum()).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[solid])).dictionary_encode()
    ends = np.searchsorted(starts, offsets[1:])
    tokens = np.insert(words.indices.to_numpy(), ends, len(words.dictionary))
    return tokens, pa.concat_arrays([words.dictionary.cast(pa.string()), pa.array([END])]), np.diff(ends, prepend=0) + 1


_WORD_ROWS = "block long, bucket long, doc_id array<long>, held_out array<boolean>, sizes array<long>, places binary, words string, counts binary"


def _blocks(texts: DataFrame, block_bytes: int, buckets: int) -> DataFrame:
    """Blocks of texts (doc_id, held_out, text), and the distinct words of each in parcels.

    A block has one row of its own (bucket null), with its texts as places in its list of words, and one
    row for every bucket that some of its words fall into by hash. The parcels in the order of their
    buckets are the list. ``counts`` has how often training texts of the block hold each word.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, end, data, offsets in byte_blocks(batch.column("text"), block_bytes):
                tokens, words, sizes = words_of(data, offsets)
                held = batch.column("held_out")[first:end]
                counts = np.bincount(tokens[np.repeat(~held.to_numpy(zero_copy_only=False), sizes)], minlength=len(words))
                ends = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
                bucket = SubstringHasher(np.frombuffer(words.buffers()[2], np.uint8, ends[-1])).of(ends[:-1], ends[1:]) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                place = np.empty(len(words), "<u2" if len(words) <= 1 << 16 else "<u4")
                place[order] = np.arange(len(words))
                some, starts = np.unique(bucket[order], return_index=True)
                n = len(some)
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(words)), pa.int32()), words.take(pa.array(order)))
                alone = [[batch.column("doc_id")[first:end].to_pylist()], [held.to_pylist()], [sizes.tolist()], [place[tokens].tobytes()]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block] * (n + 1)), pa.array([None, *some.tolist()], pa.int64()),
                    *[pa.array(c + [None] * n, t) for c, t in zip(alone, (pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary()))],
                    pa.concat_arrays([pa.nulls(1, pa.string()), pc.binary_join(lists, " ")]),
                    pa.array([None, *[c.astype("<u4").tobytes() for c in np.split(counts[order], starts[1:])]], pa.binary())],
                    ["block", "bucket", "doc_id", "held_out", "sizes", "places", "words", "counts"])
                block += 1

    return texts.mapInArrow(cut, _WORD_ROWS)


def _subwords(words: list[str], encoder: tiktoken.Encoding, begins: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The subwords of all words, one after another, and how many each has."""
    apart = [_SPACE.search(w) for w in words]  # END and words with other white space
    ids = np.array(encoder.encode_ordinary("".join(" " + w for w, odd in zip(words, apart) if not odd)), np.int64)
    plain = iter(np.split(ids, np.flatnonzero(begins[ids])[1:]))
    pieces = [np.array([end] if w == END else encoder.encode_ordinary(" " + w)) if odd else next(plain) for w, odd in zip(words, apart)]
    return np.concatenate(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))


def _answers(parcels: DataFrame, ranks, end: int, buckets: int) -> DataFrame:
    """For every parcel of words: their counts over all blocks, and their subwords with the number of each.

    ``tokens`` adds up to the training tokens of the corpus and ``distinct`` to their different words.
    """
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not sum(map(len, received)):
            return
        parcels = pa.Table.from_batches(received)
        lists = pc.split_pattern(parcels.column("words").combine_chunks().cast(pa.large_string()), " ")
        coded = lists.flatten().dictionary_encode()
        at = coded.indices.to_numpy()
        own = np.frombuffer(b"".join(parcels.column("counts").to_pylist()), "<u4")
        counts = np.bincount(at, own, len(coded.dictionary)).astype("<i8")
        subwords, sizes = _subwords(coded.dictionary.to_pylist(), *_encoder(ranks.value), end)
        first, distinct = np.cumsum(sizes) - sizes, int((counts > 0).sum())
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        for block, bucket, start, stop in zip(parcels.column("block"), parcels.column("bucket"), np.append(0, ends[:-1]), ends):
            places = at[start:stop]
            row = (block.as_py(), bucket.as_py(), int(own[start:stop].sum()), distinct, own[start:stop].tobytes(), counts[places].tobytes(),
                   sizes[places].astype("<u4").tobytes(), _spread(subwords, first, sizes, places).astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in row], ["block", "bucket", "tokens", "distinct", "own", "counts", "taken", "subwords"])
            distinct = 0

    return parcels.select("block", "bucket", "words", "counts").repartition(buckets, "bucket").mapInArrow(
        answer, "block long, bucket long, tokens long, distinct long, own binary, counts binary, taken binary, subwords binary")


def _subword_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    total = np.zeros(_COUNTED)
    for batch in batches:
        own, taken, subwords = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("own", "<u4"), ("taken", "<u4"), ("subwords", "<u2")))
        total += np.bincount(subwords, np.repeat(own, taken), _COUNTED)
    return total


def _spread(flat: np.ndarray, first: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The parts of ``flat`` that begin at ``first`` and have ``sizes``, in the order of ``places``."""
    taken = sizes[places]
    shift = first[places] - (np.cumsum(taken) - taken)
    return flat[np.repeat(shift, taken) + np.arange(taken.sum())]


def _sampled_windows(texts: DataFrame, ranks, end: int, share: float, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of a ``share`` of the training texts, up to ``most`` from anywhere in each."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = _encoder(ranks.value)
        chance = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for _, _, data, offsets in byte_blocks(batch.column("text"), 1):
                tokens, words, _ = words_of(data, offsets)
                text = " ".join(["", *words.take(pa.array(tokens[:-1])).to_pylist()])
                ids = np.array([*encoder.encode_ordinary(text), end], np.int32)
                read, wanted, _ = attention.windows(ids, np.array([len(ids)]), end)
                rows = chance.permutation(len(read))[:most]
                yield pa.RecordBatch.from_arrays([pa.array([np.hstack([read, wanted])[rows].astype("<i4").tobytes()], pa.binary())], ["cells"])

    chosen = texts.where(~F.col("held_out") & (F.rand(7) < share)).mapInArrow(draw, "cells binary")
    cells = np.frombuffer(b"".join(row.cells for row in chosen.toLocalIterator()), "<i4").reshape(-1, attention.WINDOW + attention.STEP)
    return cells[:, :attention.WINDOW], cells[:, attention.WINDOW:]


def _fitted_to_all(texts: DataFrame, model: attention.AttentionModel, number: np.ndarray, ranks, end: int, block_bytes: int) -> attention.AttentionModel:
    """``model`` after one pass over all ``texts``: every task goes on from it with its own texts, and the results are
    averaged by their numbers of windows."""
    start = texts.sparkSession.sparkContext.broadcast((model, number))
    size = -(-(len(model.packed()) + 1) // 64) * 64

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        number = start.value[1]
        for batch in batches:
            for _, _, data, offsets in byte_blocks(batch.column("text"), block_bytes):
                tokens, words, sizes = words_of(data, offsets)
                subwords, taken = _subwords(words.to_pylist(), *_encoder(ranks.value), end)
                symbols = _spread(number[subwords], np.cumsum(taken) - taken, taken, tokens)
                yield attention.windows(symbols, np.add.reduceat(taken[tokens], np.cumsum(sizes) - sizes), number[end])[:2]

    def fit(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        own = start.value[0].unpacked(start.value[0].packed())
        seen = attention.refine(own, windows(batches))
        cells = np.append(own.packed() * float(seen), seen)
        return np.pad(cells, (0, size - len(cells)))

    total = summed(texts.select("text"), fit, size, "<f4")
    weights, seen = np.split(total[:len(model.packed()) + 1], [-1])
    return model.unpacked(weights / seen) if seen[0] else model


def score_texts(docs: DataFrame, ranks_path: str, end: int = 50256, sample: int = 4000, windows_each: int = 64,
                steps: int = 1200, block_bytes: int = 2 << 20) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text); one row per row of ``docs``.

    A text is its words, split at ASCII white space with A-Z in lower case, and an end. Null and empty
    texts are an end alone. held_out documents (see ``held_out``) are not learned from. n_tokens counts
    words and the end, n_known those that occur in training texts, of which there are train_tokens.
    base_score is the logarithm to base 10 of the text's probability by word counts, with one added to each
    count; score the same by the attention model over subwords.

    ``ranks_path`` is a tiktoken rank file of fewer than 65,536 tokens and ``end`` an id it leaves free.
    The model is fitted to every training text. It starts from weights that ``steps`` steps over about
    ``sample`` of them gave, with up to ``windows_each`` windows each. All counts cover all training texts. An
    empty table gives no rows. Other columns are ignored.
    """
    with open(ranks_path, encoding="ascii") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    # Scoring takes long for its bytes, so tasks are as many as the setting says and are not merged.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(_blocks(texts, block_bytes, tasks), "word-blocks")
    whole, parcels = blocks.where("bucket is null"), blocks.where("bucket is not null")
    words = stored(_answers(parcels, ranks, end, tasks), "words")
    train_tokens, distinct = (n or 0 for n in words.agg(F.sum("tokens"), F.sum("distinct")).first())
    train_texts = texts.where("not held_out").count()

    often = summed(words, _subword_counts, _COUNTED, "<f8")
    order = np.argsort(-often, kind="stable")
    number = np.append(np.argsort(order), -1).astype(np.int32)  # subword ids by falling frequency; -1 stays
    read, wanted = _sampled_windows(texts, ranks, end, sample / max(1, train_texts), windows_each)
    model = attention.train(often[order], number[read], number[wanted], steps)
    model = _fitted_to_all(texts.where("not held_out"), model, number, ranks, end, block_bytes)
    rest = often[order][model.symbols - 1:] + 0.1
    learned = docs.sparkSession.sparkContext.broadcast((model, number, np.log2(rest / rest.sum())))

    def scored(block: dict, known: list[dict]) -> pa.RecordBatch:
        model, number, among_rest = learned.value
        counts, taken, subwords = (np.frombuffer(b"".join(k[c] for k in known), t) for c, t in (("counts", "<i8"), ("taken", "<u4"), ("subwords", "<u2")))
        taken, sizes = taken.astype(np.int64), np.array(block["sizes"])
        places = np.frombuffer(block["places"], "<u2" if len(counts) <= 1 << 16 else "<u4")
        first = np.cumsum(sizes) - sizes
        base = np.add.reduceat(np.log10(counts + 1.0)[places], first) - sizes * np.log10(train_tokens + distinct + 1)
        symbols = _spread(number[subwords], np.cumsum(taken) - taken, taken, places)
        read, wanted, window = attention.windows(symbols, np.add.reduceat(taken[places], first), number[end])
        chance = model.log2_probabilities(read, wanted)
        rare = np.flatnonzero(wanted.ravel() >= model.symbols - 1)
        chance[rare] += among_rest[wanted.ravel()[rare] - model.symbols + 1]
        return pa.RecordBatch.from_arrays([
            pa.array(block["doc_id"], pa.int64()), pa.array(block["held_out"], pa.bool_()), pa.array(sizes),
            pa.array(np.add.reduceat((counts > 0).astype(np.int64)[places], first)), pa.array(np.full(len(sizes), train_tokens, np.int64)),
            pa.array(base), pa.array(np.add.reduceat(chance, window * attention.STEP) * np.log10(2))],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, known = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] is None:
                    if block:
                        yield scored(block, known)
                    block, known = row, []
                else:
                    known.append(row)
        if block:
            yield scored(block, known)

    parts = whole.drop("words", "counts").unionByName(words.select("block", "bucket", "counts", "taken", "subwords"), allowMissingColumns=True)
    return parts.repartition(tasks, "block").sortWithinPartitions("block", F.col("bucket").asc_nulls_first()).mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
