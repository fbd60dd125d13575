"""Passages that repeat anywhere in a corpus, found with suffix arrays, and texts without them.

A suffix array over all texts would pass through one task. Here every window of ``span`` bytes is
sent where equal windows meet: it belongs to the seed (a short substring) with the smallest hash in
it, which depends on nothing but the window. Neighbouring windows with one seed travel together as a
context. Contexts whose seed occurs once hold nothing that repeats and stay home; of equal contexts
two are enough. The rest is sorted, seed by seed, with one suffix array per chunk of contexts.

A passage that very many texts share has a context at each of its ends for every text, as their own
neighbouring bytes belong to it, and all of them have one seed. Such a crowded seed would fill a
task. Its windows are instead compared one by one, by hashes of all their bytes, which spread.

All contexts of a seed line up at the seed, so the suffix array is built over blocks of bytes, not
single bytes. A window starts a few bytes before a block; it repeats if the suffix from that block on
has a long enough common prefix with another one, and the few bytes before agree too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import SubstringHasher
from tidemark.llm.texts import byte_blocks
from tidemark.workspace import stored

SPAN, SEED = 200, 32
BLOCK = 40
_CHUNK_BYTES = 4 << 20
_MOST_CONTEXTS = 10_000


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a sequence of integers, in lexicographic order.

    Suffixes are first grouped by their Lyndon prefix (the part before the next smaller suffix).
    Groups are handled from the greatest down. Each member looks up its previous smaller suffix,
    over pointers of finished ones, and that suffix moves up among those of its group: the more
    members point to it, the higher. In the end groups are in order, and one pass from the smallest
    suffix on fills each of them from its start. Both passes take linear time.
    """
    n = len(text)
    symbols, first = np.unique(text, return_inverse=True)
    group = first.tolist()
    by_symbol = np.argsort(first, kind="stable")
    members = [part.tolist() for part in np.split(by_symbol, np.cumsum(np.bincount(first, minlength=len(symbols)))[:-1])] if n else []
    size = [len(m) for m in members]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    smaller = [-1] * n
    finished = bytearray(n)
    final: list[list[int]] = []
    now = len(members) - 1
    while now >= 0:
        here = members[now] if size[now] == len(members[now]) else [i for i in members[now] if group[i] == now]
        here.sort()
        members[now] = ()
        pointed: dict[int, int] = {}
        for i in here:
            j = i - 1
            while j >= 0 and finished[j]:
                j = smaller[j]
            smaller[i] = j
            finished[i] = 1
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        if here:
            final.append(here)
        if len(pointed) < 2 and all(size[group[j]] == 1 for j in pointed):
            now = below[now]
            continue
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            if size[group[j]] > 1:
                moves.setdefault((-times, group[j]), []).append(j)
        for (_, old), moved in sorted(moves.items()):
            if len(moved) == size[old]:
                continue
            new, next_up = len(members), above[old]
            members.append(moved)
            size.append(len(moved))
            size[old] -= len(moved)
            for j in moved:
                group[j] = new
            # Right above the old group, so below those that more members pointed to.
            below.append(old)
            above.append(next_up)
            above[old] = below[next_up] = new
        now = below[now]

    head, at = [0] * len(final), 0
    place = [0] * n
    for k in range(len(final) - 1, -1, -1):
        head[k] = at
        at += len(final[k])
        for i in final[k]:
            place[i] = k
    order = [0] * n
    open_ = bytearray(b"\x01") * n
    for i in range(-1, n):
        j = (order[i] if i >= 0 else n) - 1
        while j >= 0 and open_[j]:
            k = place[j]
            order[head[k]] = j
            head[k] += 1
            open_[j] = 0
            j = smaller[j]
    return np.array(order, np.int64)


def contexts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Cut the windows of every text into runs that share the seed with the smallest hash.

    Per run: text (its number), start (of the first window in the text), windows, lead (from there to
    the seed), seed and content (hashes of the seed and of all bytes that the windows cover).
    """
    empty = {k: np.zeros(0, np.int64) for k in ("text", "start", "windows", "lead", "seed", "content")}
    n = len(data) - SPAN + 1
    if n < 1:
        return empty
    hasher = SubstringHasher(data)
    at = np.arange(len(data) - SEED + 1)
    seeds = hasher.of(slice(0, len(at)), slice(SEED, SEED + len(at)))
    # The position in the low bits makes the leftmost of equal seeds the smallest.
    low = np.uint64((1 << len(data).bit_length()) - 1)
    least = (seeds & ~low) | at.astype(np.uint64)
    width, reach = SPAN - SEED + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[width - reach:width - reach + n])
    seed_at = (least & low).astype(np.int64)
    new = np.ones(n, bool)
    new[1:] = seed_at[1:] != seed_at[:-1]
    new[offsets[:-1][offsets[:-1] < n]] = True
    start = np.flatnonzero(new)
    text = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(np.append(start[1:], n), offsets[text + 1] - SPAN + 1)
    kept = end > start
    start, end, text = start[kept], end[kept], text[kept]
    seed_at = seed_at[start]
    content = SubstringHasher(data, 1).of(start, end + SPAN - 1)
    return {"text": text, "start": start - offsets[text], "windows": end - start, "lead": seed_at - start,
            "seed": seeds[seed_at].view(np.int64), "content": content.view(np.int64)}


def repeated_windows(data: np.ndarray, offsets: np.ndarray, lead: np.ndarray, seed: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For contexts laid end to end: whether the window at each byte occurs again, in any of them.

    All contexts of a seed must be here. A context with two copies repeats as a whole.
    """
    size = np.diff(offsets)
    first = offsets[:-1] + lead % BLOCK
    blocks = -(-(offsets[1:] - first) // BLOCK)
    twice = np.repeat(np.arange(len(size)), np.minimum(copies, 2))
    count = blocks[twice]
    ends = np.cumsum(count + 1)
    owner = np.repeat(twice, count + 1)
    within = np.arange(ends[-1]) - np.repeat(ends - count - 1, count + 1)
    at = first[owner] + within * BLOCK
    at[ends - 1] = -1  # a separator after each context
    real = np.flatnonzero(at >= 0)
    padded = np.append(data, np.zeros(BLOCK, np.uint8))
    cells = np.zeros((len(at), BLOCK), np.uint8)
    cells[real] = padded[at[real][:, None] + np.arange(BLOCK)]
    over = np.arange(BLOCK) >= (offsets[1:][owner[real]] - at[real])[:, None]
    cells[real] = np.where(over, 0, cells[real])
    symbols = np.zeros(len(at), np.int64)
    symbols[real] = np.unique(np.ascontiguousarray(cells[real]).view(f"S{BLOCK}").ravel(), return_inverse=True)[1] + 1

    order = suffix_order(symbols)
    left, right = order[:-1], order[1:]
    common = np.zeros(len(left), np.int64)
    same = np.ones(len(left), bool)
    last = len(symbols) - 1
    for k in range(SPAN // BLOCK + 1):
        a, b = np.minimum(left + k, last), np.minimum(right + k, last)
        differs = cells[a] != cells[b]
        equal = np.where(differs.any(1), differs.argmax(1), BLOCK)
        equal[(symbols[a] == 0) | (symbols[b] == 0) | (left + k > last) | (right + k > last)] = 0
        common += np.where(same, equal, 0)
        same &= equal == BLOCK

    repeated = np.zeros(len(data), bool)
    hasher = SubstringHasher(data)
    windows_end = offsets[1:] - SPAN + 1
    block_at, block_owner = at[order], owner[order]
    for before in range(BLOCK):
        interval = np.append(0, np.cumsum(common < SPAN - before))
        start = block_at - before
        fits = np.flatnonzero((block_at >= 0) & (start >= offsets[:-1][block_owner]) & (start < windows_end[block_owner]))
        start, interval = start[fits], interval[fits].astype(np.uint64)
        key = hasher.of(start, start + before) ^ (interval * np.uint64(0x9E3779B97F4A7C15))
        sorted_ = np.argsort(key, kind="stable")
        twin = np.flatnonzero(key[sorted_][1:] == key[sorted_][:-1])
        repeated[start[sorted_[twin]]] = repeated[start[sorted_[twin + 1]]] = True
    return repeated


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


_RUNS = "row long, start long, windows int, lead int, seed long, content long"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for first, _, data, offsets in byte_blocks(batch.column("text")):
            run = contexts(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[first + run["text"]]), pa.array(run["start"]), pa.array(run["windows"], pa.int32()),
                 pa.array(run["lead"], pa.int32()), pa.array(run["seed"]), pa.array(run["content"])],
                ["row", "start", "windows", "lead", "seed", "content"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by seed; whole seeds are collected up to a chunk, then searched together."""

    def found(table: pa.Table) -> pa.RecordBatch:
        out = []
        seed, content = table.column("seed").to_numpy(), table.column("content").to_numpy()
        lead, copies = table.column("lead").to_numpy(), table.column("copies").to_numpy()
        for first, end, data, offsets in byte_blocks(table.column("bytes"), 1 << 62):
            flags = repeated_windows(data, offsets, lead[first:end], seed[first:end], copies[first:end])
            flags[offsets[1:] - 1] = False  # no window starts on a last byte, so ranges end with their context
            start, stop = _ranges(flags)
            owner = np.searchsorted(offsets, start, "right") - 1
            out = [seed[first + owner], content[first + owner], start - offsets[owner], stop - offsets[owner]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out or [[]] * 4], ["seed", "content", "from", "to"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size >= _CHUNK_BYTES:
            table = pa.Table.from_batches(held)
            seeds = table.column("seed").to_numpy()
            whole = int(np.searchsorted(seeds, seeds[-1]))
            if whole:
                yield found(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
    if held:
        yield found(pa.Table.from_batches(held))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every window of the contexts."""
    for batch in batches:
        for first, _, data, offsets in byte_blocks(batch.column("bytes")):
            count = np.diff(offsets) - SPAN + 1
            owner = np.repeat(np.arange(len(count)), count)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            start = offsets[owner] + at
            hashes = [pa.array(SubstringHasher(data, k).of(start, start + SPAN).view(np.int64)) for k in (0, 1)]
            taken = pa.array(first + owner)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(taken) for c in ("seed", "content", "copies")), pa.array(at, pa.int32()), *hashes],
                                             ["seed", "content", "copies", "at", "one", "two"])


def _one_by_one(slices: DataFrame) -> DataFrame:
    """What ``_search`` finds, from the hashes of single windows; a seed may have any number of contexts."""
    windows = stored(slices.select("seed", "content", "copies", "bytes").mapInArrow(
        _windows, "seed long, content long, copies long, at int, one long, two long"), "windows")
    again = windows.groupBy("one", "two").agg(F.sum("copies").alias("n")).where("n > 1").select("one", "two")
    at = windows.join(again, ["one", "two"], "left_semi").groupBy("seed", "content").agg(F.sort_array(F.collect_list(F.col("at").cast("long"))).alias("at"))
    after = F.transform("at", lambda i: i + 1)
    ranges = F.arrays_zip(F.array_except("at", after).alias("from"), F.array_except(after, F.col("at")).alias("to"))
    return at.select("seed", "content", F.explode(ranges).alias("range")).select("seed", "content", "range.from", "range.to")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text, spans = text.as_py(), spans.as_py() or []
            kept, at, removed = [], 0, []
            for start, end in sorted((s["from"], s["to"]) for s in spans):
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(end, removed[-1][1])
                else:
                    removed.append([start, end])
            for start, end in removed:
                kept.append(text[at:start])
                at = end
            kept.append(text[at:])
            rest = b"".join(kept)
            out.append((len(text), len(text) - len(rest), len(removed), hashlib.sha256(rest).hexdigest(),
                        [{"from": s, "to": e} for s, e in removed]))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))]
        columns = zip(*out) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Remove every byte that a string of 200 bytes covers which also starts anywhere else in ``docs``.

    ``docs``: doc_id, text. One row per row: doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the
    bytes that stay, joined) and removed (the byte ranges). Strings never cross texts; they are judged
    on the input, in the same text too. A null text is empty. A repeated row repeats all of its text,
    so both copies lose it. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row"),
                        F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    runs = stored(texts.select("row", "text").where(F.octet_length("text") >= SPAN).mapInArrow(_cut, _RUNS), "contexts")
    # Written first, so that the join can split the rows of a seed that very many texts hold.
    shared = stored(runs.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed", (F.col("n") > _MOST_CONTEXTS).alias("many")), "shared-seeds")
    runs = stored(runs.join(shared, "seed"), "shared-contexts")
    # Equal contexts count once, so a seed of many runs need not be crowded.
    crowded = stored(runs.where("many").select("seed", "content").distinct().groupBy("seed").agg(F.count("*").alias("n"))
                     .where(F.col("n") > _MOST_CONTEXTS).select("seed"), "crowded-seeds")

    if crowded.isEmpty():
        found = _sorted_by_seed(_slices(texts, runs))
    else:
        found = _sorted_by_seed(_slices(texts, runs.join(F.broadcast(crowded), "seed", "left_anti"))).union(
            _one_by_one(_slices(texts, runs.join(F.broadcast(crowded), "seed", "left_semi"))))

    spans = runs.join(found, ["seed", "content"]).groupBy("row").agg(
        F.collect_list(F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to") + SPAN - 1).alias("to"))).alias("spans"))
    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<from: long, to: long>>")


def _slices(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes of every distinct context, with its number of copies, two at most."""
    distinct = runs.groupBy("seed", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows", "lead")).alias("first"))
    wanted = distinct.groupBy(F.col("first.row").alias("row")).agg(
        F.collect_list(F.struct("seed", "content", F.least("copies", F.lit(2)).alias("copies"), "first.start", "first.windows", "first.lead")).alias("parts"))
    return texts.join(wanted, "row").select("doc_id", F.inline(F.transform("parts", lambda p: F.struct(
        p["seed"].alias("seed"), p["content"].alias("content"), p["copies"].alias("copies"), p["lead"].alias("lead"),
        F.substring(F.col("text"), p["start"].cast("int") + 1, p["windows"] + SPAN - 1).alias("bytes")))))


def _sorted_by_seed(slices: DataFrame) -> DataFrame:
    return slices.repartition("seed").sortWithinPartitions("seed").mapInArrow(_search, "seed long, content long, from long, to long")
