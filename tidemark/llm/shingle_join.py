"""Near duplicates: documents whose sets of word shingles reach a Jaccard similarity.

Two sets that are similar enough share at least one of their first shingles, in any fixed order; only
that prefix is indexed. Shingles that very many documents hold come last in the order, which a sketch
of fixed size over all documents tells, so common passages do not bring their readers together.

Documents with the same prefix and size form one group, and the index holds groups. What is left of
the index after dropping shingles of a single group is expanded to the distinct sets in the groups.
Candidate pairs pass filters on sizes, on positions in the prefix and on bit signatures, all of which
only drop pairs that cannot be similar, and are then verified on the whole sets.

A family of near copies would give all its pairs. Instead a few rounds compare every set with a
few others only, and sets found similar share a label from then on. Last, all remaining pairs with
different labels are compared. No link between components is lost, and pairs inside one are spared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import SubstringHasher
from tidemark.llm.row_keys import keyed, sifted, without_rows
from tidemark.llm.sums import summed
from tidemark.llm.texts import byte_blocks
from tidemark.operators.components import connected_components
from tidemark.workspace import stored

_SKETCH_BITS = 21
_ROUNDS = 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts laid end to end, and the first word of each text.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_BLANK[data]
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # A word that runs over the border of two texts is cut there.
    border = offsets[1:-1]
    border = np.unique(border[(border > 0) & (border < len(data))])
    cut = border[(inside[border] == 1) & (inside[border + 1] == 1)]
    start, end = np.sort(np.append(start, cut)), np.sort(np.append(end, cut))
    return SubstringHasher(_LOWER[data]).of(start, end), np.searchsorted(start, offsets)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(28))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, laid end to end, and their offsets.

    A shingle is ``width`` words in a row; a text with fewer words has one shingle of all of them.
    """
    word, first = words(data, offsets)
    count = np.diff(first)
    n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), n)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + first[:-1][text]
    length = np.minimum(count, width)[text]
    padded = np.append(word, np.zeros(width, np.uint64))
    h = length.astype(np.uint64)
    for k in range(width):
        h = np.where(k < length, _mixed(h * np.uint64(0x9E3779B97F4A7C15) + padded[at + k]), h)
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return h[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """A bit per sketch cell: whether it holds a shingle of far more documents than chance explains."""
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        cells = np.zeros(1 << _SKETCH_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in byte_blocks(batch.column("text")):
                hashes, _ = shingle_sets(data, offsets, width)
                cells += np.bincount((hashes >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64), minlength=len(cells))
        return cells

    cells = summed(texts.select("text"), count, 1 << _SKETCH_BITS, "<u2")
    usual = np.median(cells)
    return np.packbits(cells > usual + 6 * np.sqrt(usual) + 20)


def _range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values in each range, modulo 2**64."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _signatures(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per set, the parity of how many shingles fall on each bit, as 64-bit words, and their offsets.

    Two sets differ in at least as many shingles as their signatures differ in bits. A set gets about
    a bit for every two shingles, so that sets without much in common differ in too many, in a power
    of two, so that halves can be folded to compare it with a smaller one.
    """
    size = np.diff(offsets)
    bits = 1 << np.maximum(9, np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64) - 1)
    ends = np.append(0, np.cumsum(bits))
    sets = np.repeat(np.arange(len(size)), size)
    counts = np.bincount(ends[sets] + (_mixed(hashes) & (bits[sets] - 1).astype(np.uint64)).astype(np.int64), minlength=ends[-1])
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64), ends // 64


_SETS = "row long, doc_id long, size long, first long, second long, team long, signature array<long>, prefix array<long>"


def _prefixes(width: int, percent: int, common):
    """Per text: its set's size and fingerprint, its team (hash of prefix and size), signature and prefix."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare_last = np.unpackbits(common.value)
        for batch in batches:
            for start, end, data, offsets in byte_blocks(batch.column("text")):
                hashes, first = shingle_sets(data, offsets, width)
                size = np.diff(first)
                prints = [_range_sums(_mixed(hashes + np.uint64(k)), first).view(np.int64) for k in (1, 2)]
                sets = np.repeat(np.arange(len(size)), size)
                order = np.lexsort((hashes, rare_last[(hashes >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)], sets))
                at = np.arange(len(hashes)) - first[:-1][sets]
                length = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
                prefix = hashes[order][at < length[sets]]
                ends = np.append(0, np.cumsum(length))
                place = np.arange(len(prefix)) - np.repeat(ends[:-1], length)
                placed = _mixed(prefix + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                team = _mixed(_range_sums(placed, ends) + size.astype(np.uint64)).view(np.int64)
                signature, words_at = _signatures(hashes, first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, end - start), batch.column("doc_id").slice(start, end - start),
                     pa.array(size, pa.int64()), *map(pa.array, prints), pa.array(team),
                     pa.ListArray.from_arrays(pa.array(words_at, pa.int32()), pa.array(signature)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(prefix.view(np.int64)))],
                    ["row", "doc_id", "size", "first", "second", "team", "signature", "prefix"])

    return cut


def _whole_sets(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in byte_blocks(batch.column("text")):
                hashes, first = shingle_sets(data, offsets, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, end - start), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))],
                    ["node", "shingles"])

    return cut


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough.

    Only the texts of these pairs are shuffled, and few others that share a hash bucket with one.
    """
    wanted = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
    _, near = sifted(texts, wanted, "row")
    sets = stored(near.select("row", "text").join(wanted, "row", "left_semi").dropDuplicates(["row"])
                  .mapInArrow(_whole_sets(width), "node long, shingles array<long>"), "shingle-sets")
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _folded(bits: str, other: str) -> Column:
    """A signature brought to the length of another one that is as long or half as long."""
    half = F.floor(F.size(bits) / 2).cast("int")
    halves = F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(bits) > F.size(other), halves).otherwise(F.col(bits))


def _room(percent: int) -> Column:
    """Whether the sizes and signatures of two sets, _a and _b, leave room for enough shared shingles."""
    changed = F.zip_with(_folded("signature_a", "signature_b"), _folded("signature_b", "signature_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(changed, F.lit(0), lambda total, n: total + n)
    close = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    # Similar sets share at least p / (100 + p) of both sizes, so they differ in total * (100 - p) / (100 + p) at most.
    return close & ((100 + percent) * differ <= (100 - percent) * (F.col("size_a") + F.col("size_b")))


def _sided(table: DataFrame, side: str, *columns: str) -> DataFrame:
    """The columns, with the side added to their names; node is named by the side alone."""
    return table.select(*(F.col(c).alias(side if c == "node" else f"{c}_{side}") for c in columns))


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can be similar enough."""
    a, b = (_sided(nodes, x, "node", "size", "signature") for x in "ab")
    return pairs.join(a, "a").join(b, "b").where(_room(percent)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or over others, by similar sets of shingles.

    ``docs``: doc_id, text. One row per row: doc_id, n_shingles and component_id, the smallest doc_id
    that links reach. Documents link if the intersection of their sets of ``width``-word shingles is
    at least ``percent`` percent of the union. A text with fewer words has one shingle of all its
    words; one without words, or null, links with nothing. Rows with equal sets share a component.
    A row without doc_id counts with a large number made from its text. Other columns are ignored.
    """
    made_up = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), made_up).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(texts, width))
    sets = stored(texts.mapInArrow(_prefixes(width, percent, common), _SETS), "shingle-prefixes")
    filled = sets.where("size > 0")

    # Equal sets are one node, equal prefixes and sizes one team.
    nodes = stored(filled.groupBy("size", "first", "second").agg(F.min("row").alias("node"), F.min_by("team", "row").alias("team"),
                                                                F.min_by("signature", "row").alias("signature")), "shingle-nodes")
    index = filled.select("team", "size", F.posexplode("prefix").alias("at", "token"))
    shared = index.groupBy("token").agg(F.min("team").alias("low"), F.max("team").alias("high")).where("low <> high").select("token")
    teams = index.join(shared, "token", "left_semi").groupBy("token", "team").agg(F.min("at").alias("at"))
    larger = nodes.groupBy("team").agg(F.count("*").alias("n")).where("n > 1").select(F.col("team").alias("token"), "team", F.lit(0).alias("at"))
    members = stored(teams.union(larger).join(nodes.select("team", "node", "size", F.col("node").alias("label")), "team")
                     .select("token", "node", "size", "at", "label"), "shingle-index")

    found = []
    labels = nodes.select("node", F.col("node").alias("label"))
    for turn in range(_ROUNDS):
        links = stored(_verified(stored(_possible(_few_each(members, turn), nodes, percent), "pairs"), texts, width, percent), "similar")
        found.append(links)
        labels = stored(_merged(labels, links), "labels")
        members = stored(_open(members.drop("label").join(labels, "node")), "shingle-index")
    rest = stored(_all_pairs(members, nodes, labels, percent), "pairs")
    found.append(_verified(rest, texts, width, percent))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)

    linked = connected_components(links, "a", "b")
    owner = nodes.join(linked, "node", "left").select("size", "first", "second", F.coalesce("component", "node").alias("component"))
    return sets.join(owner, ["size", "first", "second"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "row").alias("component_id"))


def _few_each(members: DataFrame, turn: int) -> DataFrame:
    """For every set, a few sets of another label to compare it with.

    They come from the heads of its shingles' lists. In the first turn all lists agree on their heads as
    far as they can, and the one met most often is taken, so a family gathers around one set. Later
    turns draw other sets of the label for every list and take four.
    """
    order = F.xxhash64("label", F.lit(turn)).alias("order")
    drawn = (F.xxhash64("node", "token", F.lit(turn)) if turn else F.lit(0).cast("long")).alias("drawn")
    heads = members.groupBy("token").agg(F.min(F.struct(order, "label", drawn, "node")).alias("head"))
    met = members.join(heads, "token").where(F.col("label") != F.col("head.label")).groupBy(F.col("node").alias("a"), F.col("head.node").alias("b")).agg(F.count("*").alias("n"))
    best = F.slice(F.sort_array(F.collect_list(F.struct("n", "b")), asc=False), 1, 4 if turn else 1)
    return met.groupBy("a").agg(best.alias("best")).select("a", F.explode("best.b").alias("b"))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after every linked set hands on the label of the set it was compared with."""
    a, b = labels.toDF("a", "from"), labels.toDF("b", "to")
    moves = links.join(a, "a").join(b, "b").where("from <> to").groupBy("from").agg(F.min("to").alias("to"))
    return labels.join(moves, labels["label"] == moves["from"], "left").select("node", F.coalesce("to", "label").alias("label"))


def _open(members: DataFrame) -> DataFrame:
    """The lists that still hold more than one label."""
    mixed = members.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("token")
    return members.join(mixed, "token", "left_semi").select("token", "node", "size", "at", "label")


def _all_pairs(members: DataFrame, nodes: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets with different labels that share a shingle of their prefixes and can be similar.

    A set first meets the other labels in its lists, each once however many of its sets are there, and
    then the sets of these labels. Of two labels, the sets of the smaller one do so. The first shingle
    that two similar sets share comes early in both prefixes, which keeps most others apart.
    """
    placed = stored(nodes.select("node", "size", "signature").join(labels, "node")
                    .join(labels.groupBy("label").agg(F.count("*").alias("many")), "label"), "labelled-nodes")
    full = members.select("token", "node", "at").join(placed, "node")
    # Only a label of a single set has a signature to compare; it is joined to the short lists afterwards.
    lists = full.groupBy("token", "label", "many").agg(F.min("at").alias("at"), F.min("size").alias("least"), F.max("size").alias("size"))
    lists = lists.join(placed.where("many = 1").select("label", "signature"), "label", "left")
    a = full.select(F.col("token").alias("of_a"), F.col("node").alias("a"), *(F.col(c).alias(f"{c}_a") for c in ("size", "at", "label", "many", "signature")))
    b = lists.select(F.col("token").alias("of_b"), "least", *(F.col(c).alias(f"{c}_b") for c in ("size", "at", "label", "many", "signature")))
    met = a.join(b, F.col("of_a") == F.col("of_b")).where(
        (F.struct("many_a", "label_a") < F.struct("many_b", "label_b"))
        & (percent * F.col("least") <= 100 * F.col("size_a")) & (percent * F.col("size_a") <= 100 * F.col("size_b"))
        & ((100 + percent) * (F.col("size_a") - F.col("at_a")) >= percent * (F.col("size_a") + F.col("least")))
        & ((100 + percent) * (F.col("size_b") - F.col("at_b")) >= percent * (F.col("size_a") + F.col("size_b")))
        & ((F.col("many_b") > 1) | _room(percent))).select("a", F.col("label_b").alias("label")).distinct()
    one = met.join(_sided(nodes, "a", "node", "size", "signature"), "a")
    return one.join(placed.select("label", F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("signature").alias("signature_b")), "label").where(_room(percent)).select("a", "b")


def keep_one_each(docs: DataFrame, width: int = 5, percent: int = 80, key: str | None = None) -> DataFrame:
    """The document with the smallest doc_id of every component of ``near_duplicates``, with all columns.

    ``key`` names a stored column of numbers that tells the rows apart; without it, ``docs`` is written
    once with such a column. A doc_id may be missing, which comes last, or repeat.
    """
    rows, by = keyed(docs, key)
    found = near_duplicates(rows.select(F.col(by).alias("doc_id"), "text"), width, percent).select(F.col("doc_id").alias(by), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col(by).alias("row"))).alias("first")
    placed = stored(found.join(rows.select(by, "doc_id"), by), "components")
    kept = placed.groupBy("component_id").agg(first).select(F.col("first.row").alias(by))
    return without_rows(rows, placed.join(kept, by, "left_anti"), by).select(docs.columns)
