"""A manifest of a table as a Merkle tree, with proofs that fold from retained hash states.

Every row is a leaf. The leaves of a language, in the order of their doc_id, form a tree, and the roots
of the languages form one above them. A parent is the SHA-256 of the digests of one or two children
as hexadecimal text. That is 64 bytes a child, one block of the hash function, so the state that a
parent has reached before a child is eight numbers. The tree keeps a copy of it. To check a row, its
new digest is put in its place: the parent's state before it is taken up again and only the
replacement and the sibling to its right are hashed, level by level up to the root.

Trees are built in chunks of consecutive nodes, whose tops are the nodes of the next tier. No task
ever holds more than one chunk and the way from there to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.numbering import numbered
from tidemark.workspace import stored

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PRIMES = np.array([p for p in range(2, 312) if all(p % q for q in range(2, p))])
_ROUNDS = (np.cbrt(_PRIMES) % 1 * 2**32).astype(np.uint32)
_START = (np.sqrt(_PRIMES[:8]) % 1 * 2**32).astype(np.uint32)
_HEX = np.frombuffer("".join(f"{v:04x}" for v in range(1 << 16)).encode(), ">u4").astype(np.uint32)

# What a node needs to know of each parent above it, as 32-bit numbers: 0 for an only child, 1 for a
# first and 2 for a second one; the sibling's digest; the parent's state before its second child.
_STEP = 17


def _turned(x: np.ndarray, n: int) -> np.ndarray:
    return (x >> np.uint32(n)) | (x << np.uint32(32 - n))


def advanced(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """SHA-256 states (8, n) after one more block each (16, n)."""
    w = list(blocks)
    a, b, c, d, e, f, g, h = states
    for t in range(64):
        if t >= 16:
            x, y = w[t - 15], w[t - 2]
            w.append(w[t - 16] + (_turned(x, 7) ^ _turned(x, 18) ^ (x >> np.uint32(3))) + w[t - 7]
                     + (_turned(y, 17) ^ _turned(y, 19) ^ (y >> np.uint32(10))))
        new = h + (_turned(e, 6) ^ _turned(e, 11) ^ _turned(e, 25)) + (g ^ (e & (f ^ g))) + _ROUNDS[t] + w[t]
        mixed = (_turned(a, 2) ^ _turned(a, 13) ^ _turned(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = new + mixed, a, b, c, d + new, e, f, g
    return np.stack([a, b, c, d, e, f, g, h]) + states


def fresh(n: int) -> np.ndarray:
    return np.repeat(_START[:, None], n, 1)


def finished(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Digests of states that have read ``blocks`` blocks."""
    last = np.zeros((16, states.shape[1]), np.uint32)
    last[0], last[15] = 1 << 31, np.asarray(blocks) * 512
    return advanced(states, last)


def as_text(digests: np.ndarray) -> np.ndarray:
    """Digests (8, n) as blocks (16, n) of hexadecimal text."""
    return np.stack([_HEX[digests >> np.uint32(16)], _HEX[digests & np.uint32(0xFFFF)]], 1).reshape(16, -1)


def climb(nodes: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Build ``levels`` levels above ``nodes`` (8, n); returns their top and every node's way (levels, _STEP, n)."""
    at = np.arange(nodes.shape[1])
    way = np.zeros((levels, _STEP, len(at)), np.uint32)
    for step in way:
        n, pairs = nodes.shape[1], nodes.shape[1] // 2
        before_second = advanced(fresh(n - pairs), as_text(nodes[:, ::2]))
        after = before_second.copy()
        after[:, :pairs] = advanced(before_second[:, :pairs], as_text(nodes[:, 1::2]))
        step[0] = np.where(at % 2, 2, at // 2 < pairs)
        step[1:9] = nodes[:, np.minimum(at ^ 1, n - 1)]
        step[9:] = before_second[:, at // 2]
        nodes, at = finished(after, np.where(np.arange(n - pairs) < pairs, 2, 1)), at // 2
    return nodes, way


def fold(claims: np.ndarray, way: np.ndarray) -> np.ndarray:
    """The root that follows when ``claims`` (8, n) replace the nodes whose ``way`` is given."""
    for step in way:
        states = advanced(np.where(step[0] == 2, step[9:], _START[:, None]), as_text(claims))
        first = step[0] == 1
        states[:, first] = advanced(states[:, first], as_text(step[1:9, first]))
        claims = finished(states, np.minimum(step[0], 1) + 1)
    return claims


def siblings_digest(way: np.ndarray) -> np.ndarray:
    """Digests of the siblings along each ``way``, from the bottom up."""
    states, read = fresh(way.shape[2]), np.zeros(way.shape[2], np.int64)
    for step in way:
        some = step[0] > 0
        states[:, some] = advanced(states[:, some], as_text(step[1:9, some]))
        read += some
    return finished(states, read)


def _numbers(column: pa.Array) -> np.ndarray:
    """Digests of 32 bytes as numbers (8, n)."""
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").astype(np.uint32).reshape(-1, 8).T


def _texts(digests: np.ndarray) -> pa.Array:
    """Digests (8, n) as a column of hexadecimal text."""
    n = digests.shape[1]
    cells = as_text(digests).T.astype(">u4").tobytes()
    return pa.StringArray.from_buffers(n, pa.py_buffer(np.arange(0, 64 * n + 1, 64, dtype=np.int32)), pa.py_buffer(cells))


def _levels(total: int, bits: int) -> int:
    """Levels that a chunk of up to 2**bits nodes adds in a tree of ``total`` nodes."""
    return min(bits, (total - 1).bit_length())


def _with_ways(nodes: DataFrame, bits: int, carried: tuple[str, ...] = ()) -> DataFrame:
    """Nodes (tree, total, position, digest) in chunks, with the root of their tree and the way from a chunk's top to it."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [climb(_numbers(nodes.values.field("digest")), _levels(total.as_py(), bits))[0].T.astype(">u4").tobytes()
                    for nodes, total in zip(batch.column("nodes"), batch.column("total"))]
            totals = [-(-total >> bits) for total in batch.column("total").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), pa.array(totals, pa.int64()), batch.column("chunk"), pa.array(tops, pa.binary())],
                                             ["tree", "total", "position", "digest"])

    node = F.struct("position", "digest", *carried)
    chunks = stored(nodes.groupBy("tree", "total", F.shiftright("position", bits).alias("chunk"))
                    .agg(F.array_sort(F.collect_list(node)).alias("nodes")), "chunks")
    tops = stored(chunks.mapInArrow(build, "tree string, total long, position long, digest binary"), "tops")
    if tops.where("total > 1").isEmpty():
        above = tops.select("tree", F.col("position").alias("chunk"), F.col("digest").alias("root"), F.lit(b"").alias("way"))
    else:
        above = _ways(_with_ways(tops, bits), bits).withColumnRenamed("position", "chunk")
    return chunks.join(above, ["tree", "chunk"])


def _whole_ways(nodes: pa.StructArray, levels: int, above: bytes) -> np.ndarray:
    """The way of every node of a chunk up to the root."""
    inside = climb(_numbers(nodes.field("digest")), levels)[1]
    rest = np.frombuffer(above, np.uint32).reshape(-1, _STEP, 1)
    return np.concatenate([inside, np.broadcast_to(rest, (len(rest), _STEP, len(nodes)))])


def _ways(chunks: DataFrame, bits: int) -> DataFrame:
    """One row per node: tree, position, root of the tree and the way to it."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, total, nodes, root, above in zip(*(batch.column(c) for c in ("tree", "total", "nodes", "root", "way"))):
                ways = _whole_ways(nodes.values, _levels(total.as_py(), bits), above.as_py())
                n = len(nodes.values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree.as_py()] * n, pa.string()), nodes.values.field("position"), pa.array([root.as_py()] * n, pa.binary()),
                     pa.array([ways[:, :, i].tobytes() for i in range(n)], pa.binary())], ["tree", "position", "root", "way"])

    return chunks.mapInArrow(each, "tree string, position long, root binary, way binary")


def leaf_digest(columns: Mapping[str, str]) -> Column:
    """SHA-256 of the columns named by ``columns``' values: ``-`` if null, else byte length, colon and value."""
    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*[part(name) for name in columns.values()]), 256))


def prove_rows(docs: DataFrame, received: Mapping[str, str] | None = None, bits: int = 12) -> DataFrame:
    """Build the manifest of ``docs`` (the LEAF_COLUMNS) and check every row against it.

    ``received`` maps columns to others of ``docs`` that hold their values as they came back, to be
    checked in their place; without it, rows are checked as they are. One row per row of ``docs``:
    doc_id; leaf, subroot (of the row's language) and root as built; proof_sha256, the digest of all
    siblings on the way from leaf to root; folded_root, which follows from the received row; verified,
    whether that is the root. Any column may be null; null and repeated doc_ids are ordered first and
    by their digests, and rows that are equal throughout stay leaves of their own. An empty table
    gives no rows. Other columns are ignored. A task works on chunks of up to 2**bits rows.
    """
    own = {c: c for c in LEAF_COLUMNS}
    leaves = stored(docs.select(F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"), F.col("doc_id").cast("long"),
                                leaf_digest(own).alias("digest"), leaf_digest(own | dict(received or {})).alias("claim")), "leaves")
    chunks = _with_ways(numbered(leaves, "tree", ["doc_id", "digest"]), bits, ("doc_id", "claim"))
    subroots = stored(chunks.where("chunk = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), "subroots")
    top = numbered(subroots, "tree", ["name"])
    languages = top.select("position", F.col("name").alias("tree")).join(
        _ways(_with_ways(top, bits), bits).select("position", F.col("root").alias("top"), F.col("way").alias("last_way")), "position").drop("position")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for total, nodes, subroot, above, root, last in zip(*(batch.column(c) for c in ("total", "nodes", "root", "way", "top", "last_way"))):
                nodes = nodes.values
                ways = _whole_ways(nodes, _levels(total.as_py(), bits), above.as_py() + last.as_py())
                folded = _texts(fold(_numbers(nodes.field("claim")), ways))
                same = [pa.array([digest.as_py().hex()] * len(nodes), pa.string()) for digest in (subroot, root)]
                yield pa.RecordBatch.from_arrays(
                    [nodes.field("doc_id"), _texts(_numbers(nodes.field("digest"))), *same, _texts(siblings_digest(ways)), folded, pc.equal(folded, same[1])],
                    ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return chunks.join(languages, "tree").mapInArrow(
        check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
