"""A trie of the beginnings that conversations share, and the tokens that sharing them saves.

A turn is known by a digest of its role and text, a conversation by the digests of its turns in order.
Conversations are sorted by these and dealt by range into shards. A shard numbers its turns in a
dictionary of its own and keeps the numbers in a ternary search tree, which is balanced since the
middle sequence goes in first, then the middle of each half. One walk from the newest node to the
oldest adds up members, leaves and savings.

Only the prefixes of a shard's first and last sequence can go on in another shard. These border nodes
leave the shard as partial sums, two paths for each, and are merged in sorted order with a stack as
deep as the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workspace import stored

_WORD = r"[^\x20\x09-\x0D]+"
_DIGEST = 32  # hexadecimal characters that stand for a turn
_IDS_BITS = 12  # ids of equal conversations travel as text, up to 4,096 together
_NO_ENDS = hashlib.sha256().hexdigest()

# The border nodes of a shard are numbered, so (shard, border) names one, and (parent_shard, parent_border)
# the parent of a node below it.
_NODES = pa.schema([
    ("shard", pa.int64()), ("border", pa.int64()), ("turn", pa.string()), ("words", pa.int64()),
    ("parent_shard", pa.int64()), ("parent_border", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
_NODES_DDL = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _NODES)
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@dataclass
class _Sequence:
    """Conversations that are equal: their turns, words per turn, number, smallest id and the digest of all ids."""

    path: str
    words: list[int]
    n: int
    first: int
    ends: object = field(default_factory=hashlib.sha256)

    def turns(self) -> list[str]:
        return [self.path[i:i + _DIGEST] for i in range(0, len(self.path), _DIGEST)]


def _middles(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middles of both halves, and so on."""
    spans = [(0, n)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


class TernaryTree:
    """Sequences of numbers. Node 0 is the root; every other node is one number below its ``parent``."""

    def __init__(self):
        self.number, self.parent, self.depth = [-1], [-1], [0]
        self.lower, self.higher, self.below = [0], [0], [0]

    def _add(self, number: int, parent: int) -> int:
        for column, value in ((self.number, number), (self.parent, parent), (self.depth, self.depth[parent] + 1),
                              (self.lower, 0), (self.higher, 0), (self.below, 0)):
            column.append(value)
        return len(self.number) - 1

    def insert(self, numbers: list[int]) -> int:
        """Add a sequence and return its last node."""
        node = 0
        for number in numbers:
            links, at = self.below, node
            while links[at] and self.number[links[at]] != number:
                at = links[at]
                links = self.lower if number < self.number[at] else self.higher
            if not links[at]:
                links[at] = self._add(number, node)
            node = links[at]
        return node


def _shard_rows(shard: int, sequences: list[_Sequence]) -> pa.RecordBatch:
    """The nodes of one shard, the border ones with what their other children and own turn leave open."""
    known = sorted({turn for s in sequences for turn in s.turns()})
    numbers = {turn: i for i, turn in enumerate(known)}
    tree, ends, words = TernaryTree(), {}, {}
    for i in _middles(len(sequences)):
        ends[tree.insert([numbers[t] for t in sequences[i].turns()])] = i
    n = len(tree.number)
    first, members, ended = [None] * n, [0] * n, [_NO_ENDS] * n
    for node, i in ends.items():
        s = sequences[i]
        first[node], members[node], ended[node] = s.first, s.n, s.ends.hexdigest()
        while node and node not in words:
            words[node] = s.words[tree.depth[node] - 1]
            node = tree.parent[node]
    border = {0: 0}
    for i in (0, len(sequences) - 1):
        node, path = next(node for node, k in ends.items() if k == i), []
        while node not in border:
            path.append(node)
            node = tree.parent[node]
        border |= {node: len(border) + k for k, node in enumerate(reversed(path))}
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, 0, -1):
        parent = tree.parent[node]
        members[parent] += members[node]
        first[parent] = first[node] if first[parent] is None else min(first[parent], first[node])
        if node not in border:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * words[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    rows = []
    for node in range(n):
        parent, own = tree.parent[node], node in border
        above = parent in border
        rows.append((shard if own else None, border.get(node), known[tree.number[node]] if own and node else None, words.get(node, 0) if own else None,
                     shard if above else None, border.get(parent), first[node], tree.depth[node], first[parent] if node and not above else None,
                     members[node], children[node], leaves[node], saved[node], ended[node]))
    return _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _NODES.types)], schema=_NODES)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge border nodes, sorted by (shard, border).

    A merged node gives one row for every name it had in a shard, all with its conv_id; the first has the node itself.
    """
    open_nodes, out = [], []

    def close(depth: int) -> None:
        while len(open_nodes) > depth:
            node, names = open_nodes.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"] if node["depth"] else 0
            if open_nodes:
                above, above_names = open_nodes[-1]
                above["n_children"] += 1
                for sums in ("n_leaves", "saved_tokens"):
                    above[sums] += node[sums]
                node["parent_shard"], node["parent_border"] = above_names[0]
            out.append(tuple(node.values()))
            out.extend((*name, None, None, None, None, node["conv_id"], *[None] * 7) for name in names[1:])

    for batch in batches:
        for row in batch.to_pylist():
            depth, name = row["depth"], (row["shard"], row["border"])
            if len(open_nodes) > depth and open_nodes[depth][0]["turn"] == row["turn"]:
                node, names = open_nodes[depth]
                names.append(name)
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for sums in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[sums] += row[sums]
                if row["ends_sha256"] != _NO_ENDS:
                    node["ends_sha256"] = row["ends_sha256"]
            else:
                close(depth)
                open_nodes.append((row, [name]))
        if out:
            yield _batch(out)
            out.clear()
    close(0)
    if out:
        yield _batch(out)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Equal conversations packed: path, words, and per row up to 4,096 of their ids in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, _DIGEST)
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"),
                                                               F.regexp_count(text, F.lit(_WORD)).alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select(
        "conv_id", F.array_join("t.digest", "").alias("path"), F.col("t.words").alias("words"))
    ids = F.array_sort(F.collect_list("conv_id"))
    return whole.groupBy("path", F.shiftright("conv_id", _IDS_BITS).alias("part")).agg(ids.alias("ids"), F.any_value("words").alias("words")).select(
        "path", "part", "words", F.size("ids").alias("n"), F.col("ids")[0].alias("first"), F.array_join("ids", ",").alias("ids"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 50_000) -> DataFrame:
    """The prefixes of all conversations in ``turns`` (conv_id, turn, role, text), one row each.

    conv_id is the smallest member: a conversation that begins with the prefix. depth counts its turns,
    from the empty prefix at 0; parent_conv_id is the conv_id of the prefix without its last turn (null
    at the root). n_convs counts members, n_children longer prefixes by one turn, n_leaves prefixes
    below, or this one, that nothing continues. saved_tokens adds up, here and below, the words of the
    last turn for every member but one. ends_sha256 is the digest of the ids that end here, ascending
    and joined by commas.

    Turns go by number, null first, then by digest; repeated rows are turns of their own and a null role
    or text is empty. Rows without a conv_id belong to no conversation and are left out.
    ``conversations`` (conv_id) may name conversations that have no turns. Without any conversation there
    are no rows. A shard ends after ``shard_turns`` turns, which bounds a task's memory together with
    the longest conversation. Other columns are ignored.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, waiting = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if waiting and waiting[-1].path == row["path"]:
                    last = waiting[-1]
                    last.n += row["n"]
                    last.ends.update(b",")
                else:
                    if size >= shard_turns:
                        yield _shard_rows(shard, waiting)
                        shard, size, waiting = shard + 1, 0, []
                    last = _Sequence(row["path"], row["words"], row["n"], row["first"])
                    waiting.append(last)
                    size += 1 + len(row["words"])
                last.ends.update(row["ids"].encode())
        if waiting:
            yield _shard_rows(shard, waiting)

    dealt = _sequences(turns, conversations).repartitionByRange("path").sortWithinPartitions("path", "part")
    nodes = stored(dealt.mapInArrow(shards, _NODES_DDL), "shard-nodes")
    border = nodes.where("border is not null").repartition(1).sortWithinPartitions("shard", "border")
    merged = stored(border.mapInArrow(_merged, _NODES_DDL), "border-nodes")
    names = merged.select(F.col("shard").alias("parent_shard"), F.col("border").alias("parent_border"), F.col("conv_id").alias("found"))
    inner = nodes.where("border is null")
    below = inner.where("parent_border is not null").unionByName(merged.where("depth > 0"))
    return inner.where("parent_border is null").unionByName(merged.where("depth = 0")).select(_RESULT).unionByName(
        below.join(names, ["parent_shard", "parent_border"]).withColumn("parent_conv_id", F.col("found")).select(_RESULT))
