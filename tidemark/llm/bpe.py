"""Byte-pair encoding by longest matches with backtracking, and decoding by an offset table.

A piece of text is covered from left to right with the longest vocabulary entry that an
Aho-Corasick automaton finds at each position. Two neighbours are accepted only when merging their
joined bytes would give back exactly these two tokens; the answer is kept in a table of pairs. On a
refusal the encoder tries the next shorter entry, or steps back one token. Positions that led
nowhere are marked, so each is left at most once and the work is linear in the piece. The result is
the one that applying the merges in order gives.
"""

from __future__ import annotations

import hashlib
import json
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# How byte-level vocabularies cut a text into pieces before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CACHED_PIECES = 400_000
_CACHED_PAIRS = 2_000_000
_CACHED_LENGTH = 64


def printable_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte, and that byte.

    Printable Latin-1 characters stand for themselves; the others follow from code point 256 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    other = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary file (JSON with ``vocab`` and ``merges``)."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the content of the file."""
        spec = json.loads(vocabulary)
        byte_of = printable_bytes()
        plain = lambda token: bytes(byte_of[c] for c in token)
        ids = {plain(t): i for t, i in spec["model"]["vocab"].items() if all(c in byte_of for c in t)}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        for text in special:
            ids.pop(text.encode(), None)
        self.ids = ids
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (plain(x) for x in (merge.split(" ") if isinstance(merge, str) else merge))
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.rank[pair], self.merged[pair] = rank, whole
            self.parts.setdefault(whole, pair)
        self.special = {t: struct.pack("<I", i) for t, i in special.items()}
        self.splitter = regex.compile(SPLIT)
        self.special_splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        # The automaton runs over texts whose characters are bytes.
        self.finder = ahocorasick.Automaton()
        for token, i in ids.items():
            self.finder.add_word(token.decode("latin-1"), (i, len(token) - 1))
        self.finder.make_automaton()
        self._shorter(ids)
        self.fits: dict[tuple[int, int], bool] = {}
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self._offsets(ids, special)

    def _shorter(self, ids: dict[bytes, int]) -> None:
        """For each token, the longest other token that is a prefix of it."""
        self.length = {i: len(t) for t, i in ids.items()}
        self.shorter = {i: next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), None) for t, i in ids.items()}

    def _offsets(self, ids: dict[bytes, int], special: dict[str, int]) -> None:
        """All token bytes in one array, with the start of each identifier's bytes."""
        text = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
        table = [text.get(i, b"") for i in range(max(text) + 1)]
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in table])]).astype(np.int64)
        self.bytes = np.frombuffer(b"".join(table), np.uint8)

    def _longest(self, piece: str) -> list[int]:
        """For each position, the longest token that starts there."""
        best = [-1] * len(piece)
        for end, (token, before) in self.finder.iter(piece):
            best[end - before] = token  # matches come by their end, so the last one is the longest
        return best

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two neighbours keeps the border between them.

        Undoes the later of the two tokens' last merges step by step; the border falls if a merge
        across it would have come first.
        """
        limit = 1 << 60
        while True:
            across = self.rank.get((left, right))
            if across is not None and across < limit:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            last_a = self.rank[a] if a else -1
            last_b = self.rank[b] if b else -1
            if last_a < 0 and last_b < 0:
                return True
            # On the left side the merge nearer the border comes later on equal ranks.
            if last_a > last_b:
                limit, left = last_a, a[1]
            else:
                # The left neighbour joins first on equal ranks, so the border merge may tie.
                limit, right = last_b + 1, b[0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token identifiers of one piece, as the merges applied in order give them."""
        longest = self._longest(piece.decode("latin-1"))
        length, fits, n = self.length, self.fits, len(piece)
        out: list[int] = []
        dead = set()
        at, token, last = 0, longest[0], None
        while True:
            end = at + length[token]
            if end not in dead:
                fit = last is None or fits.get((last, token))
                if fit is None:
                    fit = self._fits(last, token)
                if fit:
                    out.append(token)
                    if end == n:
                        return out
                    at, last, token = end, token, longest[end]
                    continue
            token = self.shorter[token]
            while token is None:
                dead.add(at)
                token = out.pop()
                last = out[-1] if out else None
                at -= length[token]
                token = self.shorter[token]

    def _fits(self, left: int, right: int) -> bool:
        """Fill in the table of pairs."""
        if len(self.fits) >= _CACHED_PAIRS:
            self.fits.clear()
        fit = self.fits[left, right] = self._fit(left, right)
        return fit

    def _packed(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = array("I", self.encode_piece(piece.encode())).tobytes()
        if len(piece) <= _CACHED_LENGTH:
            if len(self.cache) >= _CACHED_PIECES:  # pieces in use move on to the new half
                self.older = dict(self.cache)
                self.cache.clear()
            self.cache[piece] = packed
        return packed

    def _ordinary(self, text: str) -> bytes:
        get, pack = self.cache.get, self._packed
        return b"".join([get(p) or pack(p) for p in self.splitter.findall(text)])

    def encode(self, text: str) -> bytes:
        """Identifiers as little-endian unsigned 32-bit integers. Special tokens' texts become those tokens."""
        if self.special_splitter is None or not any(t in text for t in self.special):
            return self._ordinary(text)
        parts = self.special_splitter.split(text)
        return b"".join(self.special[p] if i % 2 else self._ordinary(p) for i, p in enumerate(parts))

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes that identifiers stand for."""
        tokens = np.frombuffer(ids, "<u4").astype(np.int64)
        starts = self.starts[tokens]
        sizes = self.starts[tokens + 1] - starts
        ends = np.cumsum(sizes)
        if not len(ends):
            return b""
        return self.bytes[np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)].tobytes()


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> BytePairCodec:
    """One codec per Python worker, kept from task to task."""
    return BytePairCodec(vocabulary)


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text): (doc_id, ids binary, n_tokens, decoded binary).

    ``ids`` holds little-endian unsigned 32-bit integers. A null text is empty. One row per row of
    ``docs``; other columns are ignored. The vocabulary file is read once and sent to the tasks.
    """
    return _coded(docs, vocabulary_path, "doc_id long, ids binary, n_tokens long, decoded binary",
                  lambda ids, text: (ids, len(ids) // 4, text))


def encoding_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Digests of each text's identifiers and of the text decoded from them.

    Columns doc_id, n_tokens, ids_sha256 and decoded_sha256. Null texts are empty.
    """
    return _coded(docs, vocabulary_path, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                  lambda ids, text: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()))


def _coded(docs: DataFrame, path: str, schema: str, columns) -> DataFrame:
    with open(path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    plan = docs.select("doc_id", "text")
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    types = [kinds[c.split()[1]] for c in schema.split(", ")]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                rows = []
                for text in part.column("text").to_pylist():
                    ids = codec.encode(text or "")
                    rows.append(columns(ids, codec.decode(ids)))
                cells = [part.column("doc_id").cast(pa.int64()), *(pa.array(c, t) for c, t in zip(zip(*rows), types[1:]))]
                yield pa.RecordBatch.from_arrays(cells, names)

    return plan.mapInArrow(code, schema)
