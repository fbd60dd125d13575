"""Secrets in texts: known patterns, and random strings that a tokenizer cannot shorten.

A byte-pair vocabulary writes language and ordinary identifiers in few tokens, but needs nearly a
token for every character or two of a random key. Long runs of key characters with few characters
per token are therefore reported too, unless they are digests or identifiers by their form.
"""

from __future__ import annotations

import base64
import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tidemark.llm.bpe import SPLIT

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
# Digests in hexadecimal by their lengths (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512), UUIDs,
# and plain numbers.
_KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)")


@lru_cache(maxsize=2)
def _encoder(ranks: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def find_secrets(text: str, encoder: tiktoken.Encoding, chars_per_token: float) -> list[tuple[int, int, int]]:
    """Spans (start, index of the kind in KINDS, end) in code points, ordered."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found.sort()
    starts, reach = [start for start, *_ in found], list(accumulate((end for *_, end in found), max))
    for m in _LONG.finditer(text):
        run = m.group()
        before = bisect_left(starts, m.end())  # spans that begin before the run ends, of which one may reach into it
        if (not _KNOWN.fullmatch(run) and not (before and reach[before - 1] > m.start())
                and len(run) < chars_per_token * len(encoder.encode_ordinary(run))):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def scan_secrets(docs: DataFrame, ranks_path: str, chars_per_token: float = 1.9) -> DataFrame:
    """Find secrets in every whole text of ``docs`` (doc_id, text); one row per row of ``docs``.

    ``spans`` lists ``kind:start:end`` in code points, by start, then in the order of KINDS. A span
    of kind ``random`` is a run of 20 or more key characters with fewer than ``chars_per_token``
    characters per token of the vocabulary in ``ranks_path`` (a tiktoken rank file); the other
    kinds are fixed patterns, counted in n_assign, n_access and n_hex, and base_sha256 is the digest
    of their list. Null and empty texts have no spans. Other columns are ignored.
    """
    with open(ranks_path, encoding="ascii") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = find_secrets(text.as_py() or "", encoder, chars_per_token)
                listed = [(kind, f"{KINDS[kind]}:{start}:{end}") for start, kind, end in found]
                base = ",".join(span for kind, span in listed if kind < 3)
                count = [sum(kind == k for kind, _ in listed) for k in range(4)]
                rows.append((*count, hashlib.sha256(base.encode()).hexdigest(), ",".join(span for _, span in listed)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            cells = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *cells],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")
