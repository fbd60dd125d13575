import hashlib
import random
from collections import Counter

import numpy as np

from tidemark.llm import substring_dedup as S


def test_suffix_order_matches_sorting():
    rng = random.Random(5)
    for _ in range(1_500):
        text = [rng.randint(0, rng.choice([1, 2, 8])) for _ in range(rng.randint(0, 40))]
        if rng.random() < 0.2:
            text = text[:5] * 8
        assert S.suffix_order(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(rows):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    for doc_id, t in texts:
        covered = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                covered[i:i + 200] = b"\x01" * 200
        spans = sum(covered[i] and not (i and covered[i - 1]) for i in range(len(t)))
        yield doc_id, len(t), sum(covered), spans, hashlib.sha256(bytes(b for b, c in zip(t, covered) if not c)).hexdigest()


def test_removed_bytes_match_brute_force(docs):
    rng = random.Random(2)
    words = ["the", "of", "é", "ab", "zz", " lorem", "\n", "\x00"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [prose(rng.randint(50, 120)) for _ in range(8)]
    rows = []
    for i in range(120):
        text = prose(rng.randint(0, 50))
        for _ in range(rng.randint(0, 2)):
            start = rng.randint(0, 40)
            text += rng.choice(passages)[start:start + rng.randint(150, 350)] + prose(rng.randint(0, 20))
        rows.append((i, text))
    rows += [(200, None), (201, ""), (202, "a" * 199), (203, "a" * 200), (204, "b" * 201), (205, "ab" * 300), (206, "\x00" * 240), (207, "\x00" * 250 + "c")]
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in S.repeated_spans(docs(rows)).collect())
    assert got == sorted(brute_force(rows))


def test_passage_of_many_texts_fills_no_task(docs, monkeypatch):
    search = S._search

    def bounded(batches):
        batches = list(batches)
        contexts = Counter(seed for b in batches for seed in b.column("seed").to_pylist())
        assert max(contexts.values(), default=0) <= 30
        return search(iter(batches))

    monkeypatch.setattr(S, "_search", bounded)
    monkeypatch.setattr(S, "_MOST_CONTEXTS", 30, raising=False)
    rng = random.Random(3)
    own = lambda: "".join(rng.choice("abcdefgh é") for _ in range(rng.randint(150, 260)))
    passage, ends = own() + own(), [own() for _ in range(5)]
    rows = [(i, own() + passage + (rng.choice(ends) if i % 3 else own())) for i in range(100)]
    rows += [(200, rows[0][1]), (201, own() + passage[:250]), (202, own())]
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in S.repeated_spans(docs(rows)).collect())
    assert got == sorted(brute_force(rows))


def test_repeated_rows_empty_table_and_missing_ids(docs):
    text = "".join(chr(97 + i % 23) + str(i) for i in range(90))
    rows = S.repeated_spans(docs([(1, text), (1, text), (None, text + "!"), (None, None)])).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in rows) == [(0, 0), (len(text), len(text)), (len(text), len(text)), (len(text) + 1, len(text))]
    assert S.repeated_spans(docs([])).count() == 0
