"""Scores of texts against plain counts, and what the attention model learns. All texts are invented."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tidemark.llm import attention
from tidemark.llm.lm_score import score_texts


def is_held(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def tokens_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["\n"]


def check_base(rows, got):
    train = Counter(t for doc, text in rows if not is_held(doc) for t in tokens_of(text))
    total = sum(train.values())
    want = sorted(((doc if doc is not None else -1, is_held(doc), len(tokens_of(text)), sum(train[t] > 0 for t in tokens_of(text)), total,
                    sum(math.log10((train[t] + 1) / (total + len(train) + 1)) for t in tokens_of(text))) for doc, text in rows))
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert [w[:5] for w in want] == [g[:5] for g in got]
    assert np.allclose([w[5] for w in want], [g[5] for g in got])


def test_base_scores_equal_plain_counts(spark, docs, tokenizers_dir):
    draw = random.Random(3)
    parts = ["The", "the", "ÉTÉ", "été", " ", "  ", "\n", "\t", "\x0b", "x y", "　", "it's", "12,5", "zq" * 9, "漢字", "\x00", "<|endoftext|>"]
    rows = [(i, " ".join(draw.choices(parts, k=draw.randrange(30)))) for i in range(120)]
    rows += [(1000, None), (1001, ""), (1002, " \n"), (None, "the end"), (5, "the end"), (1003, "many words here " * 40_000)]
    got = score_texts(docs(rows), f"{tokenizers_dir}/byte_bpe_50k.tiktoken", steps=5, block_bytes=2000).collect()
    check_base(rows, got)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)


def test_no_documents_no_scores(docs, tokenizers_dir):
    assert score_texts(docs([]), f"{tokenizers_dir}/byte_bpe_50k.tiktoken").collect() == []


def test_model_learns_from_texts_outside_its_first_sample(docs, tokenizers_dir):
    words = "one two three four five six seven eight nine ten".split()
    held = [i for i in range(5000) if is_held(i)][:2]
    rows = [(i, " ".join(words * 60)) for i in range(1500) if not is_held(i)]
    rows += [(held[0], " ".join(words * 5)), (held[1], " ".join(words[::-1] * 5))]
    got = {r.doc_id: r for r in score_texts(docs(rows), f"{tokenizers_dir}/byte_bpe_50k.tiktoken", sample=0).collect()}
    along, against = (got[i] for i in held)
    assert math.isclose(along.base_score, against.base_score)
    assert along.score > against.score + 1


def test_model_learns_order_and_scores_each_symbol_once():
    draw = np.random.default_rng(0)
    sizes = draw.integers(1, 60, 400)
    flat = np.concatenate([(draw.integers(0, 40) + 7 * np.arange(n)) % 40 for n in sizes]).astype(np.int32)
    read, wanted, first = attention.windows(flat, sizes, 39)
    assert np.array_equal(wanted[wanted >= 0], flat)
    model = attention.train(np.bincount(flat, minlength=40), read, wanted, steps=300)
    likely = model.log2_probabilities(read, wanted)
    assert likely[wanted.ravel() >= 0].mean() > -1  # by frequency alone it is -5.3
    # Every symbol that could come next, the rest included, adds up to certainty.
    each = np.repeat(read[:1], model.symbols, 0)
    one = np.full((model.symbols, attention.STEP), -1)
    one[:, 3] = np.arange(model.symbols)
    assert np.isclose(np.exp2(model.log2_probabilities(each, one).reshape(-1, attention.STEP)[:, 3]).sum(), 1, atol=1e-4)
    # What comes later does not matter.
    later = read[:50].copy()
    later[:, attention.STEP + 4:] = 1
    same = model.log2_probabilities(later, wanted[:50]).reshape(-1, attention.STEP)[:, :4]
    assert np.allclose(same, model.log2_probabilities(read[:50], wanted[:50]).reshape(-1, attention.STEP)[:, :4], atol=1e-4)
