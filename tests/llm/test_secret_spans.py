"""Secret spans against a plain second version, and on long texts. All credentials are invented."""

import random
import re
import time

from tidemark.llm import secret_scan as S

LIMIT = 1.9


def plain_spans(text, encoder):
    rules = [(0, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), (1, r"AKIA([A-Z0-9]+)"), (2, r"([0-9a-f]+)")]
    least = {0: lambda m: len(m[1]) >= 6, 1: lambda m: len(m[0]) >= 20, 2: lambda m: len(m[0]) >= 24}
    spans = [(m.start(), kind, m.end()) for kind, rule in rules for m in re.finditer(rule, text, re.ASCII) if least[kind](m)]
    for m in re.finditer(r"[A-Za-z0-9+/_=-]+", text):
        known = re.fullmatch(r"[0-9a-fA-F]+", m[0]) and len(m[0]) in (32, 40, 56, 64, 96, 128) or re.fullmatch(r"[0-9+/_=-]+", m[0])
        alone = all(end <= m.start() or m.end() <= start for start, kind, end in spans if kind < 3)
        if len(m[0]) >= 20 and not known and alone and len(m[0]) < LIMIT * len(encoder.encode_ordinary(m[0])):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def encoder(folder):
    with open(f"{folder}/byte_bpe_50k.tiktoken", encoding="ascii") as file:
        return S._encoder(file.read())


def test_spans_equal_a_plain_version(tokenizers_dir):
    draw, tokens = random.Random(4), encoder(tokenizers_dir)
    parts = ["password", "API_KEY", "token", ": ", "=", '"', " ", "\n", "é", "AKIA", "ABCDEFGHIJKLMNOP12", "0a1b2c3d4e5f", "Zx9Qv7Lk2W", "word", "/", "-", "12345678"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(25)))
        assert S.find_secrets(text, tokens, LIMIT) == plain_spans(text, tokens), text


def test_many_ids_in_one_text_take_linear_time(tokenizers_dir):
    draw, tokens = random.Random(4), encoder(tokenizers_dir)
    text = " ".join(f"{draw.getrandbits(96):024x}" for _ in range(400_000))  # 10 MB
    began = time.process_time()
    assert len(S.find_secrets(text, tokens, LIMIT)) == 400_000
    assert time.process_time() - began < 30
