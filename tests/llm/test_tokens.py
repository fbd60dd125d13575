import random
import struct

import pyarrow.fs as pafs
from tokenizers import Tokenizer

from tidemark.llm import bpe, token_files


def test_codec_matches_library(tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    codec, library = bpe.BytePairCodec(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    rng = random.Random(1)
    parts = ["a", "in", "the", " ", "  ", "\n", "12", "é", "ß", "你", "😀", "'s", "_", "zz", "ion", "́", "​", "<|endoftext|>", "\x85"]
    texts = ["", "a" * 3_000, " " * 500 + "x"] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(2_000)]
    for text in texts:
        packed, ids = codec.encode(text), library.encode(text, add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == ids
        assert codec.decode(packed).decode() == text


def test_encoded_table(docs, tokenizers_dir):
    rows = bpe.encode_texts(docs([(1, "hello there"), (1, "hello there"), (2, None), (None, "")]), f"{tokenizers_dir}/byte_bpe_50k.json").collect()
    assert sorted((r.doc_id or 0, r.n_tokens, bytes(r.decoded)) for r in rows) == [(0, 0, b""), (1, 2, b"hello there"), (1, 2, b"hello there"), (2, 0, b"")]


def test_counts_across_blocks(spark, scratch):
    rng = random.Random(3)
    files = {"a.bin": [rng.choice([0, 0, 7, 8, 9]) for _ in range(101)], "b.bin": [5] * 40, "c.bin": [], "d.bin": [0], "e.bin": [5, 5, 0]}
    for name, ids in files.items():
        with pafs.LocalFileSystem().open_output_stream(f"{scratch}/{name}") as out:
            out.write(struct.pack(f"<{len(ids)}H", *ids))
    expected = []
    for name, ids in files.items():
        start, number = 0, 0
        for at, token in enumerate([*ids, None]):
            if token == 0 or (token is None and at > start):
                expected.append((name, number, start, at - start, token == 0))
                start, number = at + 1, number + 1
    for block in (1, 7, 1_000):
        got = token_files.count_tokens(spark, scratch, separator=0, block_tokens=block).collect()
        assert sorted((r.path.rsplit("/", 1)[1], r.document, r.start, r.n_tokens, r.closed) for r in got) == sorted(expected)
