import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfmark.llm import simple8b
from shelfmark.llm.packing import pack_sequences
from shelfmark.llm.token_store import store_and_read
from shelfmark.llm.tokens import word_tokenizer

# Made-up texts with odd spacing, repeated ids, nulls and one long text.
TEXTS = [(5, "Hello  there,\n\nworld 12.5"), (3, None), (3, ""), (9, "naïve İstanbul ΣΑΣ\t<|endoftext|> it's"),
         (None, "no id"), (4, "word, " * 9000), (7, "x"), (7, "x")]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizer(name):
    whole = Tokenizer.from_file(path(name))
    whole.encode_special_tokens = True
    draw = random.Random(1)
    parts = ["a", "b ", "  ", "\n", "\t", " ", "'s", "é", "1", "<|endoftext|>", "İ", "Σ", "x.", "Word,", " ", "é"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        assert word_tokenizer(path(name)).ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_simple8b_round_trip():
    draw = np.random.default_rng(1)
    for highest in (1, 2, 50_000, 2**32, 2**63):
        for n in (0, 1, 1024, 5000):
            values = (draw.random(n) ** 6 * highest).astype(np.uint64)
            assert (simple8b.decode(*simple8b.encode(values), n) == values).all()
    values = np.array([2**64 - 1, 0, 5] * 700, np.uint64)
    assert (simple8b.decode(*simple8b.encode(values), len(values)) == values).all()


def expected_ids(name, end):
    whole = Tokenizer.from_file(path(name))
    whole.encode_special_tokens = True
    return [(d, [*whole.encode(t or "", add_special_tokens=False).ids, end]) for d, t in TEXTS]


def test_token_files_round_trip(spark):
    docs = spark.createDataFrame([(*r, "x") for r in TEXTS], "doc_id long, text string, start string")
    rows = sorted(store_and_read(docs, path("byte_bpe_50k.json"), 2).collect(), key=lambda r: r.start)
    expected = expected_ids("byte_bpe_50k.json", 2)
    check = sorted(((d, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, i in expected), key=str)
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows), key=str) == check
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    assert store_and_read(docs.limit(0), path("byte_bpe_50k.json"), 2).count() == 0


def test_sequences_hold_every_piece_without_gaps(spark):
    docs = spark.createDataFrame([(*r, "x") for r in TEXTS], "doc_id long, text string, piece string")
    rows = pack_sequences(docs, path("word_bpe_49k.json"), 0, 64).collect()
    lengths = [(d, min(64, len(i) - at)) for d, i in expected_ids("word_bpe_49k.json", 0) for at in range(0, len(i), 64)]
    assert sorted(((r.doc_id, r.length) for r in rows), key=str) == sorted(lengths, key=str)
    for sequence in {r.sequence_id for r in rows}:
        placed = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 64
    assert pack_sequences(docs.limit(0), path("word_bpe_49k.json"), 0).count() == 0
