import os
import random
import unicodedata

import numpy as np
import pytest
import tiktoken

from shelfmark.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_text, read_ranks, sentencepiece_model

# Made-up texts with odd spacing, contractions, several scripts, a special-token string and a very long word.
TEXTS = ["Hello  there,\n\n world's 12.5", None, "", " ", "naïve İstanbul ΣΑΣ\t<|endoftext|> it's", "ab" * 60_000, "語" * 50,
         "word, " * 9000, "x", "x"]


def tokens_of(name):
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def expected(tokens):
    ranks = {token: i for i, token in enumerate(tokens)}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_random_texts_get_the_ids_of_the_rank_file(name):
    tokens = tokens_of(name)
    codec, other = ByteBpe(sentencepiece_model(tokens)), expected(tokens)
    draw = random.Random(2)
    blocks = [(1, 128), (1, 128), (32, 33), (97, 123), (0xC0, 0x250), (0x370, 0x530), (0x3040, 0x30FF), (0x4E00, 0x9FFF),
              (0x1F300, 0x1F600), (0xE000, 0x10FFFF)]
    texts = []
    for _ in range(5000):
        characters = [chr(draw.randrange(*draw.choice(blocks))) for _ in range(draw.randrange(30))]
        texts.append("".join(c for c in characters if unicodedata.category(c) != "Cn"))
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_whole_column_round_trip(spark):
    tokens = tokens_of("byte_bpe_multi_50k.tiktoken")
    model, other = sentencepiece_model(tokens), expected(tokens)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = docs.select("doc_id", encode_text("text", model).alias("ids"))
    rows = encoded.select("doc_id", "ids", decode_ids("ids", model).alias("back")).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS, strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == other.encode_ordinary(text or "")
        assert row.back == (text or "").encode()
    assert encoded.limit(0).count() == 0
    assert spark.createDataFrame([(None,)], "ids binary").select(decode_ids("ids", model)).first()[0] is None


def test_incomplete_rank_files_are_refused(tmp_path):
    gap, missing = tmp_path / "gap", tmp_path / "missing"
    gap.write_text("YQ== 0\nYg== 2\n")
    missing.write_text("YQ== 0\nYg== 1\n")
    for path in (gap, missing):
        with pytest.raises(ValueError):
            read_ranks(str(path))
