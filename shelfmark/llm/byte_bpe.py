"""Byte-level BPE with sentencepiece: a rank file becomes a sentencepiece model, texts become ids and ids text again."""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How published byte-level vocabularies cut a text before merging: contractions, then runs of letters, digits,
#: other characters and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Bytes are written as the 256 characters from here on: letters that no normalisation or white-space rule touches.
_FIRST_SYMBOL = 0x100
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2
_REMEMBERED_TOKENS = 200_000
_REMEMBERED_LENGTH = 40
_CHARACTERS_A_STEP = 500_000


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file (base64 string and rank a line), in the order of their ranks.

    Ranks are the ids, so they must run from 0 without gaps, and every single byte must have one.
    """
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in file if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks of {path} do not run from 0 without gaps")
    if len({token for token in ranks.values() if len(token) == 1}) < 256:
        raise ValueError(f"some byte has no rank in {path}")
    return [ranks[i] for i in range(len(ranks))]


def _symbols(raw: bytes) -> str:
    """One character a byte (by way of UTF-16, which is much faster than ``str.translate``)."""
    return (np.frombuffer(raw, np.uint8) + np.uint16(_FIRST_SYMBOL)).astype("<u2").tobytes().decode("utf-16-le")


def _field(number: int, value: bytes | str | float | int) -> bytes:
    """One protocol-buffer field: a length and bytes, a 32-bit float, or a variable-length integer."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    value = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the positions in ``tokens``.

    BPE merges the pair with the best score first, so a piece scores its
    negative rank.  The normaliser changes nothing and adds no space.  The
    unknown piece that sentencepiece demands comes last and never occurs.
    """
    pieces = [
        _field(1, _symbols(token)) + _field(2, -float(rank)) + _field(3, _NORMAL)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, "<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = _field(3, _BPE) + _field(4, len(pieces)) + _field(40, len(tokens))
    normalizer = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encodes and decodes with a serialised model; ids are packed as little-endian unsigned 32-bit integers.

    The ids of pre-tokens are remembered, so each word goes through
    sentencepiece once, together with the other new words of its texts.
    """

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(pattern)
        pieces = [self._processor.id_to_piece(i) for i in range(self._processor.get_piece_size() - 1)]
        self._bytes = [bytes(ord(c) - _FIRST_SYMBOL for c in piece) for piece in pieces]
        self._whole = {token: i for i, token in enumerate(self._bytes)}
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self._ids) > _REMEMBERED_TOKENS:
            self._ids.clear()
        split = [self._split.findall(text) for text in texts]
        new = {token for tokens in split for token in tokens if token not in self._ids}
        self._ids.update(zip(new, self._encode(new), strict=True))
        packed = [b"".join(map(self._ids.__getitem__, tokens)) for tokens in split]
        for token in new:
            if len(token) > _REMEMBERED_LENGTH:
                del self._ids[token]
        return packed

    def _encode(self, tokens: Collection[str]) -> Iterator[bytes]:
        """Packed ids of pre-tokens; one that is in the vocabulary is never built from parts."""
        raw = [token.encode() for token in tokens]
        symbols, ends = _symbols(b"".join(raw)), accumulate(map(len, raw))
        merged = self._processor.encode([symbols[end - len(r) : end] for r, end in zip(raw, ends, strict=True)], num_threads=1)
        for token, ids in zip(raw, merged, strict=True):
            whole = self._whole.get(token)
            yield array("I", ids if whole is None else [whole]).tobytes()

    def decode(self, ids: bytes) -> bytes:
        """Bytes that packed ids stand for."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(model: bytes, pattern: str) -> ByteBpe:
    """The codec of a model, loaded once per worker process."""
    return ByteBpe(model, pattern)


def encode_text(text: Column | str, model: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as packed binary: 4 bytes an id, little-endian, unsigned.

    ``model`` comes from ``sentencepiece_model``.  Each match of ``pattern``
    is encoded by itself; strings of special tokens are ordinary text.  A null
    or empty text has no ids.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec, packed = _codec(model, pattern), []
        waiting, length = [], 0
        for text in texts:
            waiting.append(text.as_py() or "")
            length += len(waiting[-1])
            if length >= _CHARACTERS_A_STEP:
                packed += codec.encode(waiting)
                waiting, length = [], 0
        return pa.array(packed + codec.encode(waiting), pa.binary())

    return encode(text)


def decode_ids(ids: Column | str, model: bytes) -> Column:
    """Bytes of packed token ids, as binary; null stays null.

    A text that was encoded whole comes back as its UTF-8 bytes.  An id outside the vocabulary is an error.
    """

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        codec = _codec(model, SPLIT_PATTERN)
        return pa.array([codec.decode(p.as_py()) if p.is_valid else None for p in packed], pa.binary())

    return decode(ids)
