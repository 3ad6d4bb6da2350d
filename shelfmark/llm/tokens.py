"""Token ids of whole texts with a published tokenizer, each distinct word tokenized once."""

from __future__ import annotations

from array import array
from functools import lru_cache
from string import ascii_letters

import numpy as np
from tokenizers import Tokenizer

_MEMO_WORDS = 200_000
_MARKS = ".,;:!?%$&*#"


class _Context(Exception):
    """The text has white space that only counts in context, so it is tokenized whole."""


class _Words(dict):
    """Ids of words, computed on first use; words not used since it last filled up are forgotten."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode
        self._earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._earlier.pop(word, None)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= _MEMO_WORDS:
            self._earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids


class WordTokenizer:
    """Ids of texts, put together from remembered ids of their words.

    For byte-level BPE tokenizers that split a text into runs of letters,
    digits and other characters, and join at most one space to the run after
    it.  A text with runs of white space is passed to the tokenizer whole, so
    the ids are always those it would give.  Strings of special tokens in a
    text are ordinary text.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._normalizer = self._tokenizer.normalizer
        self._symbols: dict[str, str] = {}
        self._plain_ascii = all(self._pieces(c)[0][0] == c for c in ascii_letters)
        self._space = self._pieces(" a")[0][0].removesuffix("a")
        self._newline = self._encode("\n")
        self._first = _Words(lambda word: self._word(word, ""))
        self._later = _Words(lambda word: self._word(word, " "))

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _pieces(self, text: str) -> list:
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(text)

    def _word(self, word: str, space: str) -> bytes:
        """Ids of a word; a run of letters needs no splitting and goes straight to the BPE model."""
        if word.isalpha():
            return self._letters(word, space)
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Context
        if "\n" in word:
            head, *tail = word.split("\n")
            return self._word(head, space) + b"".join(self._newline + self._word(w, "") for w in tail)
        letters = word.rstrip(_MARKS)
        if not letters.isalpha():
            return self._encode(space + word)
        return (self._later if space else self._first)[letters] + self._first[word[len(letters) :]]

    def _letters(self, word: str, space: str) -> bytes:
        if self._normalizer is not None:
            plain = self._normalizer.normalize_str(word)
            if not plain.isalpha():
                return self._encode(space + word)
            word = plain
        if not (self._plain_ascii and word.isascii()):
            for c in set(word).difference(self._symbols):
                self._symbols[c] = self._pieces(c)[0][0]
            word = "".join(map(self._symbols.__getitem__, word))
        tokens = self._model.tokenize(self._space + word if space else word)
        return array("I", [t.id for t in tokens]).tobytes()

    def ids(self, text: str) -> np.ndarray:
        """Token ids as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        try:
            joined = self._first[first] + b"".join(map(self._later.__getitem__, rest))
        except _Context:
            joined = self._encode(text)
        return np.frombuffer(joined, "<u4")


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per worker process."""
    return WordTokenizer(path)
