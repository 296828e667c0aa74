"""Token ids of texts, with a cache of words in each Python worker."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a worker remembers; beyond that it starts afresh. About 150 bytes each.
CACHED_WORDS = 500_000
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class _Spaced(Exception):
    """A piece between two spaces is empty or has white space at an end."""


class _Words(dict):
    """Ids of each word as it stands after a space, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        # What the model is given for a word of Latin letters, found letter by letter.
        self.lead = self.cut(self.normalize(" a"))[0][0][:-1]
        seen = {c: self.cut(self.normalize(f" a{c}")) for c in map(chr, range(0x250)) if c.isalpha()}
        self.letters = {ord(c): parts[0][0][len(self.lead) + 1:] for c, parts in seen.items() if len(parts) == 1}
        self.latin = re.compile(f"([{''.join(map(chr, self.letters))}]+)([{re.escape(punctuation)}]*)").fullmatch
        self.mark = lru_cache(maxsize=10_000)(self.encoded)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Spaced
        return self.add(word)

    def add(self, word: str) -> bytes:
        latin = self.latin(word)
        if not latin:
            ids = self.encoded(f" {word}")
        elif latin[2]:
            ids = self[latin[1]] + self.mark(latin[2])
        else:
            ids = self.of_parts([self.lead + word.translate(self.letters)])
        self[word] = ids
        return ids

    def encoded(self, text: str) -> bytes:
        return self.of_parts([part for part, _ in self.cut(self.normalize(text))])

    def of_parts(self, parts: list[str]) -> bytes:
        return array("I", [token.id for part in parts for token in self.model.tokenize(part)]).tobytes()


class Encoder:
    """Encodes texts exactly as the tokenizer does, without special tokens; their strings count as ordinary text.

    For byte-pair tokenizers that never join characters across the single space
    between two words, so each word can be encoded by itself and remembered.
    """

    def __init__(self, definition: str):
        self.words = _Words(Tokenizer.from_str(definition))

    def ids(self, text: str) -> np.ndarray:
        words = self.words
        if len(words) > CACHED_WORDS:
            words.clear()
        first, *rest = text.split(" ")
        try:
            if first and first[-1].isspace():
                raise _Spaced
            found = b"".join(map(words.__getitem__, rest))
        except _Spaced:
            first, *rest = _BETWEEN_WORDS.split(text)
            found = b"".join([words[w] if w in words else words.add(w) for w in rest])
        return np.frombuffer(words.encoded(first) + found, "<u4")


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer, given as the text of its JSON file."""
    return Encoder(definition)


def definition(path: str) -> str:
    """The tokenizer's file, read once where the job is planned; it is a few megabytes."""
    with open(path, encoding="utf-8") as file:
        return file.read()
