"""Token counts by byte-pair merging, without building any token.

A word starts as its bytes. The adjacent pair of lowest rank is merged again
and again, a heap naming the next pair and a linked list the neighbours; a
word has as many tokens as it had bytes, less its merges.
"""
from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from orchard.llm.texts import spaced_words

#: Words whose count a task remembers before it starts anew.
REMEMBERED = 700_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, all others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left when no adjacent pair has a rank; pairs of lowest rank go
    first, of these the leftmost."""
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    left = end
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= end or (symbols[i], symbols[j]) != pair:
            continue  # one of the two has been merged meanwhile
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        left -= 1
        after[i] = j = after[j]
        if j < end:
            before[j] = i
        for a, b in ((before[i], i), (i, j)):
            if a >= 0 and b < end and (new := (symbols[a], symbols[b])) in ranks:
                heapq.heappush(heap, (ranks[new], a, new))
    return left


class TokenCounter(dict):
    """Counts tokens as the tokenizer of a JSON file makes them.

    Made for byte-pair vocabularies with word ends: text is normalised to NFC
    and lower case, white space only parts words. As a dict it holds the count
    of each word seen."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        self.ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.word_end = model["end_of_word_suffix"] or ""
        self.letters = byte_letters()
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in config["added_tokens"]) or r"(?!)")
        self.pieces = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def __missing__(self, word: str) -> int:
        count = 0
        plain = unicodedata.normalize("NFC", word)
        for piece in self.pieces.findall("".join(c.lower() for c in plain)):  # letter by letter: no final sigma
            symbols = [self.letters[b] for b in piece.encode()]
            symbols[-1] += self.word_end
            count += merged_length(symbols, self.ranks)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count
        return count

    def count(self, text: str) -> int:
        specials = self.special.findall(text)  # each is one token and parts the text
        parts = self.special.split(text) if specials else [text]
        return len(specials) + sum(sum(map(self.__getitem__, spaced_words(part))) for part in parts)


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """The counter of this Python process, which later tasks find with its words."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text; 0 for null and empty texts. The file must be
    readable at `tokenizer_path` on every machine."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = counter(tokenizer_path)
        for batch in texts:
            yield pd.Series(np.fromiter((found.count(t) if t else 0 for t in batch), np.int64, len(batch)))

    return count(text)
