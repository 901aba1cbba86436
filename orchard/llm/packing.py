"""Packing of tokenised documents into training sequences.

What is left of a document beyond whole windows is put into a histogram of
lengths. All combinations of at most three lengths that fill a window are
enumerated, non-negative least squares says how often each is worth using, and
the rounded counts are filled with documents. Documents that are left over are
cut to close the gaps, so hardly any padding remains.
"""
from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.texts import chunks, releasing, spaced_words

#: Classes of lengths in the histogram.
BINS = 64
#: Tokens that are packed together; more are packed in several rounds.
ROUND_TOKENS = 2_000_000
#: Parts of words whose token ids a task keeps between batches, some 60 MB.
REMEMBERED = 300_000
#: Characters that are cut into words at once.
CUT_AT_ONCE = 500_000
SCHEMA = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: Characters beyond the Latin letters and common signs, which have one small form
#: each and never combine with others.
_UNUSUAL = re.compile("[^\0-\u012f\u0131-\u017f\u2010-\u2027\u20ac]")
_LETTERS = "".join(c for c in map(chr, range(0x180)) if c.isalpha() and c == c.lower())
_SMALL = re.compile(f"[{_LETTERS} ]*")
_PARTS = re.compile(f"[{_LETTERS}]+|[^{_LETTERS}\t-\r \x85\xa0][^\t-\r \x85\xa0]*")

Piece = tuple[int, int, int]  # document, first token, length


class Encoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit integers. As a dict it
    holds those of each part of a word seen, if white space and capitals never matter."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.normalizer = self.tokenizer.normalizer
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        split = ((config["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
        self.by_word = ((split.get("type"), split.get("behavior"), split.get("invert")) == ("Split", "Removed", True)
                        and '"Lowercase"' in json.dumps(config["normalizer"]))
        self.special = [token["content"].lower() for token in config["added_tokens"]]
        self.older: dict[str, bytes] = {}
        end = config["model"].get("end_of_word_suffix")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for piece, i in self.tokenizer.get_vocab().items() if end and piece.endswith(end)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4") for x in found]

    def _parts(self, text: str) -> list[str]:
        """Parts of a text that are encoded alike wherever they stand: runs of small
        letters, and what follows them up to a space. Where small letters could be
        encoded otherwise than capitals, the parts are whole words as they are."""
        small = text.lower()
        if _UNUSUAL.search(text) or any(token in small for token in self.special):
            return spaced_words(text)
        return _PARTS.findall(small)

    def _learn(self, words: set[str]) -> None:
        """Encodes words by the hundred. Each word of letters has one token that
        ends it, and so can be cut out again; others are encoded one by one."""
        plain = [w for w in words if w.isalpha()]
        groups = [plain[i:i + 100] for i in range(0, len(plain), 100)]
        alone = [w for w in words if not w.isalpha()]
        for start in range(0, len(groups), 50):
            part = groups[start:start + 50]
            joined = [" ".join(g) for g in part]
            if all(map(_SMALL.fullmatch, joined)):  # nothing to normalize, which takes a third of the time
                self.tokenizer.normalizer = None
            found = self._encode(joined)
            self.tokenizer.normalizer = self.normalizer
            for group, ids in zip(part, found):
                cuts = np.flatnonzero(self.ends[ids]) + 1
                if len(cuts) == len(group):
                    data, cuts = ids.tobytes(), (4 * cuts).tolist()
                    self.update(zip(group, map(data.__getitem__, map(slice, [0, *cuts], cuts))))
                else:
                    alone += group
        for start in range(0, len(alone), 5000):
            part = alone[start:start + 5000]
            self.update(zip(part, (ids.tobytes() for ids in self._encode(part))))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [ids.tobytes() for ids in self._encode(texts)]
        split = [self._parts(t) for t in texts]
        if len(self) >= REMEMBERED // 2:  # of the older half, what is met again stays
            self.older = dict(self)
            self.clear()
        new = set(chain.from_iterable(split)).difference(self)
        known = new & self.older.keys()
        self.update((w, self.older[w]) for w in known)
        self._learn(new - known)
        return [b"".join(map(self.__getitem__, words)) for words in split]


def combinations(bins: int = BINS) -> np.ndarray:
    """One column for each set of at most three length classes that add up to
    `bins`; its rows count the classes 1 to `bins`."""
    sets = [(a, b, bins - a - b) for a in range(bins // 3 + 1) for b in range(a, (bins - a) // 2 + 1)]
    table = np.zeros((bins + 1, len(sets)))
    for column, lengths in enumerate(sets):
        np.add.at(table[:, column], list(lengths), 1)
    return table[1:]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 500) -> np.ndarray:
    """The x >= 0 that brings a @ x closest to b, by accelerated projected gradients."""
    square, target = a.T @ a, a.T @ b
    rate = 1 / np.linalg.norm(square, 2)
    x = ahead = np.zeros(a.shape[1])
    for step in range(steps):
        new = np.maximum(ahead - rate * (square @ ahead - target), 0)
        ahead = new + step / (step + 3) * (new - x)
        x = new
    return x


def pack(lengths: list[int], window: int) -> list[list[Piece]]:
    """Sequences of pieces of documents with these lengths.

    Each token is in one piece. All sequences hold `window` tokens, but for at
    most a few at the end: what doesn't fill a window is cut into sequences of
    powers of two, which need no padding."""
    packed = [[(i, start, window)] for i, n in enumerate(lengths) for start in range(0, n - window + 1, window)]
    rest = sorted(((i, n - n % window, n % window) for i, n in enumerate(lengths) if n % window), key=lambda p: p[2])
    classes: list[list[Piece]] = [[] for _ in range(BINS + 1)]
    for piece in rest:
        classes[-(-piece[2] * BINS // window)].append(piece)
    table = combinations()
    uses = np.floor(non_negative_least_squares(table, np.array([len(c) for c in classes[1:]], float)) + 0.5).astype(int)
    planned = []
    for column in np.argsort(-uses, kind="stable"):
        needs = [(k + 1, int(n)) for k, n in enumerate(table[:, column]) if n]
        for _ in range(uses[column]):
            if any(len(classes[k]) < n for k, n in needs):
                break
            planned.append([classes[k].pop() for k, n in needs for _ in range(n)])
    spare = deque(sorted((p for c in classes for p in c), key=lambda p: -p[2]))
    missing = [window - sum(p[2] for p in sequence) for sequence in planned]
    held, gaps = sum(p[2] for p in spare), sum(missing)
    while held < gaps:  # take sequences apart until there is enough to fill the others
        gaps -= missing.pop()
        spare.extend(pieces := planned.pop())
        held += sum(p[2] for p in pieces)

    def take(room: int) -> Iterator[Piece]:
        while room:
            i, start, n = spare.popleft()
            if n > room:
                spare.appendleft((i, start + room, n - room))
            yield i, start, min(n, room)
            room -= min(n, room)

    for sequence, gap in zip(planned, missing):
        sequence.extend(take(gap))
    left = held - gaps
    while left:
        size = window if left >= window else 1 << (left.bit_length() - 1)
        planned.append(list(take(size)))
        left -= size
    return packed + planned


def _pack_rows(path: str, window: int, end: int):
    last = np.array([end], "<u4").tobytes()

    def rows(ids: list, tokens: list[bytes], first: int) -> pd.DataFrame:
        sequences = pack([len(t) // 4 for t in tokens], window)
        flat = [(ids[i], start, n, tokens[i][4 * start:4 * (start + n)], len(tokens[i]) // 4, first + k, offset)
                for k, sequence in enumerate(sequences)
                for (i, start, n), offset in zip(sequence, np.cumsum([0, *(p[2] for p in sequence)]))]
        return pd.DataFrame(flat, columns=[c.split()[0] for c in SCHEMA.split(", ")]).astype({"id": "Int64"})

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # the task's own: a process outlives it, and would hold the words in later jobs
        encode, first = Encoder(path).encode, TaskContext.get().partitionId() << 40
        ids: list = []
        tokens: list[bytes] = []
        for batch in batches:
            for at, texts in chunks(batch["text"], CUT_AT_ONCE):
                ids += [None if pd.isna(i) else int(i) for i in batch["id"].iloc[at:at + len(texts)]]
                tokens += [t + last for t in encode([t or "" for t in texts])]
                if sum(map(len, tokens)) >= 4 * ROUND_TOKENS:
                    made = rows(ids, tokens, first)
                    first = int(made["sequence_id"].max()) + 1
                    ids, tokens = [], []
                    yield made
        if tokens:
            yield rows(ids, tokens, first)

    return releasing(packed)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Packs the token ids of all texts, each closed by `end_id`, into sequences
    of at most `window` tokens, a power of two.

    Returns one row for each piece of a document: its id, the document's tokens
    before it (`start`), its `length` and its token ids (little-endian unsigned
    32-bit integers), the document's tokens, and the piece's place: sequence
    and offset. A sequence shorter than `window` has a power of two of tokens.

    The documents of a partition are packed together, so nothing is shuffled.
    Null and empty texts are the end id alone; repeated rows and null ids are
    packed like others; an empty table gives no rows. Columns other than the
    two named are neither read nor returned."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(_pack_rows(tokenizer_path, window, end_id), SCHEMA)
