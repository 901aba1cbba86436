"""Sampled segmentations of texts into the pieces of a SentencePiece model.

All ways to cut a word into pieces form a lattice. Its forward sums are
filtered once for each distinct word of a batch; each occurrence then draws its own path
backwards from the word's end. The draws depend on the row's key alone, so a
rerun gives the same pieces. Joining the pieces gives the text back, always.
"""
from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orchard.llm.texts import chunks


class Pieces:
    """Byte strings of a model's pieces with a weight each.

    A byte-pair model ranks its pieces but gives no probability: they get
    weights by Zipf's law of their rank. Single bytes are always possible, at a
    weight so small that they serve only where no piece fits."""

    def __init__(self, path: str, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.by_id = [b""] * model.vocab_size()
        self.weight = np.full(model.vocab_size(), 1e-12)
        ids = {bytes([int(model.id_to_piece(i)[3:5], 16)]): i for i in range(model.vocab_size()) if model.is_byte(i)}
        if len(ids) < 256:
            raise ValueError("the model has no piece for some bytes, so it can't keep every text")
        for piece, i in ids.items():
            self.by_id[i] = piece
        for i in range(model.vocab_size()):
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.by_id[i] = piece = model.id_to_piece(i).replace("▁", " ").encode()
                self.weight[i] = (10.0 + max(0.0, -model.get_score(i))) ** -sharpness
                ids[piece] = i
        # pieces of up to 8 bytes by their number, longer ones by that of their last 8 bytes
        self.short = []
        for size in range(1, 9):
            some = {int.from_bytes(p): i for p, i in ids.items() if len(p) == size}
            self.short.append((pd.Index(np.array(list(some), np.uint64)), np.array(list(some.values()), np.int32)))
        self.long: dict[int, list[tuple[bytes, int]]] = {}
        for piece, i in ids.items():
            if len(piece) > 8:
                self.long.setdefault(int.from_bytes(piece[-8:]), []).append((piece, i))
        self.tails = pd.Index(np.array(list(self.long), np.uint64))

    def matches(self, text: bytes, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in `text`: where they end, their sizes and ids. `place`
        counts the bytes up to each position that a piece may reach back over."""
        data = np.frombuffer(text, np.uint8).astype(np.uint64)
        number, ends, sizes, found = np.zeros(len(data), np.uint64), [], [], []
        for size, (index, ids) in enumerate(self.short[:len(data)], 1):
            number[size - 1:] |= data[:len(data) - size + 1] << np.uint64(8 * (size - 1))
            at = np.flatnonzero(place >= size)
            hit = index.get_indexer(number[at])
            at, hit = at[hit >= 0], hit[hit >= 0]
            ends.append(at.astype(np.int32))
            sizes.append(np.full(len(at), size, np.int32))
            found.append(ids[hit])
        at = np.flatnonzero(place > 8)
        at = at[self.tails.get_indexer(number[at]) >= 0]
        more = [(end, len(piece), i) for end, n, room in zip(at.tolist(), number[at].tolist(), place[at].tolist())
                for piece, i in self.long[n] if len(piece) <= room and text.endswith(piece, 0, end + 1)]
        more = np.array(more, np.int32).reshape(-1, 3)
        return tuple(np.concatenate([*x, more[:, k]]) for k, x in enumerate((ends, sizes, found)))


class Lattice:
    """Forward sums over the cuts of many words at once, as flat arrays.

    Node i is the cut after byte i of the joined words. Its choices are the
    pieces that end there, from `first[i]` on: `back` is the node where a piece
    begins, `upto` the summed probability of the choices up to it."""

    def __init__(self, words: list[bytes], pieces: Pieces):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.last = np.cumsum(lengths + 1) - 1  # a word of n bytes has n + 1 nodes
        begin = self.last - lengths
        joined = b"\0" + b"\0".join(words)  # node i stands after joined[i]
        place = np.arange(len(joined)) - np.repeat(begin, lengths + 1)
        ends, sizes, found = pieces.matches(joined, place)
        order = np.argsort(place[ends] * len(joined) + ends)  # all first cuts, all second cuts and so on
        ends, backs, found = ends[order], (ends - sizes)[order], found[order]
        weights, sums = np.log(pieces.weight[found]), np.zeros(len(joined))
        group = np.flatnonzero(np.r_[True, ends[1:] != ends[:-1]])
        rounds = np.flatnonzero(np.r_[True, np.diff(place[ends[group]]) > 0, True])
        group = np.append(group, len(ends))
        for a, b in zip(rounds, rounds[1:]):
            low, high = group[a], group[b]
            paths = sums[backs[low:high]] + weights[low:high]
            starts = group[a:b] - low
            top = np.maximum.reduceat(paths, starts)
            total = np.add.reduceat(np.exp(paths - np.repeat(top, np.diff(group[a:b + 1]))), starts)
            sums[ends[group[a:b]]] = top + np.log(total)
        order = np.argsort(ends, kind="stable")
        ends, self.back, self.piece = ends[order], backs[order], found[order]
        chance = np.exp(sums[self.back] + weights[order] - sums[ends])
        self.first = np.searchsorted(ends, np.arange(len(joined) + 1))
        before = np.concatenate([[0.0], np.cumsum(chance)])
        self.upto = before[1:] - before[self.first[ends]]
        self.upto[self.first[1:][ends] - 1] = 2.0  # rounding never leaves a draw without a choice


def _mix(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes of 64-bit numbers (SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _split(text: str) -> list[bytes]:
    """A text's words, each with the space before it; a space stands before the text."""
    return [b" " + w for w in text.encode("utf-8", "replace").split(b" ")]


def sample(texts: list[str], keys: np.ndarray, pieces: Pieces) -> list[np.ndarray]:
    """Piece ids of each text, drawn by its key."""
    index: dict[bytes, int] = {}
    split = [_split(text) if text else [] for text in texts]
    counts = [len(words) for words in split]
    number = np.array([index.setdefault(w, len(index)) for words in split for w in words], np.int64)
    if not index:
        return [np.empty(0, np.int32) for _ in texts]
    lattice = Lattice(list(index), pieces)
    first, upto, node = lattice.first, lattice.upto, lattice.last[number]
    text = np.repeat(np.arange(len(texts)), counts)
    word = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
    state = _mix(keys.view(np.uint64)[text] ^ _mix(word.astype(np.uint64)))
    places, drawn = [], []
    place = np.arange(len(node))
    while len(place):  # one piece of each word that isn't through
        state = _mix(state)
        u = (state >> np.uint64(11)) / float(1 << 53)
        choice = first[node]
        behind = np.flatnonzero(upto[choice] <= u)
        while len(behind):
            choice[behind] += 1
            behind = behind[upto[choice[behind]] <= u[behind]]
        places.append(place)
        drawn.append(lattice.piece[choice])
        node = lattice.back[choice]
        more = first[node] < first[node + 1]
        node, place, state = node[more], place[more], state[more]
    # the draws run backwards: the last one is a word's first piece
    steps = np.bincount(np.concatenate(places), minlength=len(text))
    ends = np.cumsum(steps)
    ids = np.empty(ends[-1], np.int32)
    for step, (place, found) in enumerate(zip(places, drawn)):
        ids[ends[place] - 1 - step] = found
    lengths = np.bincount(text, steps, len(texts)).astype(np.int64)
    return np.split(ids, np.cumsum(lengths)[:-1])


@lru_cache(maxsize=2)
def pieces_of(path: str, sharpness: float = 1.0) -> Pieces:
    """The pieces of a model, read once in each Python process."""
    return Pieces(path, sharpness)


def spell(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that piece ids stand for."""
    return b"".join(map(pieces.by_id.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def encode_sampled(text: Column, key: Column, model_path: str, sharpness: float = 1.0) -> Column:
    """Sampled pieces of a text: a struct of their `ids`, little-endian 32-bit
    integers, and of `lossless`, whether these spell the text again.

    `key` (a long) seeds the draws: equal texts with equal keys get equal
    pieces, other keys other ones. A null key counts as 0. Null and empty texts
    have no pieces. The file must be readable at `model_path` on every machine."""

    @F.pandas_udf("ids binary, lossless boolean")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        pieces = pieces_of(model_path, sharpness)
        for texts, keys in batches:
            keys, ids, same = keys.to_numpy(np.int64), [], []
            for start, part in chunks(texts):
                part = [t or "" for t in part]
                found = sample(part, keys[start:start + len(part)].copy(), pieces)
                same += [spell(i, pieces) == t for i, t in zip(found, part)]
                ids += [i.astype("<i4").tobytes() for i in found]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "lossless": pd.Series(same, dtype=bool)})

    return encode(text, F.coalesce(key.cast("long"), F.lit(0)))


def decode(ids: Column, model_path: str) -> Column:
    """The text that piece ids, as `encode_sampled` gives them, spell. No pieces
    spell an empty text, null ids too."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = pieces_of(model_path)
        for batch in batches:
            yield pd.Series([spell(np.frombuffer(row, "<i4"), pieces) if row is not None else "" for row in batch], dtype=object)

    return text(ids)
