"""Context-tree weighting over bytes.

A byte is eight binary decisions. Each decision is predicted by
Krichevsky-Trofimov estimates in the contexts of 0, 1, .. `DEPTH` bytes before
it, and the context-tree recursion weights all those depths.

A code packs a context and the byte after it into one integer: the nearest
context byte is the highest, the predicted byte the lowest. Codes that share
their nearest bytes therefore form one subtree and one integer range.

These functions are plain NumPy on the rows of one task;
`language_model` spreads them over a cluster.
"""
from __future__ import annotations

import numpy as np

DEPTH = 5
#: Contexts of fewer bytes than this are the crown of the tree: at most
#: 256 contexts times 255 decisions, whatever the corpus.
CROWN = 2


def codes(texts: list[bytes]) -> np.ndarray:
    """The codes of all bytes of all texts, in order. A text begins as if line
    breaks stood before it, so its codes don't depend on its neighbours."""
    lead = b"\n" * DEPTH
    joined = np.frombuffer(b"".join(lead + t for t in texts), np.uint8).astype(np.int64)
    packed = joined.copy()
    for back in range(1, DEPTH + 1):
        packed[back:] |= joined[:-back] << (8 * (DEPTH + 1 - back))
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    own = np.tile([False, True], len(texts)).repeat(np.column_stack([np.full(len(texts), DEPTH), lengths]).ravel())
    return packed[own]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 6.0
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _merge(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    distinct, inverse = np.unique(keys, return_inverse=True)
    return distinct, inverse, *(np.bincount(inverse, v, len(distinct)) for v in values)


def _decisions(codes: np.ndarray, counts: np.ndarray, bit: int):
    """Context and decision node of every code at one bit, with the bit's value."""
    byte = codes & 255
    node = (1 << bit) | (byte >> (8 - bit))
    value = (byte >> (7 - bit)) & 1
    return (codes >> 8 << 8) | node, value, np.where(value == 0, counts, 0), np.where(value == 1, counts, 0)


def _grow(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray):
    """Weighted levels from the deepest context up to contexts of `CROWN` bytes.

    A level is (keys, link from the level below, zeros, ones, weighted log
    probability)."""
    keys, inverse, zeros, ones = _merge(keys, zeros, ones)
    levels = [(keys, inverse, zeros, ones, log_kt(zeros, ones))]
    for depth in range(DEPTH - 1, CROWN - 1, -1):
        cut = 8 * (DEPTH - depth + 1)
        parents, inverse, zeros, ones, below = _merge(keys >> cut << cut | keys & 255, zeros, ones, levels[-1][4])
        levels.append((parents, inverse, zeros, ones, np.log(0.5) + np.logaddexp(log_kt(zeros, ones), below)))
        keys = parents
    return levels


def crown_counts(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What subtrees hand to the crown: (nearest byte and decision node as one
    key, zeros, ones, sum of the subtrees' weighted log probabilities)."""
    parts = []
    for bit in range(8):
        keys, _, zeros, ones = _decisions(codes, counts, bit)
        keys, _, zeros, ones, weighted = _grow(keys, zeros, ones)[-1]
        parts.append(_merge((keys >> (8 * DEPTH)) << 8 | keys & 255, zeros, ones, weighted))
    return tuple(np.concatenate([p[i] for p in parts]) for i in (0, 2, 3, 4))


def _pass_down(mass, left, stop, zeros, ones, weighted):
    """Adds a level to a mixture. `mass`: probability of a one that shallower
    levels have fixed, `left`: weight not given out yet, `stop`: prediction if
    the tree ends here. Contexts never seen keep the prediction above them."""
    seen = zeros + ones > 0
    one = (ones + 0.5) / (zeros + ones + 1.0)
    share = np.exp(np.minimum(0.0, np.log(0.5) + log_kt(zeros, ones) - weighted))
    return (np.where(seen, mass + left * share * one, mass), np.where(seen, left * (1 - share), left),
            np.where(seen, mass + left * one, stop))


def crown_mixture(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray):
    """Mixture over contexts of no and of one byte, for every key of `crown_counts`.

    Returns sorted keys with `mass`, `left` and `stop` of `_pass_down`."""
    keys, _, zeros, ones, below = _merge(keys, zeros, ones, below)
    weighted = np.log(0.5) + np.logaddexp(log_kt(zeros, ones), below)
    _, inverse, root0, root1, under = _merge(keys & 255, zeros, ones, weighted)
    root = np.log(0.5) + np.logaddexp(log_kt(root0, root1), under)
    half = np.full(len(root), 0.5)
    top = _pass_down(np.zeros(len(root)), np.ones(len(root)), half, root0, root1, root)
    return keys, *_pass_down(*(x[inverse] for x in top), zeros, ones, weighted)


def log10_probabilities(codes: np.ndarray, counts: np.ndarray, crown) -> np.ndarray:
    """Log10 probability of each code's byte in its context.

    `codes` must hold whole subtrees below the crown; codes with count 0 are
    predicted from what the others have seen."""
    total = np.zeros(len(codes))
    crown_keys, *crown_state = crown
    for bit in range(8):
        keys, value, zeros, ones = _decisions(codes, counts, bit)
        levels = _grow(keys, zeros, ones)
        keys = levels[-1][0]
        at = np.searchsorted(crown_keys, (keys >> (8 * DEPTH)) << 8 | keys & 255)
        state = [x[at] for x in crown_state]
        for depth, (_, inverse, zeros, ones, weighted) in reversed(list(enumerate(levels))):
            if depth == 0:  # the deepest contexts take all weight that is left
                weighted = np.log(0.5) + log_kt(zeros, ones)
            state = [x[inverse] for x in _pass_down(*state, zeros, ones, weighted)]
        total += np.log10(np.where(value == 1, state[2], 1 - state[2]))
    return total
