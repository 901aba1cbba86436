"""Quality rules: counts of repetition and symbols, and a perplexity band.

A modified Kneser-Ney model of letter n-grams is counted for each language over
all of its texts. Texts that it predicts much worse than usual are junk, texts
that it predicts much better are repetitive; both leave the language's band.
A text that its own language's model predicts badly may mix languages or carry
the wrong label, so each stretch of it is judged by the model that fits it best.

A first model has learnt from the junk too, and finds it likely. It is therefore
counted again, twice, from the texts close to the language's middle alone, which
leaves junk of every kind far above all others.

A model stores the n-grams that it has met as sorted hashes with their values,
one array for each length. Letters are reduced to 32 symbols, so that there are
at most 32**4 of the longest, however large the corpus is.
"""
from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.texts import chunks, releasing

SYMBOLS, ORDER = 32, 4
SPACE, LINE, DIGIT, MARK, OTHER, START = range(26, 32)
#: Times that a model is counted, and how many times the distance between the
#: quartiles a text may lie beyond them to be counted again.
FITS, NEAR = 3, 1.5
#: Bounds of a band: so many times the distance between the quartiles below and
#: above the median, and at least so many bits per character.
BELOW, LEAST_BELOW = 5.0, 0.15
ABOVE, LEAST_ABOVE = 6.0, 0.25
#: Languages that a task counts at once, 8 MB each.
HELD_LANGUAGES = 8
#: Characters whose n-grams are looked up at once.
CODED_AT_ONCE = 200_000
#: Characters that are judged by one language.
STRETCH = 32
LEAST_WORDS = 50
SIGNS = "#*$%&|<>"
VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, bits double, kept boolean")


def _symbol(letter: str) -> int:
    base = unicodedata.normalize("NFD", letter.lower())[0]
    if base.isalpha():
        return ord(base) - 97 if "a" <= base <= "z" else ord(base) % 26
    if letter.isspace():
        return LINE if letter == "\n" else SPACE
    if letter.isdigit():
        return DIGIT
    return MARK if letter in ".,;:!?'\"()-" else OTHER


#: Symbols of code points; those beyond are letters, told apart by code point.
_TABLE = np.array([_symbol(chr(c)) for c in range(0x3000)], np.uint8)
_LATIN = _TABLE[:256].tobytes()


def codes(text: str) -> np.ndarray:
    """The code of the n-gram that ends at each character."""
    try:
        found = np.frombuffer(text.encode("latin-1").translate(_LATIN), np.uint8)
    except UnicodeEncodeError:
        points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        found = np.where(points < len(_TABLE), _TABLE[np.minimum(points, len(_TABLE) - 1)], points % 26)
    symbols = np.full(len(found) + ORDER - 1, START, np.int32)
    symbols[ORDER - 1:] = found
    pairs = symbols[:-1] * SYMBOLS + symbols[1:]
    return pairs[:-2] * SYMBOLS**2 + pairs[2:]


class SortedHashes:
    """Values of codes, ordered by the codes' hashes. Hashes are spread evenly, so
    their leading bits tell where to look."""

    def __init__(self, found: np.ndarray, values: np.ndarray):
        hashes = self._hash(found)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], 0.0)
        bits = len(found).bit_length() + 3
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.hashes[:-1], np.arange(2**bits, dtype=np.uint64) << self.shift).astype(np.int32)

    @staticmethod
    def _hash(found: np.ndarray) -> np.ndarray:
        """Multiplies by an odd number, so no two codes share a hash."""
        return (found.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each code, and the places of those that aren't stored."""
        hashes = self._hash(wanted)
        at = self.first[hashes >> self.shift]
        here = self.hashes[at]
        behind = np.flatnonzero(here < hashes)
        while len(behind):
            at[behind] += 1
            here[behind] = self.hashes[at[behind]]
            behind = behind[here[behind] < hashes[behind]]
        return self.values[at], np.flatnonzero(here != hashes)


@dataclass(frozen=True)
class NgramBits:
    """Bits of an n-gram's last symbol given the others: `model[codes]`. For each
    length, the longest first, it holds the bits of n-grams met and those that
    their contexts add to the bits of a shorter n-gram if the whole wasn't."""
    tables: list[tuple[SortedHashes, SortedHashes]]

    def __getitem__(self, found: np.ndarray) -> np.ndarray:
        return self._bits(found, 0).astype(np.float32)

    def _bits(self, found: np.ndarray, level: int) -> np.ndarray:
        if level == ORDER:
            return np.full(len(found), np.log2(SYMBOLS))
        seen, contexts = self.tables[level]
        bits, new = seen.find(found)
        if len(new):
            rest = found[new]
            more, unmet = contexts.find(rest // SYMBOLS)
            more[unmet] = 0
            bits[new] = more + self._bits(rest % SYMBOLS**(ORDER - level - 1), level + 1)
        return bits


def kneser_ney(found: np.ndarray, counts: np.ndarray) -> NgramBits:
    """The model of n-grams with these distinct codes and their counts. Shorter
    ones count in how many longer ones they appear."""
    order = np.argsort(found)
    levels = [(found[order].astype(np.int64), counts[order])]
    for length in range(ORDER - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] % SYMBOLS**length, return_counts=True))
    tables: list[tuple[SortedHashes, SortedHashes]] = []
    shorter, chance = np.zeros(1, np.int64), np.full(1, 1 / SYMBOLS)
    for length, (grams, n) in enumerate(reversed(levels)):
        n1, n2, n3, n4 = (max(int((n == k).sum()), 1) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discounts = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .1, .1, .1], [0, .9, 1.9, 2.9])
        discount = discounts[np.minimum(n, 3)]
        contexts, context = np.unique(grams // SYMBOLS, return_inverse=True)
        total = np.bincount(context, n)
        left = np.bincount(context, discount) / total  # what the discounts leave to shorter n-grams
        chance = (n - discount) / total[context] + left[context] * chance[np.searchsorted(shorter, grams % SYMBOLS**length)]
        shorter = grams
        tables.insert(0, (SortedHashes(grams, -np.log2(chance)), SortedHashes(contexts, -np.log2(left))))
    return NgramBits(tables)


@dataclass(frozen=True)
class QualityModel:
    """The model of n-grams, and the lowest, median and highest mean bits of
    accepted texts, by language."""
    bits: dict[str, NgramBits]
    bands: dict[str, tuple[float, float, float]]

    def accepts(self, text: str, lang: str, bits: float) -> bool:
        """Whether a text with these mean bits in its own language lies in the
        band, itself or with each stretch in the language that fits it best."""
        if lang not in self.bands:
            return True
        low, middle, high = self.bands[lang]
        return low <= (bits if bits <= high else middle + self._excess(text)) <= high

    def _excess(self, text: str) -> float:
        """Mean bits above the median of the language that fits each stretch best."""
        found = codes(text)
        starts = np.arange(0, len(found), STRETCH)
        sizes = np.diff(np.append(starts, len(found)))
        least = np.full(len(starts), np.inf)
        for lang, (_, middle, _) in self.bands.items():
            np.minimum(least, np.add.reduceat(self.bits[lang][found], starts, dtype=float) - middle * sizes, out=least)
        return float(least.sum() / len(found))


def _means(found: list[np.ndarray], bits: NgramBits) -> np.ndarray:
    """Mean bits of texts that have letters, given as codes."""
    sizes = np.array([len(c) for c in found])
    return np.add.reduceat(bits[np.concatenate(found)], np.cumsum(sizes) - sizes, dtype=float) / sizes


def _mean_bits(texts: pd.Series, langs: pd.Series, models: dict[str, NgramBits]) -> np.ndarray:
    """Mean bits of each text in its language; not a number for null and empty
    texts and for languages without a model."""
    means = np.full(len(texts), np.nan)
    filled = np.flatnonzero(texts.str.len() > 0)
    for lang, places in pd.Series(filled).groupby(langs.to_numpy()[filled]):
        if lang in models:
            for start, part in chunks(texts.iloc[places], CODED_AT_ONCE):
                means[places.iloc[start:start + len(part)]] = _means([codes(t) for t in part], models[lang])
    return means


def _repeated_words(tokens: list[bytes]) -> int:
    windows = list(zip(tokens, tokens[1:], tokens[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    inside = np.zeros(len(tokens), bool)
    at = np.flatnonzero(np.fromiter((counts[w] > 1 for w in windows), bool, len(windows)))
    for shift in range(3):
        inside[at + shift] = True
    return int(inside.sum())


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, sign characters, lines that repeat an
    earlier one, and words within three-word windows that occur again."""
    text = text or ""
    tokens = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return (len(tokens), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SIGNS)),
            len(lines) - len(set(lines)), _repeated_words(tokens))


def _counted(rows: DataFrame, before, middle: dict[str, list[float]]) -> dict[str, NgramBits]:
    """The model of each language. Texts near the `middle` (quartiles) of the
    fit `before` (bits, broadcast) are counted, or else all texts, each with
    every n-gram once, so that signs after each word of a few weigh little."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = before.value if before else {}
        totals: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pd.DataFrame]:
            for lang, total in totals.items():
                seen = np.flatnonzero(total)
                if len(seen):
                    yield pd.DataFrame({"lang": lang, "code": seen, "n": total[seen]})
            totals.clear()

        for batch in batches:
            for lang, part in batch.groupby("lang"):
                if lang not in totals:
                    if len(totals) == HELD_LANGUAGES:
                        yield from counted()
                    totals[lang] = np.zeros(SYMBOLS**ORDER, np.int64)
                low, _, high = middle.get(lang, (0, 0, np.inf))
                reach = NEAR * (high - low)
                for _, texts in chunks(part["text"], CODED_AT_ONCE):
                    found = [codes(t) for t in texts]
                    if not before:
                        found = [np.unique(c) for c in found]
                    elif lang in middle:
                        found = [c for c, mean in zip(found, _means(found, bits[lang])) if low - reach <= mean <= high + reach]
                    if found:
                        totals[lang] += np.bincount(np.concatenate(found), minlength=SYMBOLS**ORDER)
        yield from counted()

    counts = (rows.mapInPandas(releasing(count), "lang string, code int, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    return {lang: kneser_ney(part["code"].to_numpy(), part["n"].to_numpy()) for lang, part in counts.groupby("lang")}


def fit(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> QualityModel:
    """Counts a model for each language over all its texts, `FITS` times, and
    sets its band around the median text of `LEAST_WORDS` words or more. Rows
    without a language are one of their own; null and empty texts are passed
    over."""
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.coalesce(F.col(lang_column), F.lit("")).alias("lang"),
                       F.col(text_column).alias("text")).filter("text <> ''")
    latest, middle = None, {}
    for _ in range(FITS):
        bits = _counted(rows, latest, middle)
        latest = context.broadcast(bits)  # at most some 30 MB a language

        @F.pandas_udf("double")
        def mean_bits(texts: pd.Series, langs: pd.Series) -> pd.Series:
            long = np.array([len(t.encode("utf-8", "replace").split(None, LEAST_WORDS - 1)) >= LEAST_WORDS for t in texts], bool)
            return pd.Series(_mean_bits(texts.where(long), langs, latest.value)).astype("Float64")

        spread = rows.select("lang", mean_bits("text", "lang").alias("bits"))
        quartiles = spread.groupBy("lang").agg(F.percentile_approx("bits", [0.25, 0.5, 0.75], 10_000)).collect()
        middle = {lang: q for lang, q in quartiles if q}  # a filter on bits would compute them twice
    bands = {lang: (half - max(BELOW * (high - low), LEAST_BELOW), half, half + max(ABOVE * (high - low), LEAST_ABOVE))
             for lang, (low, half, high) in middle.items()}
    return QualityModel(bits, bands)


def verdict(text: Column, lang: Column, model: QualityModel, spark) -> Column:
    """A struct of a text's measures, its mean bits per character and whether
    it is kept: it has `LEAST_WORDS` words, at most half of them repeat, and
    its bits lie in the band of its language, or would if each stretch of it
    were labelled with the language that fits it best.

    Null and empty texts have no words and fail. A language that the model
    hasn't met, or of which it saw short texts only, has no band to leave."""
    held = spark.sparkContext.broadcast(model)

    @F.pandas_udf(VERDICT)
    def judge(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = []
        for t, lang, bits in zip(texts, langs, _mean_bits(texts, langs, held.value.bits)):
            found = measures(t)
            failed = found[0] < LEAST_WORDS or 100 * found[4] > 50 * found[0]
            bits = None if np.isnan(bits) else float(bits)
            rows.append((*found, failed, bits, not failed and (bits is None or held.value.accepts(t, lang, bits))))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in VERDICT.split(", ")])

    return judge(text, F.coalesce(lang, F.lit("")))
