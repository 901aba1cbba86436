"""Near-duplicate texts by SimHash fingerprints.

Texts are linked if their fingerprints differ in few bits. A fingerprint is
cut into so few segments that two linked ones differ by at most one bit in some
segment. Each segment is indexed once for every bit of it left out, so that a
plain join on equal keys finds all those pairs, which are then verified.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.operators.graph import components
from orchard.llm.texts import words
from orchard.session import checkpoint

BITS = 64


def fingerprint(text: str | None, width: int) -> int:
    """Bits that are set in over half of the hashes of a text's shingles. A text
    of fewer than `width` words is one shingle; one without words gives 0."""
    tokens = words(text)
    if not tokens:
        return 0
    shingles = (map(b" ".join, zip(*(tokens[i:] for i in range(width)))) if len(tokens) >= width
                else [b" ".join(tokens)])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 100_000):
        part = hashes[start:start + 100_000].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, width: int = 3) -> Column:
    """Fingerprint of a text over shingles of `width` words, as a signed long."""

    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, width) for t in batch], np.uint64).view(np.int64))

    return prints(text)


def _signed(bits: int) -> int:
    return bits - (bits >> BITS - 1 << BITS)


def linked_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs a < b of the distinct values of column `print` that differ in at
    most `distance` bits; each pair once. Of 2,080 numbers within two bits of
    one, no more can be its partners, so pairs grow no faster than values."""
    segments = distance // 2 + 1
    size = -(-BITS // segments)

    def variants(value: Column) -> Column:
        keys = []
        for segment in range(segments):
            low, high = segment * size, min((segment + 1) * size, BITS)
            for bit in range(low, high):
                kept = _signed(sum(1 << b for b in range(low, high) if b != bit))
                keys.append(F.struct(F.lit(bit).alias("bit"), value.bitwiseAND(F.lit(kept)).alias("rest")))
        return F.array(*keys)

    # Spark takes the index for as small as the values, of which it holds 64 rows
    # each, and would broadcast it through the driver if not told to merge.
    indexed = prints.select("print", F.inline(variants(F.col("print")))).hint("merge")
    a, b = indexed.alias("a"), indexed.alias("b")
    differ, bit = F.col("a.print").bitwiseXOR(F.col("b.print")), F.col("a.bit")
    # Of the keys that a pair shares, one counts: in the first segment with at
    # most one differing bit that bit, or else the segment's lowest.
    counts, earlier = F.lit(False), F.lit(True)
    for segment in range(segments):
        low, high = segment * size, min((segment + 1) * size, BITS)
        part = differ.bitwiseAND(F.lit(_signed(sum(1 << i for i in range(low, high)))))
        this = ((part == 0) & (bit == low)) | (part == F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        counts, earlier = counts | (earlier & this), earlier & (F.bit_count(part) > 1)
    return a.join(b, (bit == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
                  & (F.col("a.print") < F.col("b.print")) & (F.bit_count(differ) <= distance)
                  & counts).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Groups texts whose fingerprints are linked, directly or through others.

    Returns for each row of `docs` its id, a hash of its text (`text_hash`), its
    fingerprint (`print`, a signed long), the group's smallest fingerprint
    (`root`), which names it, and the smallest id of the group. Equal texts always share a group; texts
    without words form one. Rows with a null id are grouped by their text, and
    count as a group's smallest only if it has no other id: then that is null.
    An empty table gives no rows. Other columns are neither read nor returned.
    """
    rows = checkpoint(docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_hash"),
                                  simhash(F.col(text_column), width).alias("print")))
    distinct = rows.groupBy("print").agg(F.min("id").alias("first"))
    roots = components(linked_pairs(distinct, distance)).withColumnRenamed("node", "print")
    groups = checkpoint(distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")))
    smallest = groups.groupBy("root").agg(F.min("first").alias("group_id"))
    named = groups.join(smallest, "root").select("print", "root", "group_id")
    return rows.join(named, "print").select("id", "text_hash", "print", "root", "group_id")
