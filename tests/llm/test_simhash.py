import numpy as np
import xxhash
from pyspark.sql import functions as F

from orchard.llm.simhash import fingerprint, linked_pairs, near_duplicates


def test_fingerprint_counts_bits_of_all_shingles():
    text = "A b c\td b  c d"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 3) == want
    assert fingerprint("One two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_pairs_equal_brute_force(spark):
    random = np.random.default_rng(3)
    values = set(random.integers(-2**63, 2**63, 40).tolist()) | {0, -1, -2**63}
    for value in list(values):
        for n in (1, 2, 3, 4):
            flips = sum(1 << int(b) for b in random.choice(64, n, replace=False))
            values.add(((value & 2**64 - 1) ^ flips) - (2**64 if ((value & 2**64 - 1) ^ flips) >> 63 else 0))
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    for distance in (0, 1, 2, 3):
        got = [(r.a, r.b) for r in linked_pairs(prints, distance).collect()]
        want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & 2**64 - 1).bit_count() <= distance}
        assert len(got) == len(set(got)) and set(got) == want


def test_index_of_few_values_is_not_broadcast(spark):
    """It has 64 rows a value, which would all pass through the driver."""
    pairs = linked_pairs(spark.range(1000).select((F.col("id") * 8).alias("print")), 2)
    assert pairs.count() > 0
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_reach_over_chains_and_odd_rows(docs_of):
    text = "it was a bright cold day in april and the clocks were striking thirteen " * 30
    rows = [(4, text), (9, text.upper()), (2, text + "again"), (7, None), (5, ""), (6, "something else"), (6, "something else"),
            (None, "quite another text")]
    df = near_duplicates(docs_of(rows))
    got = {r.id: r.group_id for r in df.collect()}
    assert df.count() == 8 and got[4] == got[9] and got[7] == got[5] == 5 and got[6] == 6 and got[None] is None
    assert near_duplicates(docs_of([])).count() == 0


def test_components_of_long_chains(spark):
    from orchard.operators.graph import components
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (103, 101), (103, 102)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 104)}
