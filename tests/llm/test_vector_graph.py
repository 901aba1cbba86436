import numpy as np

from orchard.llm.vector_graph import nearest

SCHEMA = "vec_id long, embedding array<float>, query_id long, score double"


def brute(rows, queries, k):
    table = {i: np.array(v, np.float32).astype(float) for i, v in rows if i is not None and v and None not in v
             and np.isfinite(v).all() and any(v)}
    out = {}
    for q in queries:
        if q in table:
            near = sorted((float(np.sqrt(((v - table[q])**2).sum())), i) for i, v in table.items()
                          if i != q and len(v) == len(table[q]))
            out[q] = near[:k]
    return out


def found(spark, rows, queries, k=5):
    df = spark.createDataFrame([(i, v, 0, 0.0) for i, v in rows], SCHEMA)
    out = {}
    for r in nearest(df, df.filter(df.vec_id.isin(queries)), k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def test_small_and_odd_tables_are_exact(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)] + [(i, [3.0, 1.0]) for i in range(20, 50)] + [
        (60, None), (61, [0.0, 0.0]), (62, [nan, 1.0]), (63, [None, 1.0]), (64, [inf, 1.0]), (65, [1.0, 2.0, 3.0]), (None, [3.0, 1.0]),
        (3, [3.0, 1.0])]
    queries = [1, 3, 25, 60, 61, 62, 65]
    got = found(spark, rows, queries)
    assert got == {q: near for q, near in brute(rows, queries, 5).items() if near}
    assert found(spark, [], []) == {}


def test_ties_between_different_vectors_go_to_the_smaller_id(spark):
    rows = [(0, [5.0] * 12)] + [(1 + i, [5.0 + (j == i % 12) * (1 if i < 12 else -1) for j in range(12)]) for i in range(24)]
    assert found(spark, rows, [0]) == brute(rows, [0], 5) == {0: [(1.0, i) for i in range(1, 6)]}


def test_recall_on_clusters(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 24)) * 3
    vectors = centres[random.integers(0, 12, 9000)] + random.normal(size=(9000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    queries = list(range(0, 9000, 300))
    got, want = found(spark, rows, queries, 10), brute(rows, queries, 10)
    assert np.mean([len({i for _, i in got[q]} & {i for _, i in want[q]}) / 10 for q in queries]) > 0.95
