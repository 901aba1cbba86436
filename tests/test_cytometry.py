import random

import pytest
from pyspark.sql import functions as F

from orchard.operators import kmeans
from orchard.operators.selection import keep_smallest
from orchard.plans import cytometry as C
from tests.conftest import duck_rows, rows_of

XS = [0, 1, 2, 3, 4, 5, 6, 7, 8, 24, 100, 101, 105]
STARTS = [(1, (0.0, 0.0, 0.0)), (2, (100.0, 0.0, 0.0)), (3, (1000.0, 0.0, 0.0))]


@pytest.fixture
def line_points(spark):
    return spark.createDataFrame([("s", float(x), 0.0, 0.0) for x in XS],
                                 "sample string, ly6c double, cd11b double, sca1 double")


def test_plain_fit_drops_empty_centre(spark, line_points):
    res = kmeans.fit(line_points, C.MARKERS, STARTS, 10)
    got = [(cid, res.sizes[cid], c[0]) for cid, c in res.centres]
    assert got == [(1, 10, 6.0), (2, 3, 102.0)]
    assert all(a >= b - 1e-9 for a, b in zip(res.costs, res.costs[1:]))


def test_trim_then_refit(spark, line_points):
    first = kmeans.fit(line_points, C.MARKERS, STARTS, 10)
    kept = C.trim(line_points, first).select("sample", *C.MARKERS)
    assert sorted(r.ly6c for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 100, 101]
    second = kmeans.fit(kept, C.MARKERS, STARTS, 10)
    assert [(cid, second.sizes[cid], c[0]) for cid, c in second.centres] == [(1, 9, 4.0), (2, 2, 100.5)]


def test_one_point_cluster_keeps_none(spark):
    pts = spark.createDataFrame([("s", 0.0, 0.0, 0.0), ("s", 50.0, 0.0, 0.0), ("s", 51.0, 0.0, 0.0)],
                                "sample string, ly6c double, cd11b double, sca1 double")
    res = kmeans.fit(pts, C.MARKERS, [(1, (0.0, 0.0, 0.0)), (2, (50.0, 0.0, 0.0))], 3)
    assert C.trim(pts, res).count() == 1


@pytest.mark.parametrize("max_exact", [3, 50, 10_000])
def test_keep_smallest_matches_sort(spark, max_exact):
    rnd = random.Random(7)
    # made-up groups with repeated values to exercise ties
    rows = [(g, float(rnd.choice([1, 2, 2, 3, 5, 8, 8, 8, 13])), rnd.randint(0, 3))
            for g in range(3) for _ in range(200)]
    df = spark.createDataFrame(rows, "g int, d double, t int")
    quotas = {0: 180, 1: 7, 2: 0}
    got = sorted(tuple(r) for r in keep_smallest(df, "g", ["d", "t"], quotas, max_exact=max_exact,
                                                 buckets=4).collect())
    want = []
    for g in range(3):
        want += sorted(r for r in rows if r[0] == g)[:quotas[g]]
    # compare as multisets of (g, d, t)
    assert got == sorted(want)


def test_keep_smallest_narrows_by_the_next_column(spark):
    # made-up group in which one distance is shared by most rows
    rows = [(1, 5.0, t) for t in range(300)] + [(1, 1.0, t) for t in range(20)] + [(1, 9.0, 0)]
    df = spark.createDataFrame(rows, "g int, d double, t int").repartition(4)
    kept = keep_smallest(df, "g", ["d", "t"], {1: 170}, max_exact=30, buckets=4)
    assert sorted(tuple(r) for r in kept.collect()) == sorted(rows)[:170]


def test_researcher_example(spark, make_df, tables_of):
    m = make_df([("s1", 1, 150000), ("s1", 500, 500), ("s1", 0, 500), ("s2", 10, 10),
                 ("s3", 150001, 10)], "sample string, fsc_a int, ssc_a int")
    e = make_df([("s1", "Ana; Bo"), ("s2", "Bo"), ("s3", "Cy")], "sample string, researchers string")
    root = tables_of(measurements=m, experiments=e)
    assert rows_of(C.researcher_measurement_counts(spark, root)) == [("Ana", 2), ("Bo", 3)]


@pytest.mark.parametrize("name", ["gated_measurement_points", "sample_valid_counts",
                                  "sample_researchers", "researcher_measurement_counts",
                                  "measurement_bounds", "initial_centres"])
def test_matches_result_sql(spark, sf001, name):
    sql = getattr(C, name.upper() + "_SQL")
    assert rows_of(getattr(C, name)(spark, sf001)) == duck_rows(sf001, sql, ["measurements", "experiments"])


def test_cluster_queries_agree(spark, sf001):
    clusters = C.measurement_clusters(spark, sf001)
    assign = C.measurement_cluster_assignments(spark, sf001)
    sizes = {r.cluster_id: r.n for r in clusters.collect()}
    got = {r[0]: r[1] for r in assign.groupBy("cluster_id").count().collect()}
    assert sizes == got
    trace = [r.cost for r in C.kmeans_cost_trace(spark, sf001).orderBy("iteration").collect()]
    assert len(trace) == 11 and all(a >= b - 1e-6 for a, b in zip(trace, trace[1:]))
    prof = C.sample_cluster_profile(spark, sf001).groupBy("sample").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in prof.collect())


def test_trimmed_queries(spark, sf001):
    kept = C.trimmed_cluster_points(spark, sf001)
    trimmed = C.measurement_clusters_trimmed(spark, sf001)
    assert sum(r.n for r in trimmed.collect()) == kept.count()
    refit_all = C.measurement_clusters_refit_all(spark, sf001)
    assert sum(r.n for r in refit_all.collect()) == C.gated_measurement_points(spark, sf001).count()
