"""Nearest and similar localities, outings and signal drift against plain SQL that
compares all pairs or sorts whole groups."""
import pytest
from pyspark.sql import functions as F

from orchard.operators import cosine
from orchard.operators.nearest import nearest_sites
from orchard.operators.ranks import rank_correlation
from orchard.plans import cytometry, photos
from tests.conftest import duck_rows, rows_of

TABLES = ["places", "photos", "measurements"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", [(photos, "nearest_localities"), (photos, "similar_localities"),
                                         (photos, "photo_sessions"), (cytometry, "signal_drift")])
def test_matches_sql(spark, data_root, tables, module, name):
    root = f"{data_root}/{tables}"
    got = rows_of(getattr(module, name)(spark, root))
    assert got and got == duck_rows(root, getattr(module, name.upper() + "_SQL"), TABLES)


def test_nearest_across_the_date_line_and_at_the_poles(make_df):
    sites = make_df([("b", 0.0, 179.9), ("a", 0.0, 179.9), ("c", 0.0, -170.0), ("north", 89.0, 10.0)], "site string, latitude double, longitude double")
    points = make_df([(1, 0.0, -179.9), (2, 90.0, -170.0), (3, 90.0, 33.0), (4, 0.0, 180.0), (5, 0.0, -180.0), (6, -90.0, 0.0), (7, -89.0, -170.0)],
                     "id int, latitude double, longitude double")
    got = {r.id: (r.site, r.distance_m) for r in nearest_sites(points, sites).collect()}
    degree = 111_195  # metres along a great circle
    assert got == {1: ("a", 22_239), 2: ("north", degree), 3: ("north", degree), 4: ("a", 11_119), 5: ("a", 11_119),
                   6: ("a", 10_007_543), 7: ("c", 9_896_348)}
    assert nearest_sites(points, sites.limit(0)).count() == 0


def test_similar_items_over_several_blocks(spark, make_df, monkeypatch):
    rows = spark.range(60).select(F.concat(F.lit("p"), F.col("id")).alias("item"), F.explode(F.sequence(F.lit(0), F.col("id") % 7)).alias("t"))
    weights = rows.select("item", F.concat(F.lit("t"), "t").alias("term"), (1 + F.col("t") * 1.5).alias("weight"))
    whole = rows_of(cosine.most_similar(weights, 5))
    assert len(whole) == 300 and rows_of(cosine.most_similar(weights, 5, block_items=7)) == whole
    assert cosine.most_similar(weights.limit(0), 5).count() == 0


def test_rank_correlation_of_a_group_in_many_ranges(make_df):
    rows = make_df([("hot", i // 2, (i * 7) % 50) for i in range(400)] + [("flat", 1, i) for i in range(5)] + [("down", i, -i) for i in range(3)],
                   "g string, a int, b int")
    one = {r.g: r for r in rank_correlation(rows, ["g"], "a", "b", partitions=1).collect()}
    many = {r.g: r for r in rank_correlation(rows, ["g"], "a", "b", partitions=16).collect()}
    assert many["flat"].rho is None and many["down"].rho == pytest.approx(-1) and many["hot"].n == 400
    assert many["hot"].rho == pytest.approx(one["hot"].rho, abs=1e-12)
    twice = {r.g: r for r in rank_correlation(rows.union(rows), ["g"], "a", "b").collect()}
    assert twice["hot"].n == 800 and twice["hot"].rho == pytest.approx(one["hot"].rho, abs=1e-12)


def test_outings_end_after_the_gap(make_df):
    times = ["2015-03-29 00:30:00.0", "2015-03-29 06:29:59", "2015-03-29 12:29:59.9", "2015-02-30 00:00:00", "0000-00-00 00:00:00"]
    given = make_df([(str(i), "o", t, "" if i else "x") for i, t in enumerate(times)], "photo_id string, owner string, date_taken string, place_id string")
    assert rows_of(photos.sessions_of(photos.stops_of(given))) == [
        ("o", "2015-03-29 00:30:00", "2015-03-29 06:29:59", 2, 1), ("o", "2015-03-29 12:29:59", "2015-03-29 12:29:59", 1, 0)]


def test_larger_blocks_are_sent_to_fewer_others(spark, monkeypatch):
    weights = spark.range(2000).selectExpr("id AS item", "explode(array(id % 50, 50 + id % 7)) AS term", "1.0 + id % 3 AS weight")
    whole = rows_of(cosine.most_similar(weights, 3))
    sizes = []
    monkeypatch.setattr(cosine, "checkpoint", lambda df: sizes.append(df.groupBy("block").count().count()) or df)
    monkeypatch.setattr(cosine, "SLICE_ITEMS", 300)
    monkeypatch.setattr(cosine, "LEAST_ITEMS", 100)
    assert rows_of(cosine.most_similar(weights, 3)) == whole and sizes == [8]
