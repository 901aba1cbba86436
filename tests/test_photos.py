import pytest

from orchard.plans import photos
from tests.conftest import duck_rows, rows_of

PLACES = "place_id string, woeid string, latitude double, longitude double, place_name string, place_type_id int, place_url string"
PHOTOS = "photo_id string, owner string, tags string, date_taken string, place_id string, accuracy int"


@pytest.fixture
def small(make_df, tables_of):
    places = make_df([
        ("p1", "1", 0.0, 0.0, "Sydney", 7, "/Australia/NSW/Sydney"),
        ("p2", "2", 0.0, 0.0, "The Rocks", 22, "/Australia/NSW/Sydney/The+Rocks"),
        ("p3", "3", 0.0, 0.0, "New York", 7, "/United+States/NY/New+York"),
        ("p4", "4", 0.0, 0.0, "NSW", 8, "/Australia/NSW"),
        ("p5", "5", 0.0, 0.0, "Paris", 7, "/France/IDF/Paris"),
        # repeated id: the smaller url wins
        ("p5", "5", 0.0, 0.0, "Paris", 7, "/France/IDF/Parisz"),
    ], PLACES)
    rows = [("p1", "sydney opera 2010 harbour"), ("p2", "therocks harbour 1899"),
            ("p1", ""), ("p1", None), ("p3", "NewYork taxi taxi 2020 2021"), ("p4", "outback"),
            ("p9", "lost"), ("p5", "paris 1900 2010年 02010"), ("", "empty")]
    photos_df = make_df([(str(i), "o", t, "2010-01-01 00:00:00.0", p, 1)
                         for i, (p, t) in enumerate(rows)], PHOTOS)
    return tables_of(places=places, photos=photos_df)


def test_counts_fold_neighbourhoods(spark, small):
    got = rows_of(photos.locality_photo_counts(spark, small))
    assert got == sorted([
        ("/Australia/NSW/Sydney", "Sydney, NSW, Australia", 2),
        ("/France/IDF/Paris", "Paris, IDF, France", 1),
        ("/United+States/NY/New+York", "New York, NY, United States", 1)], key=repr)


def test_all_counts_include_untagged(spark, small):
    got = {r[0]: r[2] for r in rows_of(photos.locality_all_photo_counts(spark, small))}
    assert got["/Australia/NSW/Sydney"] == 4


def test_top_locality_tags_report(spark, small):
    got = rows_of(photos.top_locality_tags(spark, small))
    assert got == sorted([
        (1, "Sydney, NSW, Australia", 2, "harbour=2, therocks=1, opera=1, 1899=1,"),
        (3, "New York, NY, United States", 1, "taxi=2, 2021=1,")], key=repr)


def test_top_localities_ties_by_name_desc(spark, small):
    got = [r[1] for r in sorted(photos.top_localities(spark, small).collect())]
    assert got == ["/Australia/NSW/Sydney", "/France/IDF/Paris", "/United+States/NY/New+York"]


def test_exploded_positions(spark, make_df, tables_of):
    df = make_df([("1", "o", "a  b a", "d", "p", 1), ("2", "o", None, "d", "p", 1)], PHOTOS)
    root = tables_of(photos=df)
    got = rows_of(photos.photo_tags_exploded(spark, root))
    assert got == [("1", "p", 1, "a"), ("1", "p", 2, "b"), ("1", "p", 3, "a")]


def test_photos_with_places_keeps_unknown(spark, small):
    df = photos.photos_with_places(spark, small)
    assert df.count() == 9
    assert df.filter("place_type_id is null").count() == 2


@pytest.mark.parametrize("name", ["locality_photo_counts", "top_localities",
                                  "locality_tag_counts", "locality_top_tags_all",
                                  "top_locality_tags", "place_localities", "photos_with_places",
                                  "photo_tags_exploded", "locality_all_photo_counts"])
def test_matches_result_sql(spark, sf001, name):
    sql = getattr(photos, name.upper() + "_SQL")
    assert rows_of(getattr(photos, name)(spark, sf001)) == duck_rows(sf001, sql, ["photos", "places"])


def test_approx_tags_within_bound(spark, sf001):
    approx = {(r.locality_path, r.tag): r.est_count
              for r in photos.approx_top_locality_tags(spark, sf001).collect()}
    exact = {(r.locality_path, r.tag): r.tag_count
             for r in photos.locality_tag_counts(spark, sf001).collect()}
    totals = {}
    for (p, _), c in exact.items():
        totals[p] = totals.get(p, 0) + c
    for (p, t), est in approx.items():
        assert abs(est - exact[(p, t)]) <= 0.01 * totals[p]
