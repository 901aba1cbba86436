import numpy as np
import pytest

from orchard.operators.ordered import with_previous
from orchard.plans import photos as P
from tests.conftest import duck_rows, rows_of


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_flows_match_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    got = rows_of(P.locality_flows(spark, root))
    assert got == duck_rows(root, P.LOCALITY_FLOWS_SQL, ["photos", "places"]) and len(got) > 100


def test_an_owner_with_most_rows_is_spread_over_tasks(spark):
    rows = [("hot", i % 50, i, i % 7) for i in range(3000)] + [(f"o{i % 40}", i, i, i) for i in range(200)]
    df = spark.createDataFrame(rows, "who string, at int, id int, place int")
    got = rows_of(with_previous(df, "who", ["at", "id"], ["place"], partitions=9))
    want, last = [], {}
    for who, at, i, place in sorted(rows):
        want.append((who, at, i, place, last.get(who)))
        last[who] = place
    assert got == sorted(want, key=repr)
    assert with_previous(df.limit(0), "who", ["at", "id"], ["place"]).count() == 0
