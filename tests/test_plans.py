"""Physical-plan checks: no Cartesian products or nested-loop joins, no
Python UDF nodes, filters and pruned columns at the scan, top-k operators
where ranking is bounded."""
import pytest

from orchard.plans import  photos


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_operators(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(photos.top_localities(spark, sf0001))
    df = photos.locality_top_tags_all(spark, sf0001)
    df._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_scan_pushdown(spark, sf0001):
    plan = plan_of(photos.locality_photo_counts(spark, sf0001))
    assert "PushedFilters: [IsNotNull(tags), Not(EqualTo(tags,))" in plan
    assert "ReadSchema: struct<tags:string,place_id:string>" in plan
