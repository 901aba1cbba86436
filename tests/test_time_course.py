import statistics
from collections import defaultdict

import pytest

from orchard.plans import cytometry as C


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_time_course_matches_plain_statistics(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    cells = C.measurement_cluster_assignments(spark, root).select("sample", "cluster_id").collect()
    held = defaultdict(lambda: defaultdict(int))
    for c in cells:
        held[c.sample][c.cluster_id] += 1
    samples = {tuple(r) for r in spark.read.parquet(f"{root}/experiments.parquet").select("sample", "kind", "day").collect()}
    groups = defaultdict(list)
    for sample, kind, day in samples:
        if sample in held:
            groups[kind, day].append(held[sample])
    got = {(r.kind, r.day, r.cluster_id): r for r in C.population_time_course(spark, root).collect()}
    clusters = {c.cluster_id for c in cells}
    assert set(got) == {(*g, c) for g in groups for c in clusters}
    for (kind, day, cluster), row in got.items():
        shares = [h.get(cluster, 0) / sum(h.values()) for h in groups[kind, day]]
        assert row.n_samples == len(shares) and row.mean_share == pytest.approx(statistics.fmean(shares), abs=1e-12)
        if len(shares) == 1:
            assert row.sd_share is None
        else:
            assert row.sd_share == pytest.approx(statistics.stdev(shares), abs=1e-12)
    for group in groups:
        assert sum(got[*group, c].mean_share for c in clusters) == pytest.approx(1)
