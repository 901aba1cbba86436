from orchard.operators import kmeans

DIMS = ["x", "y"]
STARTS = [(0, (0.0, 0.0)), (1, (1.0, 1.0)), (2, (5.0, 2.0))]


def points(spark, shift=0.0):
    return spark.createDataFrame([(i % 7 + shift, i * i % 11 / 2) for i in range(200)], "x double, y double")


def test_a_stopped_run_ends_like_an_unbroken_one(spark, tmp_path, monkeypatch):
    whole, step, calls = kmeans.fit(points(spark), DIMS, STARTS), kmeans._step, []

    def failing(*args):
        calls.append(1)
        if len(calls) == 5:
            raise RuntimeError("stopped")
        return step(*args)

    monkeypatch.setattr(kmeans, "_step", failing)
    try:
        kmeans.fit(points(spark), DIMS, STARTS, state_path=str(tmp_path / "state"))
    except RuntimeError:
        pass
    resumed = kmeans.fit(points(spark), DIMS, STARTS, state_path=str(tmp_path / "state"))
    assert resumed.centres == whole.centres and resumed.sizes == whole.sizes and len(calls) == 12


def test_other_points_start_afresh(spark, tmp_path):
    state = str(tmp_path / "state")
    kmeans.fit(points(spark), DIMS, STARTS, state_path=state)
    assert kmeans.fit(points(spark, 3.0), DIMS, STARTS, state_path=state).centres == kmeans.fit(
        points(spark, 3.0), DIMS, STARTS).centres
