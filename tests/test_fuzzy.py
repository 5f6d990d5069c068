import numpy as np
import pytest

from kiln.operators import fuzzy
from kiln.operators.fuzzy import FuzzyCMeansModel


def _points(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(rows)],
                                 "point_id bigint, features array<double>")


def test_membership_uses_the_project_exponent(spark):
    model = FuzzyCMeansModel([[0.0], [3.0]], 2.0)
    got = {r.cluster: r.membership for r in model.membership(_points(spark, [[1.0]])).collect()}
    assert got[0] == pytest.approx(16 / 17) and got[1] == pytest.approx(1 / 17)


def test_point_on_centres_is_shared(spark):
    model = FuzzyCMeansModel([[0.0], [0.0], [5.0]], 2.0)
    got = sorted((r.cluster, r.membership) for r in model.membership(_points(spark, [[0.0]])).collect())
    assert got == [(0, 0.5), (1, 0.5), (2, 0.0)]


def _numpy_fit(x, centres, m, rounds, eps):
    c = np.array(centres, dtype=float)
    for done in range(1, rounds + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        if m == 1.0:
            u = np.zeros_like(d)
            u[np.arange(len(x)), d.argmin(axis=1)] = 1.0
            w = u
        else:
            p = 2.0 / (m - 1.0)
            ratio = (d.min(axis=1, keepdims=True) / d) ** p
            u = ratio / ratio.sum(axis=1, keepdims=True)
            w = np.where(u > eps * eps, u, 0.0)
        new = c.copy()
        for j in range(len(c)):
            if w[:, j].sum() > 0:
                new[j] = (w[:, j:j + 1] * x).sum(axis=0) / w[:, j].sum()
        moved = ((new - c) ** 2).sum(axis=1).max() > eps * eps
        c = new
        if not moved:
            return c, done
    return c, rounds


@pytest.mark.parametrize("m", [2.0, 1.5, 1.0])
def test_fit_matches_numpy(spark, m):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(0, 1, (40, 2)), rng.normal(6, 1, (40, 2)), rng.normal((0, 8), 1, (20, 2))])
    start = [list(x[0]), list(x[45]), list(x[90])]
    result = fuzzy.fit(_points(spark, x), [start], m, 20, 1e-4)[0]
    want, rounds = _numpy_fit(x, start, m, 20, 1e-4)
    assert result.rounds == rounds
    assert np.allclose(np.array(result.model.centres), want, atol=1e-7)


def test_best_of_runs_picks_the_cheapest(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(0, 1, (30, 2)), rng.normal(9, 1, (30, 2))])
    starts = [[list(x[0]), list(x[1])], [list(x[0]), list(x[40])]]
    results = fuzzy.fit(_points(spark, x), starts, 2.0, 20, 1e-4)
    best = fuzzy.best_run(results)
    assert best.cost == min(r.cost for r in results)


def test_save_load_round_trip_and_checks(spark, scratch_dir):
    model = FuzzyCMeansModel([[0.0, 1.0], [2.0, 3.0]], 1.5)
    model.save(spark, f"{scratch_dir}/m")
    loaded = FuzzyCMeansModel.load(spark, f"{scratch_dir}/m")
    assert loaded == model
    spark.createDataFrame([('{"class": "other", "version": 1, "k": 2}',)], "value string") \
        .write.text(f"{scratch_dir}/bad/metadata")
    model.centres_frame(spark).write.parquet(f"{scratch_dir}/bad/centres")
    with pytest.raises(ValueError):
        FuzzyCMeansModel.load(spark, f"{scratch_dir}/bad")


def test_init_random_is_repeatable_and_distinct(spark):
    pts = _points(spark, [[float(i), 0.0] for i in range(50)])
    a = fuzzy.init_random(pts, 5, seed=11)
    b = fuzzy.init_random(pts, 5, seed=11)
    assert a == b and len({pid for pid, _ in a}) == 5


def test_init_parallel_cost_is_reasonable(spark):
    rng = np.random.default_rng(9)
    x = np.concatenate([rng.normal(c, 0.5, (50, 2)) for c in [(0, 0), (10, 0), (0, 10), (10, 10), (20, 20)]])
    pts = _points(spark, x)
    centres = fuzzy.init_parallel(pts, 5, 5, seed=3)
    assert len(centres) == 5 and centres == fuzzy.init_parallel(pts, 5, 5, seed=3)
    start_cost = FuzzyCMeansModel(centres, 1.0).cost(pts).first()["cost"]
    fitted = fuzzy.fit(pts, [centres], 1.0, 20, 1e-4)[0].model
    assert start_cost <= 4 * fitted.cost(pts).first()["cost"]


def test_a_pass_sends_one_row_per_centre_and_task(spark):
    points = _points(spark, [[float(i % 10), float(i % 7)] for i in range(300)]).unionByName(
        spark.createDataFrame([(300, [1.0, None]), (301, [1.0]), (302, [1.0, 2.0, 3.0])], "point_id bigint, features array<double>"))
    sums = fuzzy.centre_sums(points, [[[0.0, 0.0], [9.0, 6.0]], [[1.0, 1.0], [5.0, 5.0], [9.0, 1.0]]], 2.0, 0.0)
    by_run = sums.groupBy("run").agg({"w": "sum", "s0": "sum", "s1": "sum"}).orderBy("run").collect()
    want = sum(i % 10 for i in range(300)), sum(i % 7 for i in range(300))
    assert [(r["sum(w)"], r["sum(s0)"], r["sum(s1)"]) for r in by_run] == [pytest.approx((300, *want))] * 2
    assert "Generate" not in sums._jdf.queryExecution().executedPlan().toString()
