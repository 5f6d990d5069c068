"""Jobs over vectors to cluster (``points``) with fuzzy c-means and k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import workspace
from kiln.operators import fuzzy
from kiln.operators.fuzzy import FuzzyCMeansModel
from kiln.tables import read_table


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points", "point_id", "features").filter(F.col("features").isNotNull())


def _centre_rows(spark: SparkSession, result: fuzzy.FitResult, **extra) -> DataFrame:
    names = ["cluster", "centre", *extra]
    rows = [(j, [float(v) for v in c], *extra.values()) for j, c in enumerate(result.model.centres)]
    types = {"rounds": "int", "cost": "double", "run": "int"}
    schema = ", ".join(["cluster int", "centre array<double>", *[f"{n} {types[n]}" for n in extra]])
    return spark.createDataFrame(rows, schema).select(*names)


def fcm_fit(spark: SparkSession, data_dir: str, k: int = 2, m: float = 2.0, max_rounds: int = 20,
            eps: float = 1e-4) -> DataFrame:
    """Fuzzy c-means centres from the k lowest point ids, with the rounds run."""
    pts = points(spark, data_dir)
    result = fuzzy.fit(pts, fuzzy.lowest_id_starts(pts, k), m, max_rounds, eps)[0]
    return _centre_rows(spark, result, rounds=result.rounds)


def kmeans_fit_hard(spark: SparkSession, data_dir: str, k: int = 5, max_rounds: int = 20,
                    eps: float = 1e-4) -> DataFrame:
    """Ordinary k-means (the m = 1 fit) with the cost of the final centres."""
    pts = points(spark, data_dir)
    result = fuzzy.fit(pts, fuzzy.lowest_id_starts(pts, k), 1.0, max_rounds, eps)[0]
    cost = result.model.cost(pts).first()["cost"]
    return _centre_rows(spark, result, cost=float(cost))


def fcm_init_random(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    picked = fuzzy.init_random(points(spark, data_dir), k, seed)
    return spark.createDataFrame([(j, pid, c) for j, (pid, c) in enumerate(picked)],
                                 "cluster int, point_id bigint, centre array<double>")


def fcm_init_parallel(spark: SparkSession, data_dir: str, k: int = 5, steps: int = 5, seed: int = 7) -> DataFrame:
    centres = fuzzy.init_parallel(points(spark, data_dir), k, steps, seed)
    return spark.createDataFrame(list(enumerate(centres)), "cluster int, centre array<double>")


def train_and_save(spark: SparkSession, data_dir: str, k: int = 5, m: float = 2.0, max_rounds: int = 20,
                   eps: float = 1e-4, model_dir: str | None = None) -> tuple[str, FuzzyCMeansModel]:
    pts = points(spark, data_dir)
    result = fuzzy.fit(pts, fuzzy.lowest_id_starts(pts, k), m, max_rounds, eps)[0]
    path = model_dir or workspace.new_run_dir(spark, "models", "fcm")
    result.model.save(spark, path)
    workspace.record_newest(spark, f"models/fcm-{k}", path, data_dir.rstrip("/"))
    return path, result.model


def fcm_train_save_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k = 5, save the model, and write every point's memberships against it."""
    path, _ = train_and_save(spark, data_dir)
    model = FuzzyCMeansModel.load(spark, path)
    return workspace.publish(model.membership(points(spark, data_dir)), "fcm_memberships")


def fcm_warm_start(spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 5, m: float = 2.0,
                   max_rounds: int = 20, eps: float = 1e-4) -> DataFrame:
    """Continue training from saved centres: ``model_dir``, else the model with ``k`` centres
    last saved for the same tables, else a freshly trained one."""
    path = (model_dir or workspace.newest(spark, f"models/fcm-{k}", data_dir.rstrip("/"))
            or train_and_save(spark, data_dir, k, m, max_rounds, eps)[0])
    start = FuzzyCMeansModel.load(spark, path)
    if start.k != k:
        raise ValueError(f"the supplied start has k={start.k}, but k={k} was requested")
    result = fuzzy.fit(points(spark, data_dir), [start.centres], m, max_rounds, eps)[0]
    return _centre_rows(spark, result, rounds=result.rounds)


def fcm_best_of_runs(spark: SparkSession, data_dir: str, k: int = 5, m: float = 2.0, runs: int = 3,
                     max_rounds: int = 20, eps: float = 1e-4) -> DataFrame:
    """Several starts trained in shared passes; the centres of the cheapest run."""
    pts = points(spark, data_dir)
    best = fuzzy.best_run(fuzzy.fit(pts, fuzzy.lowest_id_starts(pts, k, runs), m, max_rounds, eps))
    return _centre_rows(spark, best, run=best.run, cost=float(best.cost)).select("run", "cluster", "centre", "cost")


def fcm_choose_k(spark: SparkSession, data_dir: str, most: int = 10, m: float = 2.0, max_rounds: int = 20,
                 eps: float = 1e-4) -> DataFrame:
    """Fit 2 to ``most`` clusters in shared passes and mark the number of clusters that parts the points best."""
    pts = workspace.materialize(points(spark, data_dir))
    sizes = range(2, min(most, pts.count()) + 1)
    if not sizes:
        return spark.createDataFrame([], "k int, spread double, separation double, score double, chosen boolean")
    start = fuzzy.lowest_id_starts(pts, sizes[-1])[0]
    fits = fuzzy.fit(pts, [start[:k] for k in sizes], m, max_rounds, eps)
    found = dict(zip(sizes, fuzzy.separations(pts, [fit.model for fit in fits], eps)))
    best = min((k for k in sizes if found[k].score is not None), key=lambda k: (found[k].score, k), default=None)
    return spark.createDataFrame([(k, s.spread, s.separation, s.score, k == best) for k, s in found.items()],
                                 "k int, spread double, separation double, score double, chosen boolean")


def fixed_model(spark: SparkSession, data_dir: str, k: int = 3, m: float = 2.0) -> FuzzyCMeansModel:
    """A fixed model for scoring jobs: centres at the k lowest point ids."""
    return FuzzyCMeansModel(fuzzy.lowest_id_starts(points(spark, data_dir), k)[0], m)


def fcm_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_model(spark, data_dir).membership(points(spark, data_dir))


def fcm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_model(spark, data_dir).predict(points(spark, data_dir))


def fcm_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_model(spark, data_dir).cost(points(spark, data_dir))


def fcm_model_save_load(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the fixed model, load it back (with its checks) and score the points."""
    path = model_dir or workspace.new_run_dir(spark, "models", "fcm_fixed")
    fixed_model(spark, data_dir).save(spark, path)
    return FuzzyCMeansModel.load(spark, path).membership(points(spark, data_dir))


FCM_PREDICT_SQL = """
WITH c AS (SELECT features AS f, row_number() OVER (ORDER BY point_id) - 1 AS cluster
           FROM points WHERE features IS NOT NULL ORDER BY point_id LIMIT 3),
d AS (SELECT p.point_id, c.cluster,
             list_sum(list_transform(range(1, len(p.features) + 1),
                                     lambda i: (p.features[i] - c.f[i]) * (p.features[i] - c.f[i]))) AS dist
      FROM points p, c WHERE p.features IS NOT NULL)
SELECT point_id, arg_min(cluster, (dist, cluster))::INTEGER AS cluster FROM d GROUP BY point_id
"""
