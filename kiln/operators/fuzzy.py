"""Fuzzy c-means clustering, with ordinary k-means as its ``m = 1`` case.

With ``D_j`` the squared Euclidean distance of a point to centre ``j``:

* membership ``u_j = D_j^-p / sum_l D_l^-p`` with ``p = 2 / (m - 1)``, computed as
  ``(D_min / D_j)^p`` normalised, so ``m`` near 1 cannot overflow; a point lying on one or
  more centres is shared equally among them.  With ``m = 1`` a point belongs wholly to its
  nearest centre (ties to the lowest index).
* update: centre ``j`` moves to the mean of all points weighted by ``u_j``, ignoring
  ``u_j <= eps^2``; a centre with no weight stays.
* cost of a round: ``sum u_j * D_j`` over points and centres, before the update.
* stop when no centre moves more than ``eps``, or after ``max_rounds`` rounds.

Each round is one pass over the points: the centres (``runs * k * dim`` numbers) travel with
the tasks, which work out distances and memberships for many points at a time with NumPy and
return one row of weighted sums per (run, centre), so a tiny shuffle adds them up.  Several
runs share each pass.  Only the new centres (``runs * k`` rows) come back to the driver.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.workspace import materialize

# Ship this module's code inside the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_CLASS = "kiln.FuzzyCMeansModel"
MODEL_VERSION = 1


def _constant(values: Sequence) -> str:
    """SQL for nested lists of numbers: one constant, so plans stay small however many centres there are."""
    return f"array({', '.join(map(_constant, values))})" if isinstance(values, Sequence) else f"double('{float(values)!r}')"


def _distances_to(features: Column, centres: Column) -> Column:
    return F.transform(centres, lambda centre: F.aggregate(
        F.zip_with(features, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x))


def squared_distances(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Array of squared Euclidean distances from ``features`` to each centre."""
    return _distances_to(features, F.expr(_constant(centres)))


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once a row, even where ``then`` uses it for every element."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def memberships(distances: Column, m: float) -> Column:
    """Membership array for a distance array (see the module notes); its cost is linear in the number of centres."""
    def shares(d: Column) -> Column:
        if m == 1.0:
            return _with(F.array_position(d, F.array_min(d)) - 1,
                         lambda nearest: F.transform(d, lambda _, i: F.when(i == nearest, 1.0).otherwise(0.0)))
        ratio = lambda least: lambda x: F.when(x == least, 1.0).when(least == 0.0, 0.0).otherwise(
            F.pow(least / x, F.lit(2.0 / (m - 1.0))))
        return _with(F.array_min(d), lambda least: F.transform(d, ratio(least)))

    def normalised(w: Column) -> Column:
        return _with(F.aggregate(w, F.lit(0.0), lambda total, x: total + x), lambda total: F.transform(w, lambda x: x / total))
    return _with(_with(distances, shares), normalised)


@dataclass
class FuzzyCMeansModel:
    centres: list[list[float]]
    m: float = 2.0

    @property
    def k(self) -> int:
        return len(self.centres)

    def _d(self, features: str) -> Column:
        return squared_distances(F.col(features), self.centres)

    def membership(self, points: DataFrame, key: str = "point_id", features: str = "features") -> DataFrame:
        """One row per (point, cluster) with the point's degree of membership."""
        u = memberships(self._d(features), self.m)
        return (points.filter(F.col(features).isNotNull())
                .select(key, F.posexplode(u).alias("cluster", "membership"))
                .select(key, F.col("cluster").cast("int"), "membership"))

    def predict(self, points: DataFrame, key: str = "point_id", features: str = "features") -> DataFrame:
        """Each point's nearest centre (ties to the lowest cluster number)."""
        d = self._d(features)
        nearest = _with(d, lambda each: F.array_position(each, F.array_min(each)) - 1)
        return points.filter(F.col(features).isNotNull()).select(key, nearest.cast("int").alias("cluster"))

    def cost(self, points: DataFrame, features: str = "features") -> DataFrame:
        """Sum of squared distances to the nearest centre, and the number of points."""
        return (points.filter(F.col(features).isNotNull())
                .agg(F.sum(F.array_min(self._d(features))).alias("cost"),
                     F.count(F.lit(1)).alias("n_points")))

    def centres_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(j, [float(v) for v in c]) for j, c in enumerate(self.centres)],
                                     "cluster int, centre array<double>")

    def save(self, spark: SparkSession, path: str) -> None:
        """Centres as Parquet and metadata (class, format version, k, m) as JSON, under ``path``."""
        self.centres_frame(spark).coalesce(1).write.parquet(f"{path}/centres")
        meta = json.dumps({"class": MODEL_CLASS, "version": MODEL_VERSION, "k": self.k, "m": self.m})
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.text(f"{path}/metadata")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FuzzyCMeansModel:
        """Load a saved model, checking that its metadata matches its centres."""
        meta_row = spark.read.text(f"{path}/metadata").first()
        if meta_row is None:
            raise ValueError(f"no model metadata under {path}")
        meta = json.loads(meta_row[0])
        if meta.get("class") != MODEL_CLASS or meta.get("version") != MODEL_VERSION:
            raise ValueError(f"{path} holds {meta.get('class')} version {meta.get('version')}, not a model this code reads")
        rows = spark.read.parquet(f"{path}/centres").orderBy("cluster").collect()
        if len(rows) != meta.get("k") or [r["cluster"] for r in rows] != list(range(len(rows))):
            raise ValueError(f"{path}: metadata says k={meta.get('k')} but {len(rows)} centres are stored")
        dims = {len(r["centre"]) for r in rows}
        if len(dims) > 1:
            raise ValueError(f"{path}: centres have different dimensions {sorted(dims)}")
        return FuzzyCMeansModel([list(r["centre"]) for r in rows], float(meta.get("m", 1.0)))


@dataclass
class FitResult:
    model: FuzzyCMeansModel
    rounds: int
    cost: float
    run: int = 0


def _shares(d: np.ndarray, m: float) -> np.ndarray:
    """Memberships (see the module notes) for distances with a row for every point."""
    if m == 1.0:
        return (np.arange(d.shape[1]) == d.argmin(axis=1)[:, None]).astype(float)
    least = d.min(axis=1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        u = np.where(d == least, 1.0, (least / d) ** (2.0 / (m - 1.0)))
    return u / u.sum(axis=1, keepdims=True)


def _summer(centres: Sequence[Sequence[Sequence[float]]], m: float, threshold: float):
    """Weighted sums of a task's points for every centre of every run."""
    every, dim = np.array([centre for run in centres for centre in run]), len(centres[0][0])
    borders = np.cumsum([0, *map(len, centres)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, cost, sums = np.zeros(len(every)), np.zeros(len(every)), np.zeros((len(every), dim))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            d = np.zeros((len(x), len(every)))
            for i in range(dim):
                apart = x[:, i:i + 1] - every[:, i]
                d += apart * apart
            u = np.hstack([_shares(d[:, a:b], m) for a, b in zip(borders, borders[1:])])
            cost += np.einsum("pc,pc->c", u, d)
            if m != 1.0:
                u[u <= threshold] = 0.0
            weight += u.sum(axis=0)
            sums += u.T @ x
        yield pa.record_batch({"run": np.repeat(np.arange(len(centres)), np.diff(borders)),
                               "cluster": np.concatenate([np.arange(len(run)) for run in centres]),
                               "w": weight, "cost": cost, **{f"s{i}": sums[:, i] for i in range(dim)}})
    return add


def centre_sums(points: DataFrame, centres: Sequence[Sequence[Sequence[float]]], m: float, threshold: float,
                features: str = "features") -> DataFrame:
    """``run, cluster``, the weight ``w`` and ``cost`` of its points and their weighted sums ``s0, s1, ...``.

    Points with another number of components than the centres, or with a null one, count for nothing.
    """
    dim = len(centres[0][0])
    whole = (F.size(features) == dim) & ~F.exists(features, lambda x: x.isNull())
    names = ["w", "cost", *[f"s{i}" for i in range(dim)]]
    parts = points.filter(whole).select(F.col(features).cast("array<double>")).mapInArrow(
        _summer(centres, m, threshold), ", ".join(["run long", "cluster long", *[f"{name} double" for name in names]]))
    return parts.groupBy("run", "cluster").agg(*[F.sum(name).alias(name) for name in names])


def fit(points: DataFrame, starts: Sequence[Sequence[Sequence[float]]], m: float = 2.0, max_rounds: int = 20,
        eps: float = 1e-4, features: str = "features") -> list[FitResult]:
    """Train one run per start (a list of centres, any number of them) in shared passes over the points."""
    if m < 1.0:
        raise ValueError("m must be at least 1")
    if not starts:
        raise ValueError("at least one start is needed")
    sizes = [len(s) for s in starts]
    dim = len(starts[0][0])
    pts = materialize(points.filter(F.col(features).isNotNull()).select(features))
    centres = [[list(map(float, c)) for c in s] for s in starts]
    active = list(range(len(starts)))
    rounds = [0] * len(starts)
    costs = [math.nan] * len(starts)
    threshold = eps * eps
    while active:
        sums = centre_sums(pts, [centres[r] for r in active], m, threshold, features).collect()
        by_centre = {(active[row["run"]], row["cluster"]): row for row in sums}
        still = []
        for r in active:
            rounds[r] += 1
            costs[r] = sum((by_centre[(r, j)]["cost"] or 0.0) for j in range(sizes[r]) if (r, j) in by_centre)
            moved = False
            for j in range(sizes[r]):
                row = by_centre.get((r, j))
                weight = (row["w"] or 0.0) if row is not None else 0.0
                if weight > 0.0:
                    new = [row[f"s{i}"] / weight for i in range(dim)]
                    if sum((a - b) ** 2 for a, b in zip(new, centres[r][j])) > threshold:
                        moved = True
                    centres[r][j] = new
            if moved and rounds[r] < max_rounds:
                still.append(r)
        active = still
    return [FitResult(FuzzyCMeansModel(centres[r], m), rounds[r], costs[r], r) for r in range(len(starts))]


@dataclass
class Separation:
    """How well a model parts the points: a low score means tight clusters far from each other."""

    spread: float
    separation: float

    @property
    def score(self) -> float | None:
        return self.spread / self.separation if self.separation > 0.0 else None


def separations(points: DataFrame, models: Sequence[FuzzyCMeansModel], eps: float = 1e-4,
                features: str = "features") -> list[Separation]:
    """Score models by Xie and Beni's index, all in one pass over the points.

    ``spread`` is the mean over points of ``sum u_j^2 * D_j``; ``separation`` is the least squared distance of
    two centres, 0 if they are no farther apart than ``eps``.
    """
    def spread(model: FuzzyCMeansModel) -> Column:
        return _with(squared_distances(F.col(features), model.centres), lambda d: F.aggregate(
            F.zip_with(memberships(d, model.m), d, lambda u, x: u * u * x), F.lit(0.0), lambda total, x: total + x))
    spreads = (points.filter(F.col(features).isNotNull())
               .agg(*[F.avg(spread(model)).alias(f"s{i}") for i, model in enumerate(models)]).first())

    def least_apart(centres: list[list[float]]) -> float:
        at = np.array(centres)
        apart = min(float(((a - b) ** 2).sum()) for i, a in enumerate(at) for b in at[:i])
        return apart if apart > eps * eps else 0.0
    return [Separation(spreads[i], least_apart(model.centres)) for i, model in enumerate(models)]


def best_run(results: Sequence[FitResult]) -> FitResult:
    """The run with the lowest cost, ties to the lower run number."""
    return min(results, key=lambda res: (res.cost, res.run))


def lowest_id_starts(points: DataFrame, k: int, runs: int = 1, key: str = "point_id",
                     features: str = "features") -> list[list[list[float]]]:
    """Run r starts from the features of the points ranked ``r*k+1 .. r*k+k`` by id."""
    rows = (points.filter(F.col(features).isNotNull()).orderBy(key).limit(k * runs)
            .select(features).collect())
    if len(rows) < k * runs:
        raise ValueError(f"need {k * runs} points to start {runs} run(s) of k={k}, found {len(rows)}")
    return [[list(rows[r * k + j][0]) for j in range(k)] for r in range(runs)]


def init_random(points: DataFrame, k: int, seed: int, key: str = "point_id",
                features: str = "features") -> list[tuple[int, list[float]]]:
    """``k`` distinct points ``(id, features)`` picked by a seeded hash order.

    Ordering by a hash of the id and the seed and keeping ``k`` rows is a distributed
    top-k: every point can be picked, and the same seed and data give the same points.
    """
    order = F.xxhash64(F.col(key), F.lit(seed))
    picked = points.filter(F.col(features).isNotNull()).orderBy(order, key).limit(k).select(key, features).collect()
    if len(picked) < k:
        raise ValueError(f"need {k} points, found {len(picked)}")
    return [(r[0], list(r[1])) for r in picked]


def _unit_hash(*cols: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(2 ** 31)).cast("double") / F.lit(float(2 ** 31))


def init_parallel(points: DataFrame, k: int, steps: int = 5, seed: int = 1, key: str = "point_id",
                  features: str = "features") -> list[list[float]]:
    """Starting centres by k-means||: cost-weighted oversampling, then a weighted k-means++ pick.

    Each step keeps every point with probability ``2k * cost / total cost`` (a seeded hash, so
    repeatable); about ``2k`` candidates join per step.  Candidates are weighted by the number
    of points nearest to them and reduced to ``k`` with k-means++ seeding on those weights.
    Each returned centre is a weighted mean of the candidates nearest to it (one step).
    """
    pts = materialize(points.filter(F.col(features).isNotNull()).select(key, features))
    first = pts.orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(1).select(features).first()
    if first is None:
        raise ValueError("no points to choose centres from")
    candidates = [list(first[0])]
    oversample = 2 * k
    for step in range(steps):
        cost = F.array_min(squared_distances(F.col(features), candidates))
        scored = pts.select(key, features, cost.alias("cost"))
        total = scored.agg(F.sum("cost")).first()[0] or 0.0
        if total <= 0.0:
            break
        chance = F.lit(float(oversample)) * F.col("cost") / F.lit(total)
        picked = scored.filter(_unit_hash(F.col(key), F.lit(seed), F.lit(step)) < chance).select(features).collect()
        candidates.extend(list(r[0]) for r in picked)
    if len(candidates) < k:
        more = pts.filter(~F.array_contains(F.lit(candidates), F.col(features))).select(features).distinct()
        candidates.extend(list(r[0]) for r in more.orderBy(F.xxhash64(features, F.lit(seed))).limit(k - len(candidates)).collect())
    d = squared_distances(F.col(features), candidates)
    nearest = (F.array_position(d, F.array_min(d)) - 1).alias("c")
    counts = {r["c"]: r["n"] for r in pts.select(nearest).groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    weights = np.array([float(counts.get(i, 0)) for i in range(len(candidates))])
    return _weighted_kmeans_pp(np.array(candidates), weights, k, seed)


def _weighted_cost(cands: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> float:
    d = ((cands[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).min(axis=1)
    return float((d * weights).sum())


def _weighted_kmeans_pp(cands: np.ndarray, weights: np.ndarray, k: int, seed: int,
                        tries: int = 10) -> list[list[float]]:
    """Reduce weighted candidates to ``k`` centres: the best of several k-means++ draws.

    The draw with the lowest weighted cost wins; it is followed by one weighted mean step
    over the candidates nearest to each chosen centre.
    """
    if len(cands) <= k:
        return [list(map(float, c)) for c in cands]
    rng = np.random.default_rng(seed)
    total = weights.sum()
    best, best_cost = None, math.inf
    for _ in range(tries):
        chosen = [int(rng.choice(len(cands), p=weights / total))] if total > 0 else [0]
        dist = ((cands - cands[chosen[0]]) ** 2).sum(axis=1)
        while len(chosen) < k:
            score = dist * weights
            if score.sum() <= 0:
                chosen.append(next(i for i in range(len(cands)) if i not in chosen))
            else:
                chosen.append(int(rng.choice(len(cands), p=score / score.sum())))
            dist = np.minimum(dist, ((cands - cands[chosen[-1]]) ** 2).sum(axis=1))
        cost = _weighted_cost(cands, weights, cands[chosen])
        if cost < best_cost:
            best, best_cost = cands[chosen].copy(), cost
    nearest = ((cands[:, None, :] - best[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    for j in range(k):
        member = (nearest == j) & (weights > 0)
        if member.any():
            best[j] = (cands[member] * weights[member, None]).sum(axis=0) / weights[member].sum()
    return [list(map(float, c)) for c in best]
