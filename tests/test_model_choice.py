"""Choosing models: clusters by separation, penalties by cross-validation, measures by later ratings."""

import random

import numpy as np
import pytest

from kiln.operators import classify, fuzzy


def test_runs_of_different_size_equal_runs_on_their_own(spark):
    draw = np.random.default_rng(2)
    values = np.concatenate([draw.normal(c, 0.3, (40, 2)) for c in ([0, 0], [5, 5], [0, 6])]).tolist()
    points = spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(999, None)], "point_id long, features array<double>")
    starts = [values[::40][:2], values[::40]]
    together = fuzzy.fit(points, starts)
    for start, fit in zip(starts, together):
        alone = fuzzy.fit(points, [start])[0]
        assert np.allclose(alone.model.centres, fit.model.centres) and alone.rounds == fit.rounds
    found = fuzzy.separations(points, [fit.model for fit in together])
    x, c = np.array(values), np.array(together[1].model.centres)
    d = ((x[:, None] - c) ** 2).sum(axis=2)
    u = d ** -2 / (d ** -2).sum(axis=1, keepdims=True)
    apart = min(((c[i] - c[j]) ** 2).sum() for i in range(3) for j in range(i))
    assert found[1].spread == pytest.approx((u ** 2 * d).sum() / len(x)) and found[1].separation == pytest.approx(apart)
    assert found[1].score < found[0].score
    assert fuzzy.separations(points, [fuzzy.FuzzyCMeansModel([[0.0, 0.0], [0.0, 0.0]])])[0].score is None


def test_copies_share_a_fold_and_every_row_is_scored(spark):
    # Messages made up for this test.
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(["win", "prize", "free"] if i % 2 else ["hello", "meeting", "noon"], k=4)), float(i % 2)) for i in range(60)]
    labelled = spark.createDataFrame(rows, "msg_id long, text string, label double")
    folds = {}
    for r in classify.with_folds(labelled, 5).collect():
        folds.setdefault(r.text, set()).add(r.fold)
    first = {}
    for key, text, _ in rows:
        first.setdefault(text, key % 5)
    assert folds == {text: {fold} for text, fold in first.items()}
    for r in classify.cross_validate(labelled, [0.001, 0.1]).collect():
        assert r.n == 60 and r.accuracy == 1.0 and 0 < r.log_loss < 0.5
