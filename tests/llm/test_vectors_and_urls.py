"""Near-duplicate vectors against all pairs, and URL rules and models on invented addresses."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import embeddings, urls


def test_vector_groups_match_all_pairs(spark):
    random = np.random.default_rng(4)
    centres = random.standard_normal((30, 64))
    vectors = [(c + random.normal(0, 0.12, 64)).tolist() for c in centres for _ in range(6)] + [centres[0].tolist()] * 3
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 64, 0), (902, [float("nan")] * 64, 1), (903, [None] * 64, 1), (904, vectors[0], None),
           (905, [1.0, 0.0], 0), (906, [2.0, 0.0], 0), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.group_vectors(table, "vec_id", "embedding", "label").collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    kinds = np.arange(len(x)) % 2
    near = (x @ x.T >= 0.93) & (kinds[:, None] == kinds)
    group = np.arange(len(x))
    for _ in range(10):
        group = np.array([group[row].min() for row in near])
    want = {k: (int(near[k].sum()) - 1, int(group[k])) for k in range(len(x))}
    assert found == want | {k: (0, k) for k in range(900, 905)} | {905: (1, 905), 906: (1, 905)}


@pytest.mark.parametrize("size,rows", [(64, 1_000), (64, 100_000_000), (256, 1_000_000), (2, 1_000)])
def test_near_vectors_share_a_filter_however_many_there_are(size, rows):
    filters, random = embeddings.CapFilters().grown(rows), np.random.default_rng(4)
    x, away = random.standard_normal((2, 1000, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    near = 0.93 * x + np.sqrt(1 - 0.93**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    passed = [set(zip(*(found.tolist() for found in filters.decode(v)))) for v in (x, near)]
    shared = {row for row, _ in passed[0] & passed[1]}
    assert len(shared) >= 990
    assert len(passed[0]) < 80 * len(x)


def test_pairs_are_counted_in_the_first_filter_that_they_share():
    draw = np.random.default_rng(5)
    lists = [np.sort(draw.choice(300, draw.integers(1, 40), replace=False)) for _ in range(60)]
    lists += [np.append(np.arange(k, 290, 10), 295) for k in range(5)]  # these share their last filter only
    filters = np.full((len(lists), max(map(len, lists))), -1, dtype=np.int32)
    for row, passed in zip(filters, lists):
        row[:len(passed)] = passed
    i, j = np.triu_indices(len(lists), 1)
    for this in (0, 7, 150, 295, 299):
        expected = [not any(f < this for f in set(lists[a]) & set(lists[b])) for a, b in zip(i, j)]
        assert embeddings._share_none_before(filters, this, i, j).tolist() == expected
    assert embeddings._share_none_before(filters, 9, i[:0], j[:0]).tolist() == []


def test_url_evidence_does_not_depend_on_hot_windows(spark, monkeypatch):
    rows = spark.createDataFrame([(f"https://site{k}.example/{k % 7}", k % 2 == 0) for k in range(60)], "url string, accepted boolean")
    whole = set(map(tuple, urls.url_evidence(rows).collect()))
    monkeypatch.setattr(urls, "HOT_ROWS", 9)
    assert set(map(tuple, urls.url_evidence(rows).collect())) == whole


def test_url_rules_and_model(spark):
    rules = [urls.Rule(urls.ALLOW, "good.test/"), urls.Rule(urls.BLOCK, "bad.test/"), urls.Rule(urls.BLOCK, "good.test/ads/")]
    rows = [(f"https://www.good.test/story/{k}",) for k in range(80)] + [(f"http://bad.test/casino-win/{k}",) for k in range(80)]
    rows += [("HTTP://A.GOOD.TEST/ads/1?x",), ("http://notgood.test/story/7",), ("http://other.test/casino-win/9",), (None,), ("no address",)]
    out = urls.filter_urls(spark.createDataFrame(rows, "url string"), rules).collect()
    by_url = {r.url: r for r in out}
    assert len(out) == len(rows) and by_url["HTTP://A.GOOD.TEST/ads/1?x"].rule == "good.test/ads/"
    assert by_url["HTTP://A.GOOD.TEST/ads/1?x"].host == "a.good.test"
    assert by_url["http://notgood.test/story/7"].rule is None and by_url["http://notgood.test/story/7"].verdict == urls.ALLOW
    assert by_url["http://other.test/casino-win/9"].verdict == urls.BLOCK
    assert (by_url[None].host, by_url[None].path, by_url["no address"].host) == ("", "", "")
    assert urls.filter_urls(spark.createDataFrame([], "url string"), rules).count() == 0


def test_url_evidence_is_exact_with_many_contexts(spark):
    letters = random.Random(8)
    rows = [(f"http://{site}.test/" + "".join(letters.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=60)),)
            for site in ("good", "bad") for _ in range(5000)]
    rules = [urls.Rule(urls.ALLOW, "good.test/"), urls.Rule(urls.BLOCK, "bad.test/")]
    out = urls.filter_urls(spark.createDataFrame(rows, "url string"), rules).withColumn(
        "counted", F.pmod(F.xxhash64("url"), F.lit(urls.CALIBRATE)) > 0).collect()
    here, seen = Counter(), Counter()
    for r in out:
        padded = "\0" * 5 + r.url
        for k in range(5, len(padded) if r.counted else 0):
            for order in range(6):
                here[r.verdict, padded[k - order:k + 1]] += 1
                seen[r.verdict, padded[k - order:k]] += 1
    for r in out[::500]:
        padded, total = "\0" * 5 + r.url, 0.0
        for k in range(5, len(padded)):
            for verdict, sign in ((urls.ALLOW, 1), (urls.BLOCK, -1)):
                p = 1 / 256
                for order in range(6):
                    p = (here[verdict, padded[k - order:k + 1]] + 2 * p) / (seen[verdict, padded[k - order:k]] + 2)
                total += sign * np.log(p)
        assert r.evidence == pytest.approx(total / len(r.url), abs=1e-7)
