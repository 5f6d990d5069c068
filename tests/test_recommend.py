import math

import duckdb
import numpy as np
import pytest
from kiln.plans import games


# Invented ratings of the games p to s; s has only a rating of 0, which is a rating.
SMALL = [("u", "p", 2.0), ("u", "q", 1.0), ("u", "s", 0.0), ("v", "p", 1.0), ("v", "q", 2.0), ("v", "r", 2.0),
         ("w", "q", 2.0), ("w", "r", 0.0)]


def test_top30_matches_its_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM read_parquet('{small_dir}/ratings.parquet')")
    want = sorted((u, i, round(s, 9), r) for u, i, s, r in con.execute(games.GAME_RECOMMENDATIONS_TOP30_SQL).fetchall())
    got = sorted((r.user_id, r.item_id, round(r.score, 9), r.rank)
                 for r in games.game_recommendations_top30(spark, small_dir).collect())
    assert got == want
    ranks = {}
    for u, _, _, r in got:
        ranks.setdefault(u, []).append(r)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 30 for v in ranks.values())


def _invented_ratings(spark, users=60, items=40):
    """Made-up ratings in several partitions, with each user's spread over them."""
    rows = [(u, i, 1, 1.0 + (u + i) % 4, (1.0 + (u + i) % 4) ** 2) for i in range(items) for u in range(users) if (u * 7 + i * i) % 5 < 2]
    return spark.createDataFrame(rows, "user_key long, item_key long, cnt long, rsum double, rsq double").repartition(6, "item_key").localCheckpoint()
