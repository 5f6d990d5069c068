"""Jobs on the sample tables compared with SQL stating their results, plus checks SQL cannot state."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from kiln.plans import clusters, crawl, messages, people, prices, students

TABLES = ["ratings", "games", "price_lines", "quote_requests", "person_lines", "student_extracts", "edges",
          "messages", "points", "crawl_pages"]


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job, sql", [
    (people.people_typed_parse_or_null, people.PEOPLE_TYPED_PARSE_SQL),
    (people.word_count_by_frequency, people.WORD_COUNT_BY_FREQUENCY_SQL),
    (lambda spark, folder: people.people_index_documents(people.people_lines(spark, folder)), people.PEOPLE_LINES_TO_INDEX_SQL),
    (people.student_pipe_parse, people.STUDENT_PIPE_PARSE_SQL),
    (prices.price_quote, prices.PRICE_QUOTE_SQL),
    (prices.cheapest_price_per_game, prices.CHEAPEST_PRICE_PER_GAME_SQL),
    (prices.price_list_diff_counts, prices.PRICE_LIST_DIFF_COUNTS_SQL),
    (students.student_snapshot_diff, students.STUDENT_SNAPSHOT_DIFF_SQL),
    (students.student_increment_merge, students.STUDENT_INCREMENT_MERGE_SQL),
    (crawl.crawl_links, crawl.CRAWL_LINKS_SQL),
    (clusters.fcm_predict, clusters.FCM_PREDICT_SQL),
])
def test_job_matches_its_sql(spark, mid_dir, job, sql):
    assert _norm(job(spark, mid_dir).collect()) == _norm(_duck(mid_dir).execute(sql).fetchall())


def test_typed_parse_fail_mode_names_a_bad_line(spark, mid_dir):
    with pytest.raises(Exception, match="unparsable people line"):
        people.people_typed_parse(spark, mid_dir, "fail").collect()


def test_word_positions_follow_the_order(spark, mid_dir):
    rows = people.word_count_by_frequency(spark, mid_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["count"], r.word.encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_classifier_accuracy_on_held_out_messages(spark):
    mid_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    model_dir = messages.train_spam_model(spark, mid_dir)
    from pyspark.ml import PipelineModel
    from kiln.operators.classify import score
    held = (messages.messages(spark, mid_dir)
            .filter(F.col("label").isNotNull() & F.col("text").isNotNull() & (F.col("msg_id") % 10 == 0)))
    scored = score(PipelineModel.load(model_dir), held, ["msg_id", "label"])
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double"))
                       .alias("acc")).first()
    assert stats["n"] >= 500 and stats["acc"] >= 0.85


def test_memberships_sum_to_one(spark, mid_dir):
    sums = clusters.fcm_membership(spark, mid_dir).groupBy("point_id").agg(F.sum("membership").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def _objective(model, training):
    from pyspark.ml.functions import vector_to_array
    lr = model.stages[-1]
    feats = model.stages[1].transform(model.stages[0].transform(training))
    w = [float(x) for x in lr.coefficients.toArray()]
    margin = F.aggregate(F.zip_with(vector_to_array("features"), F.array(*[F.lit(x) for x in w]),
                                    lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    loss = F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0)) - F.col("label") * margin
    mean_loss = feats.select(F.avg(loss)).first()[0]
    return mean_loss + 0.005 * sum(x * x for x in w)


def test_classifier_objective_is_near_its_minimum(spark, mid_dir):
    from kiln.operators.classify import fit_classifier
    training = messages.labelled_messages(spark, mid_dir).filter(~messages.held_out())
    fitted = _objective(fit_classifier(training), training)
    tighter = _objective(fit_classifier(training, max_iter=400), training)
    assert fitted <= 1.02 * tighter


def test_term_hashes_count_tokens_in_known_buckets(spark):
    from kiln.operators.classify import term_hashes
    rows = [(1, "FREE!! a FREE!!"), (2, "星海远征  a"), (3, ""), (4, None)]
    free, star, a, empty = 9547, 6068, 6467, 3372
    hashed = term_hashes(spark.createDataFrame(rows, "msg_id long, text string"))
    assert {(r.msg_id, r.bucket): r.tf for r in hashed.collect()} == {
        (1, free): 2.0, (1, a): 1.0, (2, star): 1.0, (2, empty): 1.0, (2, a): 1.0, (3, empty): 1.0}
    plan = hashed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_fail_mode_stops_whatever_is_read(spark, mid_dir):
    for read in (lambda df: df.count(), lambda df: df.select("name").collect()):
        with pytest.raises(Exception, match="unparsable people line"):
            read(people.people_typed_parse(spark, mid_dir))


def test_approximate_aggregates_stay_within_their_bounds(spark, mid_dir):
    from kiln.plans import games
    ratings = spark.read.parquet(f"{mid_dir}/ratings.parquet")
    exact = {r.item_id: r.n for r in ratings.filter(F.col("item_id").isNotNull()).groupBy("item_id")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in games.approx_distinct_raters_per_game(spark, mid_dir).collect():
        true = exact[r.item_id]
        assert abs(r.raters - true) <= 0.05 * true + 1
        if true <= 100:
            assert r.raters == true
    values = {}
    for r in ratings.filter(F.col("rating").isNotNull()).select("item_id", "rating").collect():
        values.setdefault(r.item_id, []).append(r.rating)
    for r in games.approx_rating_quantiles_per_game(spark, mid_dir).collect():
        vals = sorted(values[r.item_id])
        slack = max(1, int(0.01 * len(vals)))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = q * len(vals)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack + 1
