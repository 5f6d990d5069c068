"""Binary text classification: hashed term counts and logistic regression.

Tokens come from splitting on single spaces with case, punctuation and empty tokens kept.
Features are token counts hashed into ``num_features`` buckets.  The model is logistic
regression with an L2 penalty, no intercept and no feature scaling; its objective is the
mean logistic loss plus ``reg / 2`` times the squared norm of the coefficients.

Tokenising, hashing and the regression are stages of one ``PipelineModel``, so a saved
model scores raw text the same way in batch and in streaming jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.skew import salted_join
from kiln.workspace import write_step

NUM_FEATURES = 10000
TOKENIZE_SQL = "SELECT *, split(text, ' ', -1) AS tokens FROM __THIS__"


def space_tokens(text: str = "text"):
    return F.split(F.col(text), " ", -1)


def term_hashes(messages: DataFrame, key: str = "msg_id", text: str = "text",
                num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per (message, bucket) with the number of its tokens in that bucket."""
    tokens = messages.filter(F.col(text).isNotNull()).select(key, space_tokens(text).alias("tokens"))
    hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features).transform(tokens)
    counts = hashed.select(key, F.unwrap_udt("features").alias("counts"))
    return counts.select(key, F.inline(F.arrays_zip(F.col("counts.indices").alias("bucket"), F.col("counts.values").alias("tf"))))


def labelled_corpus(positive: DataFrame, negative: DataFrame) -> DataFrame:
    """The positive corpus labelled 1.0 and the negative one 0.0, unioned."""
    return (positive.withColumn("label", F.lit(1.0))
            .unionByName(negative.withColumn("label", F.lit(0.0))))


def classifier_pipeline(num_features: int = NUM_FEATURES, reg: float = 0.01, max_iter: int = 100) -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement=TOKENIZE_SQL),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                           elasticNetParam=0.0, fitIntercept=False, standardization=False, threshold=0.5),
    ])


def fit_classifier(training: DataFrame, num_features: int = NUM_FEATURES, reg: float = 0.01,
                   max_iter: int = 100) -> PipelineModel:
    """Fit on rows with ``text`` and ``label`` (1.0 positive, 0.0 negative)."""
    return classifier_pipeline(num_features, reg, max_iter).fit(training.select("text", "label"))


def with_folds(rows: DataFrame, folds: int, key: str = "msg_id", text: str = "text") -> DataFrame:
    """Add ``fold``, from the smallest key among the rows with the same text, so that copies share a fold."""
    first = rows.groupBy(text).agg(F.pmod(F.min(key), F.lit(folds)).cast("int").alias("fold"))
    return salted_join(rows, first, [text], [key])


def cross_validate(labelled: DataFrame, penalties: Sequence[float], folds: int = 5,
                   num_features: int = NUM_FEATURES, at_once: int = 5) -> DataFrame:
    """Score every penalty on rows that its models did not see: ``penalty, n, log_loss, accuracy``.

    The features are worked out once.  Each model is trained on all folds but one and scores that one.
    """
    tokenize, hashing, regression = classifier_pipeline(num_features).getStages()
    rows = hashing.transform(tokenize.transform(with_folds(labelled, folds)))
    features = write_step(rows.select("label", "fold", "features"), "fold-features")

    def held_out_scores(task: tuple[float, int]) -> DataFrame | None:
        penalty, fold = task
        training = features.filter(F.col("fold") != fold)
        if training.isEmpty():
            return None
        model = regression.copy({regression.regParam: float(penalty)}).fit(training)
        return model.transform(features.filter(F.col("fold") == fold)).select(
            F.lit(float(penalty)).alias("penalty"), "label", vector_to_array("rawPrediction")[1].alias("margin"))

    # Fits are jobs of many short steps, so several run side by side.
    with ThreadPoolExecutor(at_once) as pool:
        tasks = [(penalty, fold) for penalty in penalties for fold in range(folds)]
        scored = [s for s in pool.map(inheritable_thread_target(labelled.sparkSession)(held_out_scores), tasks) if s is not None]
    if not scored:
        return labelled.sparkSession.createDataFrame([], "penalty double, n long, log_loss double, accuracy double")
    margin, label = F.col("margin"), F.col("label")
    loss = F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0)) - label * margin
    right = ((margin > 0) == (label == 1.0)).cast("double")
    return reduce(DataFrame.unionByName, scored).groupBy("penalty").agg(
        F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"), F.avg(right).alias("accuracy"))


def coefficients(model: PipelineModel) -> DataFrame:
    """The model's non-zero coefficients as ``bucket, coefficient`` rows (at most one per bucket)."""
    spark = SparkSession.getActiveSession()
    values = model.stages[-1].coefficients.toArray()
    rows = [(int(i), float(v)) for i, v in enumerate(values) if v != 0.0]
    return spark.createDataFrame(rows, "bucket int, coefficient double")


def score(model: PipelineModel, messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the spam ``probability`` and the 0/1 ``prediction``."""
    scored = model.transform(messages)
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("double").alias("prediction"))
