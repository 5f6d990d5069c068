"""Jobs over short text messages with spam labels (``messages``).

Labelled messages whose ``msg_id % 10 != 0`` train the classifier; those with
``msg_id % 10 = 0`` are held out to measure it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import workspace
from kiln.operators import classify
from kiln.tables import read_table



def held_out():
    """Messages kept out of training to measure the classifier."""
    return F.col("msg_id") % 10 == 0


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages", "msg_id", "text", "label")


def labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam (label 1) and normal (label 0) messages with text, unioned; copies all stay."""
    msgs = messages(spark, data_dir).filter(F.col("text").isNotNull())
    spam = msgs.filter(F.col("label") == 1.0).select("msg_id", "text")
    normal = msgs.filter(F.col("label") == 0.0).select("msg_id", "text")
    return classify.labelled_corpus(spam, normal)


def message_term_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message, token counts hashed into 10,000 buckets."""
    return classify.term_hashes(messages(spark, data_dir))


def train_spam_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> str:
    """Fit the spam classifier on the training split and save it; returns the model folder."""
    training = labelled_messages(spark, data_dir).filter(~held_out())
    model = classify.fit_classifier(training)
    path = model_dir or workspace.new_run_dir(spark, "models", "spam")
    model.write().save(path)
    workspace.record_newest(spark, "models/spam", path, data_dir.rstrip("/"))
    return path


def saved_spam_model(spark: SparkSession, data_dir: str) -> str:
    """The folder of the model last saved for ``data_dir``, by any session; trains one if there is none."""
    return workspace.newest(spark, "models/spam", data_dir.rstrip("/")) or train_spam_model(spark, data_dir)


def spam_classifier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the classifier; the result is its non-zero coefficients per bucket."""
    path = train_spam_model(spark, data_dir)
    return classify.coefficients(PipelineModel.load(path))


def spam_classifier_predict(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score unlabelled messages with a saved classifier (trained first when none is given)."""
    model = PipelineModel.load(model_dir or saved_spam_model(spark, data_dir))
    unlabelled = messages(spark, data_dir).filter(F.col("label").isNull() & F.col("text").isNotNull())
    return classify.score(model, unlabelled, ["msg_id"])


def spam_filter_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save, then write a label and a prediction for every message with text."""
    model = PipelineModel.load(train_spam_model(spark, data_dir))
    with_text = messages(spark, data_dir).filter(F.col("text").isNotNull())
    scored = classify.score(model, with_text, ["msg_id", "label"]).select("msg_id", "label", "prediction")
    return workspace.publish(scored, "spam_predictions")


def spam_filter_tuning(spark: SparkSession, data_dir: str, penalties: tuple[float, ...] = (0.001, 0.01, 0.1)) -> DataFrame:
    """Compare penalties by cross-validation, then train on all labelled messages with the best and save that model.

    The best has the lowest ``log_loss``; of equals, the greatest penalty.
    """
    labelled = labelled_messages(spark, data_dir)
    results = classify.cross_validate(labelled, penalties).collect()
    best = min(results, key=lambda r: (r["log_loss"], -r["penalty"]), default=None)
    if best is not None:
        path = workspace.new_run_dir(spark, "models", "spam-tuned")
        classify.fit_classifier(labelled, reg=best["penalty"]).write().save(path)
        workspace.record_newest(spark, "models/spam-tuned", path, data_dir.rstrip("/"))
    return spark.createDataFrame([(*row, row is best) for row in results],
                                 "penalty double, n long, log_loss double, accuracy double, chosen boolean")


LABELLED_MESSAGES_SQL = """
SELECT msg_id, text, 1.0::DOUBLE AS label FROM messages WHERE label = 1.0 AND text IS NOT NULL
UNION ALL
SELECT msg_id, text, 0.0::DOUBLE AS label FROM messages WHERE label = 0.0 AND text IS NOT NULL
"""
