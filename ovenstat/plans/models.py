"""Learned estimates: customer rating, cancellation risk and delivery duration.

Each model is a Spark ML pipeline (feature assembly plus a random
forest) trained on all examples, stored in the dataset's table store for later
scoring, and applied to every example.  Training and scoring are distributed
like any other Spark job; no data is gathered on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenstat.functions.predicates import not_cancelled
from ovenstat.functions.time import whole_seconds
from ovenstat.sources.raw import RawTables
from ovenstat.sources.store import TableStore

SEED = 7
# Forest size: the trees of a level are grown together in one pass over the data.
TREES = 24
DEPTH = 8


def _forest_regressor() -> RandomForestRegressor:
    return RandomForestRegressor(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=SEED)


def _weighted(examples: DataFrame, features: list[str]) -> DataFrame:
    """Equal examples merged into one row with their number as ``weight``.

    Features with few values, such as an hour or a line count, leave far fewer
    rows for the passes of a fit than there are orders.
    """
    return examples.groupBy(*features, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def _fit(examples: DataFrame, features: list[str], estimator) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, estimator]).fit(examples)


def _order_facts(lines: DataFrame) -> DataFrame:
    """Per order: its lines, changed lines and earliest order time."""
    changed = (F.size("exclusion_ids") > 0) | (F.size("extra_ids") > 0)
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(changed).alias("changed_lines"),
        F.min("order_time").alias("first_order_time"),
    )


# Rating ---------------------------------------------------------------------

RATING_FEATURES = ["wait_minutes", "duration_f", "distance_f", "lines_f", "order_hour"]


def rating_examples(lines: DataFrame, runs: DataFrame, kept_ratings: DataFrame) -> DataFrame:
    """Rated orders with a measured, not-cancelled, picked-up run (the first by pickup)."""
    label = kept_ratings.groupBy("order_id").agg(F.avg(F.col("rating").cast("double")).alias("label"))
    measured = runs.where(
        not_cancelled() & F.col("pickup_time").isNotNull() & F.col("distance").isNotNull()
        & F.col("duration").isNotNull()
    )
    first_run = measured.groupBy("order_id").agg(
        F.min_by(
            F.struct("pickup_time", "distance", "duration"),
            F.struct("pickup_time", "runner_id", "distance", "duration"),
        ).alias("r")
    )
    facts = _order_facts(lines)
    ex = label.join(first_run, "order_id").join(facts, "order_id", "left")
    # An order without lines has no order time; -1 marks the missing features.
    missing = F.lit(-1.0)
    return ex.select(
        "order_id",
        "label",
        F.coalesce(whole_seconds("first_order_time", "r.pickup_time") / 60.0, missing).alias("wait_minutes"),
        F.col("r.duration").cast("double").alias("duration_f"),
        F.col("r.distance").cast("double").alias("distance_f"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines_f"),
        F.coalesce(F.hour("first_order_time").cast("double"), missing).alias("order_hour"),
    )


def rating_model(examples: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit, optionally store, and score: ``order_id, predicted_rating`` in [1, 5]."""
    model = _fit(examples, RATING_FEATURES, _forest_regressor())
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(examples)
    return scored.select("order_id", F.least(F.lit(5.0), F.greatest(F.lit(1.0), "prediction")).alias("predicted_rating"))


# Cancellation -----------------------------------------------------------------

RISK_FEATURES = ["lines_f", "changed_f", "order_hour", "order_weekday"]


def cancellation_examples(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Orders with lines and runs; label 1 when any run was cancelled."""
    label = runs.groupBy("order_id").agg(F.max(F.when(not_cancelled(), 0).otherwise(1)).cast("double").alias("label"))
    facts = _order_facts(lines)
    ex = facts.join(label, "order_id")
    return ex.select(
        "order_id",
        "label",
        F.col("lines").cast("double").alias("lines_f"),
        F.col("changed_lines").cast("double").alias("changed_f"),
        F.hour("first_order_time").cast("double").alias("order_hour"),
        F.dayofweek("first_order_time").cast("double").alias("order_weekday"),
    )


def cancellation_risk(examples: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit, optionally store, and score: ``order_id, risk`` (probability of cancellation).

    Without any cancelled order to learn from, every risk is 0.
    """
    # A merged row stands for many orders, so no tree may leave it out by chance.
    forest = RandomForestClassifier(
        labelCol="label", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, seed=SEED, bootstrap=False
    )
    model = _fit(_weighted(examples, RISK_FEATURES), RISK_FEATURES, forest)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(examples)
    risk = vector_to_array("probability")[1] if model.stages[-1].numClasses > 1 else F.lit(0.0)
    return scored.select("order_id", risk.alias("risk"))


# Duration -----------------------------------------------------------------------

DURATION_FEATURES = ["distance_f", "pickup_hour"]


def duration_examples(runs: DataFrame) -> DataFrame:
    """Runs rows with a distance, a pickup and a positive duration (repeats kept)."""
    ex = runs.where(F.col("distance").isNotNull() & F.col("pickup_time").isNotNull() & (F.col("duration") > 0))
    return ex.select(
        "order_id",
        "runner_id",
        F.col("duration").cast("double").alias("label"),
        F.col("distance").cast("double").alias("distance_f"),
        F.hour("pickup_time").cast("double").alias("pickup_hour"),
    )


def duration_estimate(examples: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit, optionally store, and score: ``order_id, runner_id, predicted_duration`` (never negative)."""
    model = _fit(examples, DURATION_FEATURES, _forest_regressor())
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(examples)
    return scored.select("order_id", "runner_id", F.greatest(F.lit(0.0), "prediction").alias("predicted_duration"))


# Jobs -------------------------------------------------------------------------------
#
# Examples are stored first: the passes of a fit and the scoring then read one small
# table instead of joining the raw tables again.

def rating_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    examples = store.replace(rating_examples(t.lines, t.runs, t.kept_ratings), "rating_examples")
    return rating_model(examples, store.model_path("rating_model"))


def cancellation_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    examples = store.replace(cancellation_examples(t.lines, t.runs), "cancellation_examples")
    return cancellation_risk(examples, store.model_path("cancellation_risk"))


def duration_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    examples = store.replace(duration_examples(t.runs), "duration_examples")
    return duration_estimate(examples, store.model_path("duration_estimate"))
