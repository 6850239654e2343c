"""Batch training of per-feed multipliers on stored outcomes, and scoring with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidewheel.operators.joins import join_lookup_table
from tidewheel.operators.regression import fit_pseudo_huber, fit_least_squares
from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import START_MULTIPLIER
from tidewheel.session import new_scratch_dir
from tidewheel.sinks.outputs import Output
from tidewheel.sinks.versioned import VersionedTable
from tidewheel.sources.tables import OUTCOMES

# Outcomes usable for training. Spark orders NaN above infinity, so NaN labels are excluded too.
IS_VALID_EXAMPLE = "v IS NOT NULL AND abs(actual) < double('inf')"
IS_HELD_OUT = "outcome_id % 5 = 0"
# The robust loss is quadratic for residuals well below this value and linear for larger ones.
HUBER_DELTA = 10.0
# Maximum relative gap between the robust fit's loss and the optimal loss.
TOLERANCE = 1e-4

# Each fit is published as a new version, so running scoring jobs can keep reading an older one.
LEAST_SQUARES_MODEL = VersionedTable(
    "multipliers", "feed_id bigint, n bigint, multiplier double"
)
ROBUST_MODEL = VersionedTable(
    "robust_multipliers", f"{LEAST_SQUARES_MODEL.schema}, loss double"
)
PREDICTIONS = Output(
    "predictions",
    "outcome_id bigint, feed_id bigint, v bigint, actual double, predicted double, baseline double",
)
EVALUATION = Output("evaluation", "n bigint, model_error double, baseline_error double")


def get_valid_examples(outcomes: DataFrame) -> DataFrame:
    """Return the distinct outcomes that have a non-null value and a finite label."""
    return outcomes.where(IS_VALID_EXAMPLE).drop("arrival_ts").distinct()


def fit_least_squares_multipliers(outcomes: DataFrame) -> DataFrame:
    """Return each feed's example count and least-squares multiplier, even if the count is zero."""
    labelled = outcomes.selectExpr(
        "outcome_id", "feed_id", "v", f"IF({IS_VALID_EXAMPLE}, actual, NULL) AS actual"
    )
    fitted = fit_least_squares(
        labelled.distinct(), ["feed_id"], "v", "actual", START_MULTIPLIER
    )
    return fitted.withColumnRenamed("slope", "multiplier")


def robust_multipliers(outcomes: DataFrame) -> DataFrame:
    """Return ``n``, ``multiplier`` and ``loss`` of an outlier-robust pseudo-Huber fit per feed."""
    fitted = fit_pseudo_huber(
        get_valid_examples(outcomes),
        ["feed_id"],
        "v",
        "actual",
        START_MULTIPLIER,
        softness=HUBER_DELTA,
        tolerance=TOLERANCE,
    )
    return fitted.withColumnRenamed("slope", "multiplier")


def predict(
    records: DataFrame, multipliers: DataFrame, output_col: str = "predicted"
) -> DataFrame:
    """Add ``v`` times the feed's multiplier, using the initial multiplier for unknown feeds."""
    joined = join_lookup_table(
        records, multipliers.select("feed_id", "multiplier"), ["feed_id"]
    )
    prediction_expr = f"v * coalesce(multiplier, {START_MULTIPLIER}) AS {output_col}"
    return joined.selectExpr(*records.columns, prediction_expr)


@job
def fit_multipliers(spark: SparkSession, outcomes: str, output: str) -> DataFrame:
    """Store each feed's least-squares multiplier in a parameter table."""
    return LEAST_SQUARES_MODEL.replace(
        fit_least_squares_multipliers(OUTCOMES.read(spark, outcomes)), output
    )


@query
def fit_feed_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's example count and least-squares multiplier."""
    return fit_multipliers(spark, OUTCOMES.path(data_dir), new_scratch_dir(spark))


@query
def robust_multiplier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's outlier-robust multiplier and its loss."""
    return robust_multipliers(OUTCOMES.load(spark, data_dir))


@job
def train_model(spark: SparkSession, outcomes: str, output: str) -> DataFrame:
    """Fit the robust model and a least-squares baseline on the training set, and publish both."""
    train_df = OUTCOMES.read(spark, outcomes).where(f"NOT ({IS_HELD_OUT})")
    LEAST_SQUARES_MODEL.replace(fit_least_squares_multipliers(train_df), output)
    return ROBUST_MODEL.replace(robust_multipliers(train_df), output)


@job
def evaluate_model(
    spark: SparkSession, outcomes: str, model: str, output: str
) -> DataFrame:
    """Score the holdout set with both ``train_model`` models and report mean absolute errors."""
    holdout_df = get_valid_examples(OUTCOMES.read(spark, outcomes).where(IS_HELD_OUT))
    scored = predict(holdout_df, ROBUST_MODEL.read(spark, model))
    with_baseline = predict(scored, LEAST_SQUARES_MODEL.read(spark, model), "baseline")
    predictions = PREDICTIONS.replace(with_baseline, output)
    metrics = predictions.agg(
        expr("count(*) AS n"),
        expr("avg(abs(predicted - actual)) AS model_error"),
        expr("avg(abs(baseline - actual)) AS baseline_error"),
    )
    EVALUATION.replace(metrics, output)
    return predictions


@query
def train_publish_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for the holdout set from a model trained on the remaining examples."""
    outcomes_path = OUTCOMES.path(data_dir)
    model_dir = new_scratch_dir(spark)
    train_model(spark, outcomes_path, model_dir)
    return evaluate_model(spark, outcomes_path, model_dir, new_scratch_dir(spark)).drop(
        "baseline"
    )
