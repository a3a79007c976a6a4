"""Predict at the start of a mechanical check whether it will find the plane malfunctioning."""

from datetime import datetime
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import known, null_as_zero
from airside.functions.exact import truncating_div
from airside.functions.times import MINUTE, timestamp_literal
from airside.operators import running
from airside.operators.keyed import union_all
from airside.operators.timeline import Timeline
from airside.plans.flights import flight_duration_micros, is_completed
from airside.plans.models.evaluation import (
    TRAIN_TEST_CUTOFF,
    area_under_roc,
    write_predictions_and_scores,
)
from airside.sources.scratch import materialize
from airside.sources.warehouse import publishing
from airside.vocabulary import MALFUNCTIONING

PREDICTIONS_TABLE = "check_prediction"

_FEATURE_COLUMNS = (
    "width",
    "plane_length",
    "height",
    "hours_flown",
    "hours_since_verdict",
    "passes",
    "failures",
)
_L2_REG_PARAM = 0.01
# Tie-break order for equal timestamps: checks sort first, so their features use only strictly earlier events.
_CHECK, _FLIGHT, _VERDICT = range(3)


def _build_event_history(checks: DataFrame, flight: DataFrame) -> DataFrame:
    """Union each plane's checks, flights and check results into events, with ``time`` set to when each became known.

    To prevent label leakage, a result only becomes available once every check that shares its status log
    entry has started.
    """

    def build_event_columns(
        kind: int, event_time: Column, id_column: str
    ) -> list[Column]:
        return [
            F.lit(kind).alias("kind"),
            event_time.alias("time"),
            F.col(id_column).alias("id"),
        ]

    flight_events = flight.filter(known("plane_id") & is_completed()).select(
        "plane_id",
        *build_event_columns(
            _FLIGHT,
            F.greatest("actual_take_off_time", "actual_landing_time"),
            "code_flight",
        ),
        truncating_div(F.greatest(flight_duration_micros(), F.lit(0)), MINUTE).alias(
            "minutes"
        ),
    )
    result_events = (
        checks.groupBy("plane_id", "note_id", F.col("failed").alias("found_fault"))
        .agg(F.max(F.greatest("change_time", "checking_start")).alias("known_at"))
        .select(
            "plane_id",
            *build_event_columns(_VERDICT, F.col("known_at"), "note_id"),
            "found_fault",
        )
    )
    return union_all(
        [
            checks.select(
                "*", *build_event_columns(_CHECK, F.col("checking_start"), "check_id")
            ),
            flight_events,
            result_events,
        ]
    )


def build_check_features(
    mechanical_check: DataFrame,
    status_log: DataFrame,
    plane: DataFrame,
    flight: DataFrame,
) -> DataFrame:
    """Return each check of a known plane with its ``failed`` label and log-scaled features from before its start."""
    labels = status_log.select(
        "note_id", "change_time", (F.col("status") == MALFUNCTIONING).alias("failed")
    )
    plane_sizes = plane.select("plane_id", "width", "plane_length", "height")
    checks = materialize(
        mechanical_check.drop("checking_end")
        .join(labels, "note_id")
        .join(plane_sizes, "plane_id")
    )

    events = _build_event_history(checks, flight)
    timeline = Timeline.of(events, ["plane_id"], ["time", "kind", "id"])
    events = timeline.scan(
        events,
        flown=running.total("minutes"),
        passes=running.count(~F.col("found_fault")),
        failures=running.count("found_fault"),
    )
    events = timeline.scan(
        events,
        flown_at_verdict=running.latest(
            F.when(F.col("kind") == _VERDICT, F.col("flown"))
        ),
    )
    flight_hour_features = {
        "hours_flown": F.col("flown") / 60,
        "hours_since_verdict": (F.col("flown") - null_as_zero("flown_at_verdict")) / 60,
    }
    scaled_features = [
        F.log1p(F.greatest(name, F.lit(0))).alias(name) for name in _FEATURE_COLUMNS
    ]
    features_df = events.filter(F.col("kind") == _CHECK).withColumns(
        flight_hour_features
    )
    return features_df.select(
        "check_id",
        "plane_id",
        "failed",
        "checking_start",
        "change_time",
        *scaled_features,
    )


def predict_check_failure(
    mechanical_check: DataFrame,
    status_log: DataFrame,
    plane: DataFrame,
    flight: DataFrame,
    cutoff: datetime = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Predict the failure probability of each check that starts at or after ``cutoff`` using logistic regression.

    Trains on checks whose start and result both precede ``cutoff``. If the training set is empty or has
    only one class, every check gets the Laplace-smoothed training failure rate.
    """
    checks = materialize(
        build_check_features(mechanical_check, status_log, plane, flight)
    )
    train_df = checks.filter(
        F.greatest("checking_start", "change_time") < timestamp_literal(cutoff)
    )
    test_df = checks.filter(F.col("checking_start") >= timestamp_literal(cutoff))

    num_failures, num_examples = train_df.agg(
        F.count_if("failed"), F.count("*")
    ).first()
    if 0 < num_failures < num_examples:
        stages = [
            VectorAssembler(inputCols=list(_FEATURE_COLUMNS), outputCol="features"),
            LogisticRegression(regParam=_L2_REG_PARAM),
        ]
        model = Pipeline(stages=stages).fit(
            train_df.withColumn("label", F.col("failed").cast("double"))
        )
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((num_failures + 1) / (num_examples + 2))
    return test_df.select(
        "check_id", "plane_id", "failed", probability.alias("failure_probability")
    )


def run_predict_check_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Predict which recent checks will find a malfunction and report the area under the ROC curve."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        tables = warehouse.read_all("mechanical_check", "status_log", "plane", "flight")
        score_fn = partial(area_under_roc, label="failed", score="failure_probability")
        write_predictions_and_scores(
            warehouse,
            PREDICTIONS_TABLE,
            predict_check_failure(**tables, cutoff=cutoff),
            score_fn,
        )
    return warehouse.read(PREDICTIONS_TABLE)
