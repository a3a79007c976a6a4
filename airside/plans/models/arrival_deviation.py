"""Predict a flight's arrival deviation from schedule at take-off time.

Most of the deviation is the departure delay, which is known at take-off. A linear regression models the
remainder, the time gained or lost en route, from schedule slack and the prevailing wind along the route.
Huber loss makes the fit robust to outliers caused by recording errors, such as a landing before take-off.
"""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import known, null_as_zero
from airside.functions.times import MINUTE, timestamp_literal, minutes_between
from airside.plans.flights import (
    arrival_delay_micros,
    departure_delay,
    is_completed,
    is_planned,
    with_route,
)
from airside.plans.models.evaluation import (
    TRAIN_TEST_CUTOFF,
    write_predictions_and_scores,
)
from airside.sources.warehouse import publishing

PREDICTIONS_TABLE = "arrival_prediction"

_L2_REG_PARAM = 0.01
# Spark requires an iteration limit; this one is effectively unbounded, so training runs until convergence.
_MAX_ITERATIONS = 2**31 - 1


def _build_features() -> dict[str, Column]:
    planned_minutes = minutes_between("planed_take_off_time", "planed_landing_time")
    has_route = known("distance_km")
    eastward_sign = F.signum(
        F.sin(F.radians(F.col("destination.longitude") - F.col("origin.longitude")))
    )
    return {
        "planned_minutes": planned_minutes,
        "planned_minutes_on_known_route": null_as_zero(
            F.when(has_route, planned_minutes)
        ),
        "planned_minutes_eastward": null_as_zero(
            F.when(has_route, planned_minutes * eastward_sign)
        ),
        "route_km": null_as_zero("distance_km"),
        "has_route": has_route.cast("double"),
    }


def predict_arrival_deviation(
    flight: DataFrame, airport: DataFrame, cutoff: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Predict the arrival deviation in minutes for planned flights that took off at or after ``cutoff``.

    Trains on flights completed before ``cutoff``. ``baseline_deviation`` is the training set's mean deviation.
    """
    features = _build_features()
    flights = with_route(
        flight.filter(is_planned() & known("actual_take_off_time")), airport, "left"
    ).withColumns(
        {
            **features,
            "actual_deviation": arrival_delay_micros() / MINUTE,
            "departure_delay": departure_delay() / MINUTE,
        }
    )
    end_time = F.greatest("actual_take_off_time", "actual_landing_time")
    train_df = flights.filter(is_completed() & (end_time < timestamp_literal(cutoff)))
    test_df = flights.filter(F.col("actual_take_off_time") >= timestamp_literal(cutoff))

    en_route_delay = F.col("actual_deviation") - F.col("departure_delay")
    (baseline,) = train_df.agg(F.avg("actual_deviation")).first()
    if baseline is None:
        predictions = test_df.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            loss="huber", regParam=_L2_REG_PARAM, maxIter=_MAX_ITERATIONS
        )
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            regression,
        ]
        model = Pipeline(stages=stages).fit(
            train_df.withColumn("label", en_route_delay)
        )
        predictions = model.transform(test_df)
    return predictions.select(
        "code_flight",
        "actual_deviation",
        (F.col("departure_delay") + F.col("prediction")).alias("predicted_deviation"),
        F.lit(baseline).cast("double").alias("baseline_deviation"),
    )


def arrival_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the baseline over landed flights."""
    actual = F.col("actual_deviation")
    return predictions.agg(
        F.count(actual).alias("landed_flights"),
        F.avg(F.abs(F.col("predicted_deviation") - actual)).alias("model_error"),
        F.avg(F.abs(F.col("baseline_deviation") - actual)).alias("baseline_error"),
    )


def run_predict_arrival_deviation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Predict the arrival deviation of recent flights and report the model and baseline errors."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        predictions = predict_arrival_deviation(
            **warehouse.read_all("flight", "airport"), cutoff=cutoff
        )
        write_predictions_and_scores(
            warehouse, PREDICTIONS_TABLE, predictions, arrival_errors
        )
    return warehouse.read(PREDICTIONS_TABLE).drop("baseline_deviation")
