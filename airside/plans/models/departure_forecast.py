"""Forecast each airport's daily departures as its recent level times a weekday seasonality factor.

Daily counts per airport are small and noisy, so the network-wide factors are shrunk towards 1 and each
airport's factors towards the network's. The fewer departures there are, the stronger the shrinkage.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import known, null_as_zero
from airside.functions.times import utc_date
from airside.plans.flights import at_known_airports, departures
from airside.plans.models.evaluation import (
    TRAIN_TEST_CUTOFF,
    write_predictions_and_scores,
)
from airside.sources.scratch import materialize
from airside.sources.warehouse import publishing

FORECAST_TABLE = "departure_forecast"
FORECAST_START_DATE = TRAIN_TEST_CUTOFF.date()
HORIZON_DAYS = 14

# Use whole weeks so that every weekday has the same weight.
_LEVEL_WINDOW_DAYS = 4 * 7
# Weekday seasonality uses the full history, with weights that decay exponentially at this half-life.
_HALF_LIFE_WEEKS = 26
# Prior strength: at this many departures per weekday, the observed data and the prior have equal weight.
_PRIOR_DEPARTURES = 200


def _sum_departures_by_weekday() -> Column:
    """Return an aggregate expression that sums ``weighted`` departures into an array by weekday, Monday first."""
    weekday_counts = [
        F.when(F.weekday("day") == weekday, F.col("weighted")) for weekday in range(7)
    ]
    return F.array(*(null_as_zero(F.sum(count)) for count in weekday_counts))


def _compute_weekday_factor(counts_column: str, prior: Column) -> Column:
    """Return the ratio of the forecast day's weekday count to the mean weekday count, shrunk towards ``prior``."""
    weekday_count = null_as_zero(F.get(counts_column, F.weekday("day")))
    mean_count = (
        null_as_zero(F.aggregate(counts_column, F.lit(0.0), lambda acc, x: acc + x)) / 7
    )
    return (weekday_count + _PRIOR_DEPARTURES * prior) / (
        mean_count + _PRIOR_DEPARTURES
    )


def forecast_airport_departures(
    flight: DataFrame,
    airport: DataFrame,
    first_day: date = FORECAST_START_DATE,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecast and actual departures per airport and UTC day, starting at ``first_day``.

    The forecast uses all departures before ``first_day`` and no later ones. ``baseline_departures`` is
    the unweighted daily mean of the preceding four weeks.
    """
    age_days = F.date_diff(F.lit(first_day), "day")
    daily_counts = materialize(
        departures(flight.filter(known("actual_take_off_time")))
        .withColumn("day", utc_date("actual_take_off_time"))
        .filter(age_days > -days)
        .groupBy("airport_id", "day")
        .count()
        .transform(at_known_airports, airport)
    )
    decay_weight = F.pow(0.5, F.floor((age_days - 1) / 7) / _HALF_LIFE_WEEKS)
    train_df = daily_counts.filter(age_days > 0).withColumn(
        "weighted", F.col("count") * decay_weight
    )
    level = (
        F.sum(F.when(age_days <= _LEVEL_WINDOW_DAYS, F.col("count")))
        / _LEVEL_WINDOW_DAYS
    )
    airport_profiles = train_df.groupBy("airport_id").agg(
        level.alias("level"), _sum_departures_by_weekday().alias("own_week")
    )

    horizon_df = airport.select(
        "airport_id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    )
    weekday_factor = _compute_weekday_factor(
        "own_week", prior=_compute_weekday_factor("network_week", prior=F.lit(1.0))
    )
    return (
        horizon_df.withColumn("day", F.date_add(F.lit(first_day), "ahead"))
        .join(airport_profiles, "airport_id", "left")
        .join(daily_counts, ["airport_id", "day"], "left")
        .withColumn("network_week", train_df.agg(_sum_departures_by_weekday()).scalar())
        .select(
            "airport_id",
            F.col("day").alias("forecast_date"),
            null_as_zero("count").alias("actual_departures"),
            (null_as_zero("level") * weekday_factor).alias("forecast_departures"),
            null_as_zero("level").alias("baseline_departures"),
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors of the model and of the baseline."""
    actual = F.col("actual_departures")
    return forecast.agg(
        F.sum(F.pow(F.col("forecast_departures") - actual, 2)).alias("model_error"),
        F.sum(F.pow(F.col("baseline_departures") - actual, 2)).alias("baseline_error"),
    )


def run_forecast_airport_departures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FORECAST_START_DATE,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each airport's daily departures and report the model and baseline errors."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        forecast = forecast_airport_departures(
            warehouse.read("flight"), warehouse.read("airport"), first_day, days
        )
        write_predictions_and_scores(
            warehouse, FORECAST_TABLE, forecast, forecast_errors
        )
    return warehouse.read(FORECAST_TABLE).drop("baseline_departures")
