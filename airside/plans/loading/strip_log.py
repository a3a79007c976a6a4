"""Load runway assignments, enriched with each runway's airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_matching_label
from airside.sources.warehouse import publishing, read_tables


def resolve_strip_log_airports(strip_log: DataFrame, runway: DataFrame) -> DataFrame:
    """Replace each assignment's logged airport with its runway's airport, dropping rows with unknown runways.

    ``resolution`` is ``filled`` if the logged value was null, ``kept`` if it matched and ``corrected`` otherwise.
    """
    logged_id = F.col("logged_airport_id")
    resolution = first_matching_label(
        {"filled": logged_id.isNull(), "kept": logged_id == F.col("airport_id")},
        "corrected",
    )
    return (
        strip_log.withColumnRenamed("airport_id", "logged_airport_id")
        .join(runway.select("strip_id", "airport_id"), "strip_id")
        .select(
            "note_number",
            "plane_id",
            "strip_id",
            "airport_id",
            "logged_airport_id",
            resolution.alias("resolution"),
            "planes_number",
            "destination_time",
            "let_go_time",
        )
    )


def run_resolve_strip_log_airports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the runway assignment log, looking up each row's airport from its runway."""
    resolved_df = resolve_strip_log_airports(
        **read_tables(spark, data_dir, "strip_log", "runway")
    )
    with publishing(spark, data_dir, output_dir) as warehouse:
        warehouse.replace("strip_log", resolved_df)
    return resolved_df.drop("planes_number")
