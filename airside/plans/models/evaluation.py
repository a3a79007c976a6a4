"""Evaluate predictions on the holdout period after the train/test cutoff."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.operators import running
from airside.operators.timeline import scan_table
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse

TRAIN_TEST_CUTOFF = datetime(2026, 12, 21, tzinfo=UTC)

_log = logging.getLogger(__name__)


def area_under_roc(rows: DataFrame, label: str, score: str) -> DataFrame:
    """Return one row with the exact ``area_under_roc``, counting ties as half; null unless both classes occur."""
    counts_by_score = rows.groupBy(score).agg(
        F.count_if(label).alias("positives"),
        F.count_if(~F.col(label)).alias("negatives"),
    )
    cumulative_counts = scan_table(
        materialize(counts_by_score),
        [score],
        negatives_so_far=running.total("negatives"),
    )
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("negatives_so_far") - F.col("negatives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative_counts.agg(
        F.try_divide(concordant_pairs, total_pairs).alias("area_under_roc")
    )


def write_predictions_and_scores(
    warehouse: Warehouse,
    table_name: str,
    predictions: DataFrame,
    score: Callable[[DataFrame], DataFrame],
) -> None:
    """Write predictions to ``table_name`` and one row of metrics to ``<table_name>_scores``, then log the metrics."""
    warehouse.replace(table_name, predictions)
    warehouse.replace(f"{table_name}_scores", score(warehouse.read(table_name)))
    _log.info(
        "%s: %s", table_name, warehouse.read(f"{table_name}_scores").first().asDict()
    )
