"""Select the top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.operators import running
from airside.operators.timeline import scan


def top_n_per_key(
    df: DataFrame, by: Sequence[str], order: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return each key's first ``limit`` rows in ascending ``order``, numbered from 1 in ``rank_col``.

    For a small limit, Spark trims every input partition before the shuffle, so a hot key costs no
    more than any other. Above Spark's window group limit threshold, hot keys are split instead.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = scan(df, by, order, **{rank_col: running.position()})
    return ranked_df.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )
