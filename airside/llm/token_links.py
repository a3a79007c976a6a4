"""Token mappings between two vocabularies, counted from the ``links`` of an aligned corpus.

The table of id pairs grows with the corpus, so only a bounded number of the most frequent pairs is broadcast.
That broadcast join resolves most links. Only the remaining links are shuffled, so the shuffle join has no hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import null_as_zero
from airside.llm.columns import pack_columns, unpack_columns
from airside.llm.units import select_top_frequency_buckets
from airside.sources.scratch import materialize

MAX_COMMON_PAIRS = 2**19

_PAIR_COLUMNS = ["a_id", "b_id"]


def count_links(aligned: DataFrame) -> DataFrame:
    """Count each linked ``a_id`` and ``b_id`` pair in the output of ``align_tokens``, giving a vocabulary mapping.

    ``n_documents`` is the number of rows that link the pair, including duplicate rows. ``is_best`` marks
    the pair with the highest count for its ``a_id``, including ties. Empty input returns no rows.
    """
    counts = materialize(
        aligned.select(F.inline("links"))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("n_documents"))
    )
    max_counts_df = counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    is_best = (F.col("n_documents") == F.col("highest")).alias("is_best")
    return materialize(
        counts.join(max_counts_df, "a_id").select(*counts.columns, is_best)
    )


def score_links(
    aligned: DataFrame,
    counts: DataFrame | None = None,
    common_pairs: int = MAX_COMMON_PAIRS,
) -> DataFrame:
    """Replace each row's ``links`` with the frequency statistics ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is marked ``is_best``, and ``count_sum`` sums ``n_documents`` over
    all links. Pairs missing from ``counts`` contribute to neither. Rows without links get zeros, and duplicate
    rows are scored separately. Existing columns with these three names are overwritten. ``aligned`` is
    evaluated only once.

    Args:
        counts: Output of ``count_links``. Computed from ``aligned`` by default.
        common_pairs: Maximum number of pairs to broadcast. Does not affect the results.
    """
    packed_df = pack_columns(
        aligned, links=F.col("links"), serial=F.monotonically_increasing_id()
    )
    # The surrogate key distinguishes duplicate rows. Materialize it so that it cannot change on a retry.
    packed_df = materialize(
        packed_df.withColumn("row", F.col("row").withField("links", F.lit(0)))
    )
    counts = count_links(packed_df) if counts is None else counts
    common_pairs_df = F.broadcast(
        select_top_frequency_buckets(counts, "n_documents", common_pairs)
    )

    links_df = packed_df.select("serial", F.inline("links"))
    rare_links_df = links_df.join(common_pairs_df, _PAIR_COLUMNS, "left_anti").join(
        counts, _PAIR_COLUMNS, "left"
    )
    metric_weights = {
        "n_links": F.lit(1),
        "n_best": F.col("is_best").cast("int"),
        "count_sum": F.col("n_documents"),
    }
    aggregations = (
        F.sum(F.col("times") * weight).alias(name)
        for name, weight in metric_weights.items()
    )
    totals_df = (
        links_df.join(common_pairs_df, _PAIR_COLUMNS)
        .unionByName(rare_links_df)
        .groupBy("serial")
        .agg(*aggregations)
    )
    scored_df = packed_df.join(totals_df, "serial", "left").withColumns(
        {name: null_as_zero(name) for name in metric_weights}
    )
    return unpack_columns(scored_df, *metric_weights).drop("links")
