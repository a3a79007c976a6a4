"""Corpus jobs. Each job applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.llm import clustering
from airside.llm.alignment import DEFAULT_TOKENIZER_FILES, align_tokens
from airside.llm.corpus import (
    in_fold,
    read_documents,
    read_embeddings,
    read_pages,
    read_toxicity_labels,
    resolve_tokenizer_path,
)
from airside.llm.credentials import STRONG_PATTERNS, find_secrets
from airside.llm.language import fit_language_identifier, identify_languages
from airside.llm.likelihood import score_likelihood
from airside.llm.mixing import allocate_words, with_size_and_shuffle_key
from airside.llm.multiset_hash import fingerprint_to_hex, with_fingerprints
from airside.llm.pieces import DEFAULT_MODEL_FILE, encode_pieces
from airside.llm.quality import BASE_RULES, RATIO_METRICS, apply_quality_rules
from airside.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, group_near_duplicates
from airside.llm.spelling import load_tokenizer
from airside.llm.token_counts import (
    DEFAULT_RANK_FILE,
    BytePairTokenizer,
    TokenLedger,
    count_tokens,
)
from airside.llm.token_links import score_links
from airside.llm.toxicity import fit_toxicity_model, score_toxicity
from airside.llm.transducer import PieceTransducer
from airside.llm.web_archive import WebArchive
from airside.sources.scratch import materialize, create_scratch_folder


def run_source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each document's word allocation under the default source mix, with its source's size and target."""
    sizes_df = with_size_and_shuffle_key(read_documents(spark, data_dir), seed).select(
        "doc_id", "source", "size", "shuffle_key"
    )
    return allocate_words(materialize(sizes_df)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def run_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id among its near duplicates."""
    groups_df = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def run_token_totals(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    batch_id: str | None = None,
    ranks_path: str | None = None,
) -> DataFrame:
    """Upsert the documents' token counts into a token ledger and return its totals.

    Commits are idempotent per ``batch_id``, which defaults to ``data_dir``.
    Without ``ledger_dir``, this is a dry run against an empty ledger.
    """
    tokenizer = BytePairTokenizer.from_file(
        ranks_path or resolve_tokenizer_path(DEFAULT_RANK_FILE)
    )
    ledger = TokenLedger(spark, ledger_dir or create_scratch_folder(spark))
    ledger.commit(
        batch_id or data_dir, count_tokens(read_documents(spark, data_dir), tokenizer)
    )
    return ledger.totals()


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and pass/fail result under the default quality rules.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of the other rules.
    """
    quality_df = apply_quality_rules(read_documents(spark, data_dir))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, base_failed, "kept", "failed_rules", *RATIO_METRICS
    )


def run_sentence_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    transducer = PieceTransducer.from_file(
        model_path or resolve_tokenizer_path(DEFAULT_MODEL_FILE)
    )
    return encode_pieces(
        read_documents(spark, data_dir).select("doc_id", "text"), transducer
    ).drop("text")


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint in hex. Fingerprints do not depend on paragraph order."""
    fingerprints_df = with_fingerprints(read_documents(spark, data_dir))
    return fingerprints_df.select(
        "doc_id", fingerprint_to_hex(F.col("fingerprint")).alias("fingerprint")
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, without exposing the secret values.

    Strong matches are also counted by kind and hashed into ``base_sha256``, so two scans can be
    compared even if they used different weak patterns.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    strong_kinds = [pattern.name for pattern in STRONG_PATTERNS]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the ``held_out`` fold's labels (1 fold of 5)."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(0, folds=5)
    model = fit_toxicity_model(
        docs, read_toxicity_labels(spark, data_dir).filter(~is_held_out)
    )
    return score_toxicity(
        docs.select("doc_id", is_held_out.alias("held_out"), "text"), model
    ).drop("text")


def run_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with language models trained without the ``held_out`` fold (1 of 5)."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", in_fold(1, folds=5).alias("held_out"), "text"
    )
    return score_likelihood(docs, training=~F.col("held_out"))


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the ``held_out`` fold (1 of 4)."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, folds=4)
    identifier = fit_language_identifier(docs.filter(~is_held_out))
    return identify_languages(
        docs.select("doc_id", is_held_out.alias("held_out"), "text"), identifier
    ).drop("text")


def run_centroid_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = clustering.DEFAULT_CLUSTERS,
    rounds: int = clustering.DEFAULT_ITERATIONS,
    dimensions: int = clustering.DEFAULT_DIMENSIONS,
) -> DataFrame:
    """Return each valid embedding's k-means cluster and squared distance, with per-cluster and total inertia."""
    points_df = materialize(
        clustering.quantize_embeddings(
            read_embeddings(spark, data_dir), dimensions
        ).drop("embedding")
    )
    centroids = clustering.fit_centroids(points_df, clusters, rounds)
    assignments_df = materialize(
        clustering.assign_clusters(points_df, centroids).drop("point")
    )
    summary_df = clustering.describe_clusters(assignments_df, centroids)
    metrics_df = summary_df.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        summary_df.agg(F.sum("inertia")).scalar().alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined_df = assignments_df.join(F.broadcast(metrics_df), "cluster")
    return joined_df.select("vec_id", "cluster", "distance", *metrics_df.columns[1:])


def run_token_alignment(
    spark: SparkSession,
    data_dir: str,
    a_path: str | None = None,
    b_path: str | None = None,
) -> DataFrame:
    """Align two tokenizers' tokens in each document and score the token links by corpus frequency."""
    paths = zip((a_path, b_path), DEFAULT_TOKENIZER_FILES, strict=True)
    tokenizer_a, tokenizer_b = (
        load_tokenizer(path or resolve_tokenizer_path(default))
        for path, default in paths
    )
    count_cols = ("n_a", "n_b", "n_groups")
    aligned_df = align_tokens(
        read_documents(spark, data_dir).select("doc_id", "text"),
        tokenizer_a,
        tokenizer_b,
        (*count_cols, "groups", "links"),
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored_df = score_links(aligned_df.select("doc_id", *count_cols, digest, "links"))
    return scored_df.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def run_archived_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Add the pages to a web archive, then read back all records for their URLs through its index.

    Without ``archive_dir``, this is a dry run against an empty archive.
    """
    pages_df = read_pages(spark, data_dir)
    archive = WebArchive(spark, archive_dir or create_scratch_folder(spark))
    archive.add(pages_df, min_revisit_bytes=min_revisit_bytes)
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    return archive.read(archive.find(pages_df)).select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )
