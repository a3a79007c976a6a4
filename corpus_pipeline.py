"""Turn raw documents into training token ids: filter by language, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last return the ``documents`` columns and drop any others. Texts are never truncated for processing,
and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.llm.corpus import DOCUMENT_COLUMNS, read_documents, resolve_tokenizer_path
from airside.llm.credentials import redact_secrets
from airside.llm.language import drop_unidentified, fit_language_identifier
from airside.llm.mixing import mix_sources
from airside.llm.pieces import DEFAULT_MODEL_FILE, encode_pieces
from airside.llm.simhash import drop_near_duplicates
from airside.llm.transducer import PieceTransducer
from airside.sources.scratch import IterationCheckpointer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``.

    Multiple labels for the same language are tolerated. Use ``identify_languages`` to get the rejection reason.
    A null ``lang`` is filled with the predicted language. If no document is labeled, every text containing
    a letter is kept as ``und``. Duplicate rows are kept or dropped together.
    """
    identified_docs = drop_unidentified(docs, fit_language_identifier(docs))
    return identified_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate group and one copy of any duplicate rows.

    Null ids sort last. Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. All rows are preserved, including duplicates, and null texts stay null."""
    return _recompute_n_chars(redact_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target word count.

    Null and empty texts contribute no words and are dropped. Duplicate rows are counted separately.
    """
    return _recompute_n_chars(mix_sources(docs.select(*DOCUMENT_COLUMNS)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids. Null or empty texts yield none; duplicates get identical ids."""
    transducer = PieceTransducer.from_file(resolve_tokenizer_path(DEFAULT_MODEL_FILE))
    return encode_pieces(docs.select(*DOCUMENT_COLUMNS), transducer, verify=False).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Intermediate results are checkpointed to Parquet. Each checkpoint is deleted once the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, checkpointer.store(docs) if stage_index else docs, sf_dir)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
