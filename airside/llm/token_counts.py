"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Only new and updated texts are tokenized. A document's previous contribution is looked up in a
narrow delta log and retracted, so a batch needs neither the old texts nor a full recount of the corpus.
"""

import base64
import hashlib
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import null_as_zero
from airside.llm.batches import map_texts
from airside.operators.keyed import union_all
from airside.sources.scratch import materialize, scope
from airside.sources.tables import create_literal_df
from airside.sources.warehouse import Warehouse

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern that the byte-level BPE rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The characters that SPLIT_PATTERN treats as whitespace.
_WHITESPACE_CHAR = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# tiktoken's splitter overflows its stack on about a million consecutive whitespace characters, so long runs bypass it.
_LONG_WHITESPACE_PATTERN = re.compile(
    f"(?<!{_WHITESPACE_CHAR}){_WHITESPACE_CHAR}{{20000,}}"
)

_GROUP_COLUMNS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
_SCHEMAS = {
    "token_totals": _TOTALS_SCHEMA,
    "token_deltas": f"doc_id long, {_TOTALS_SCHEMA}",
    "token_batches": "batch_id string",
}


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE tokenizer. Its ``version`` changes whenever the ranks or the split pattern change."""

    version: str
    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairTokenizer":
        """Load a rank file with one base64-encoded token and its rank per line."""
        contents = Path(path).read_bytes()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, contents.splitlines())
        }
        return cls(
            f"{Path(path).stem}@{hashlib.sha256(contents + SPLIT_PATTERN.encode()).hexdigest()[:8]}",
            ranks,
        )

    def count(self, text: str) -> int:
        """Count tokens, using the same splitting rules at any text length. Special tokens are treated as plain text.

        The split pattern always matches a whitespace run as one chunk, excluding its last character if more
        text follows. Long runs are therefore cut at those same boundaries and encoded as a single chunk.
        """
        total = offset = 0
        for match in _LONG_WHITESPACE_PATTERN.finditer(text):
            end = match.end() - (match.end() < len(text))
            total += len(self._splitting.encode_ordinary(text[offset : match.start()]))
            total += len(self._unsplit.encode_ordinary(text[match.start() : end]))
            offset = end
        return total + len(self._splitting.encode_ordinary(text[offset:]))

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            self.version,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            self.version,
            pat_str="(?s).+",
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def count_tokens(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add ``n_tokens`` (0 for a null or empty text) and ``tokenizer`` (the tokenizer version).

    Texts are never truncated, and duplicate rows get the same result. Empty input returns no rows.
    Existing columns with these two names are overwritten.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch(texts: pa.Array) -> dict:
        return {
            "n_tokens": [
                broadcast_tokenizer.value.count(text) for text in texts.to_pylist()
            ]
        }

    return map_texts(docs, count_batch, "n_tokens long").withColumn(
        "tokenizer", F.lit(tokenizer.version)
    )


@dataclass(frozen=True)
class TokenLedger:
    """Stores token totals, their delta log and the committed batch ids in one folder.

    The three tables are published atomically, so each batch is applied exactly once even if a job fails or is retried.
    """

    spark: SparkSession
    folder: str

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its id has already been committed. Return whether it was applied.

        Args:
            counts: Output of ``count_tokens`` with ``doc_id``, ``source`` and ``lang``, upserted by
                document and tokenizer. Rows with duplicate ids within a batch are all counted.
                Rows with a null id are also counted, but cannot be updated or deleted later.
            deleted: The ``doc_id`` of each document to delete for all tokenizers before ``counts``
                is applied. Unknown and duplicate ids are ignored.
        """
        warehouse = Warehouse(self.spark, self.folder)
        batches_df = self._read(warehouse, "token_batches")
        if not batches_df.filter(F.col("batch_id") == batch_id).isEmpty():
            return False

        log_df = self._read(warehouse, "token_deltas")
        with scope(self.spark):
            upserts_df = (
                log_df.limit(0) if counts is None else materialize(_to_deltas(counts))
            )
            deletes_df = log_df.limit(0) if deleted is None else deleted
            deltas_df = _sum_deltas(
                upserts_df.unionByName(
                    _build_retractions(log_df, upserts_df, deletes_df)
                ),
                "doc_id",
                *_GROUP_COLUMNS,
            )
            warehouse.append("token_deltas", deltas_df.sortWithinPartitions("doc_id"))
            totals_and_deltas = [
                self._read(warehouse, "token_totals"),
                warehouse.last_appended("token_deltas"),
            ]
            warehouse.replace(
                "token_totals",
                _sum_deltas(union_all(totals_and_deltas), *_GROUP_COLUMNS),
            )
            current_batch_df = create_literal_df(
                self.spark, batches_df.schema, [[batch_id]]
            )
            warehouse.replace(
                "token_batches", batches_df.union(current_batch_df).coalesce(1)
            )
            warehouse.publish()
        return True

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty ``source``, ``lang`` and ``tokenizer`` group.

        A null source or language forms its own group. Returns no rows if nothing has been committed.
        """
        return self._read(Warehouse(self.spark, self.folder), "token_totals")

    def compact(self) -> None:
        """Compact the delta log to one entry per document and tokenizer, sorted by ``doc_id`` for file skipping."""
        warehouse = Warehouse(self.spark, self.folder)
        compacted_df = _sum_deltas(
            self._read(warehouse, "token_deltas"), "doc_id", *_GROUP_COLUMNS
        )
        warehouse.replace("token_deltas", compacted_df.orderBy("doc_id"))
        warehouse.publish()

    def _read(self, warehouse: Warehouse, table_name: str) -> DataFrame:
        return (
            warehouse.read(table_name)
            if table_name in warehouse
            else create_literal_df(self.spark, _SCHEMAS[table_name], [])
        )


def _to_deltas(counts: DataFrame) -> DataFrame:
    n_documents = F.lit(1).cast("long").alias("n_documents")
    return counts.select(
        F.col("doc_id").cast("long"),
        *_GROUP_COLUMNS,
        n_documents,
        null_as_zero("n_tokens").cast("long").alias("n_tokens"),
    )


def _build_retractions(
    log_df: DataFrame, upserts_df: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Return the log entries of updated and deleted documents with their counts negated."""
    changed_keys_df = union_all(
        [
            upserts_df.select("doc_id", F.col("tokenizer").alias("version")),
            deleted.select("doc_id"),
        ]
    )
    min_doc_id, max_doc_id = changed_keys_df.agg(
        F.min("doc_id"), F.max("doc_id")
    ).first()
    doc_changes_df = changed_keys_df.groupBy("doc_id").agg(
        F.bool_or(F.isnull("version")).alias("deleted"),
        F.collect_set("version").alias("revised"),
    )
    matched_df = log_df.filter(F.col("doc_id").between(min_doc_id, max_doc_id)).join(
        doc_changes_df, "doc_id"
    )
    stale_df = matched_df.filter(
        F.col("deleted") | F.array_contains("revised", F.col("tokenizer"))
    )
    return stale_df.select(
        "doc_id",
        *_GROUP_COLUMNS,
        *((-F.col(name)).alias(name) for name in ("n_documents", "n_tokens")),
    )


def _sum_deltas(deltas_df: DataFrame, *key_columns: str) -> DataFrame:
    """Sum the deltas per key, dropping keys whose deltas net to zero."""
    sums_df = deltas_df.groupBy(*key_columns).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums_df.filter((F.col("n_documents") != 0) | (F.col("n_tokens") != 0))
