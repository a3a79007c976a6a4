"""A two-level index of web archive records, searchable by URL, path, host or domain.

The lower level has one line per record, ``<url key> <time> <JSON>``. The lines are sorted across all
shards and compressed in independently readable blocks. The upper level is a sparse index of each
block's first key, last key and location. A lookup binary searches the sparse index, reads only the blocks
that may contain its keys, and binary searches their lines.

The sparse index grows with the archive, so each shard stores its own part in a footer. The driver holds only
the shards' key ranges: one small row per shuffle partition of each run that appended to the archive.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.batches import map_rows
from airside.llm.url_keys import index_line_prefixes, url_key
from airside.llm.warc_format import MemberLocation, MemberWriter, read_members

BLOCK_BYTES = 2**18

MEMBER_SCHEMA = "filename string, offset long, length long"
# Fields indexed for each record. ``original`` is the location of a revisit record's payload.
CAPTURE_SCHEMA = f"page_id long, url string, record_type string, payload_digest string, {MEMBER_SCHEMA}, original struct<{MEMBER_SCHEMA}>"
SHARD_SCHEMA = f"first string, last string, {MEMBER_SCHEMA}"

# Key bounds are truncated to this length so long URLs cannot bloat the sparse index. Lookup keys are truncated to match.
_BOUND_CHARS = 128
_MEMBER_COLUMNS = list(MemberLocation._fields)


class _IndexEntry(NamedTuple):
    """The ``first`` and ``last`` line prefixes of a block or shard, and the location of the block or shard footer."""

    first: str
    last: str
    filename: str
    offset: int
    length: int


def write_index(
    captures_df: DataFrame, index_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``SHARD_SCHEMA`` rows. Evaluating them writes the index as a side effect, so materialize them only once.

    Lines with the same key can span partitions, so even a URL with a third of all records does not cause skew.

    Args:
        captures_df: The ``CAPTURE_SCHEMA`` columns, ``url_key``, and a 14-digit ``timestamp``. Scanned twice.
    """
    details_json = F.to_json(
        F.struct(*captures_df.drop("url_key", "timestamp").columns)
    )
    lines_df = captures_df.select(
        F.concat_ws(" ", "url_key", "timestamp", details_json).alias("line")
    ).orderBy("line")

    def write_shard(rows: Iterator[tuple]) -> Iterator[_IndexEntry]:
        blocks = _split_into_blocks((line for (line,) in rows), block_bytes)
        if (first_block := next(blocks, None)) is None:
            return
        with MemberWriter(index_dir, ".cdxj.gz") as writer:
            sparse_index = [
                _IndexEntry(
                    block[0][:_BOUND_CHARS],
                    block[-1][:_BOUND_CHARS],
                    *writer.add("".join(block).encode()),
                )
                for block in chain([first_block], blocks)
            ]
            footer_location = writer.add(json.dumps(sparse_index).encode())
        yield _IndexEntry(
            sparse_index[0].first, sparse_index[-1].last, *footer_location
        )

    return map_rows(lines_df, write_shard, SHARD_SCHEMA)


def find_candidate_blocks(
    urls_df: DataFrame, scope: str, shards_df: DataFrame, index_dir: str
) -> DataFrame:
    """Pair each distinct line ``prefix`` needed to look up the URLs with every block that may contain it.

    Args:
        shards_df: Output of ``write_index``, plus a ``run`` column identifying the call that wrote each shard.
    """
    shards_by_run = (
        shards_df.groupBy("run")
        .agg(F.sort_array(F.collect_list(F.struct(*_IndexEntry._fields))))
        .collect()
    )
    broadcast_runs = urls_df.sparkSession.sparkContext.broadcast(
        [[_IndexEntry(*shard) for shard in run] for _, run in shards_by_run]
    )

    def find_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*shard[2:], prefix)
            for (prefix,) in rows
            for run in broadcast_runs.value
            for shard in _find_matching_entries(run, prefix)
        )

    def find_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for data, prefixes in _read_members_with_prefixes(index_dir, rows):
            sparse_index = [_IndexEntry(*entry) for entry in json.loads(data)]
            yield from (
                (*block[2:], prefix)
                for prefix in prefixes
                for block in _find_matching_entries(sparse_index, prefix)
            )

    keys_df = urls_df.select(url_key(F.col("url")).alias("key"))
    prefixes_df = keys_df.select(
        F.explode(index_line_prefixes(F.col("key"), scope)).alias("prefix")
    ).distinct()
    shard_lookups_df = map_rows(
        prefixes_df, find_shards, f"{MEMBER_SCHEMA}, prefix string"
    )
    return map_rows(
        _cluster_by_member(shard_lookups_df),
        find_blocks,
        f"{MEMBER_SCHEMA}, prefix string",
    )


def search_index(
    urls_df: DataFrame, scope: str, shards_df: DataFrame, index_dir: str
) -> DataFrame:
    """Return one ``CAPTURE_SCHEMA`` row per record in the scope of any ``url``. Arguments match ``find_candidate_blocks``."""

    def find_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        for data, prefixes in _read_members_with_prefixes(index_dir, rows):
            lines = data.decode().split("\n")[:-1]
            for prefix in prefixes:
                stop = bisect_right(lines, prefix, key=itemgetter(slice(len(prefix))))
                yield from (
                    (line.split(" ", 2)[2],)
                    for line in lines[bisect_left(lines, prefix) : stop]
                )

    matches_df = map_rows(
        _cluster_by_member(find_candidate_blocks(urls_df, scope, shards_df, index_dir)),
        find_records,
        "details string",
    )
    # Non-exact scopes of different URLs can overlap, so deduplicate their matches.
    matches_df = matches_df if scope == "exact" else matches_df.distinct()
    return matches_df.select(F.inline(F.array(F.from_json("details", CAPTURE_SCHEMA))))


def _split_into_blocks(lines: Iterable[str], block_bytes: int) -> Iterator[list[str]]:
    block, size = [], 0
    for line in lines:
        block.append(f"{line}\n")
        if (size := size + len(line)) >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _find_matching_entries(
    entries: Sequence[_IndexEntry], prefix: str
) -> Sequence[_IndexEntry]:
    """Return the entries that may contain a line with the prefix. ``entries`` must be sorted in ascending order."""
    prefix = prefix[:_BOUND_CHARS]
    start = bisect_left(entries, prefix, key=lambda entry: entry.last)
    return entries[
        start : bisect_right(
            entries, prefix, key=lambda entry: entry.first[: len(prefix)]
        )
    ]


def _cluster_by_member(lookups_df: DataFrame) -> DataFrame:
    """Partition and sort lookups so those for the same member are adjacent. AQE splits skewed partitions."""
    return lookups_df.hint("rebalance", "filename", "offset").sortWithinPartitions(
        *_MEMBER_COLUMNS
    )


def _read_members_with_prefixes(
    index_dir: str, rows: Iterator[tuple]
) -> Iterator[tuple[bytes, Iterator[str]]]:
    for member, lookups in groupby(rows, key=lambda row: MemberLocation(*row[:-1])):
        (data,) = read_members(index_dir, [member])
        yield data, (row[-1] for row in lookups)
