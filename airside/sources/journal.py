"""Journal of each feed row's processing outcome, which makes reruns and redeliveries idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse

_CHECKSUM_HEADROOM_BITS = 22


def filter_unprocessed_rows(
    warehouse: Warehouse, name: str, feed_df: DataFrame, key_column: str
) -> DataFrame:
    """Return the feed rows whose ``key_column`` value is not yet in the table ``name``.

    Feed keys increase in arrival order, so only the table's most recent directories can contain matches,
    regardless of how much history it has.
    """
    if name not in warehouse and warehouse.find(name) is None:
        return feed_df
    min_key = feed_df.agg(F.min(key_column)).first()[0]
    recent_df = (
        None if min_key is None else warehouse.rows_from(name, key_column, min_key)
    )
    return (
        feed_df
        if recent_df is None
        else materialize(
            feed_df.join(recent_df, key_column, "left_anti").select(*feed_df.columns)
        )
    )


@dataclass(frozen=True)
class Journal:
    """Records all decisions in ``<name>_journal`` and rejected rows in ``<name>_quarantine``.

    Both tables are committed atomically with the tables that the decisions modify, so each feed row is
    applied exactly once, even if the job is interrupted.

    Attributes:
        key: The column that identifies a feed row.
        accepted: The ``outcome`` value that marks a row as accepted.
    """

    name: str
    key: str
    accepted: str

    @property
    def table(self) -> str:
        """The name of the journal table, which holds all decisions."""
        return f"{self.name}_journal"

    @property
    def quarantine(self) -> str:
        """The name of the quarantine table, which holds rejected rows."""
        return f"{self.name}_quarantine"

    def undecided(self, warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
        """Return the feed rows that no previous run or batch has processed."""
        return filter_unprocessed_rows(warehouse, self.table, feed_df, self.key)

    def beyond_mark(self, warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
        """Like ``undecided``, but for very large feeds. The caller must ensure that all of ``feed_df`` gets recorded.

        Stores the maximum key so far as a high-water mark, along with a checksum of the last batch's keys.
        Rows above the mark are new. The journal is scanned only if there are rows at or below the mark and
        they are not an exact replay of the last batch. This avoids a join against history both for a
        cumulative feed and for a delivery of only new rows.
        """
        key_col = F.col(self.key)
        note_key = f"{self.name}_mark"
        high_water_mark, last_checksum = warehouse.notes.get(note_key, (None, None))
        key_hash = F.shiftright(F.xxhash64(key_col), _CHECKSUM_HEADROOM_BITS)
        new_high_water_mark, feed_checksum, overlap_count, overlap_checksum = (
            feed_df.agg(
                F.greatest(F.max(key_col), F.lit(high_water_mark)),
                F.try_sum(key_hash),
                F.count_if(key_col <= high_water_mark),
                F.try_sum(F.when(key_col <= high_water_mark, key_hash)),
            ).first()
        )
        warehouse.notes[note_key] = new_high_water_mark, feed_checksum
        if not overlap_count:
            return feed_df
        is_replay = overlap_checksum is not None and overlap_checksum == last_checksum
        return (
            materialize(feed_df.filter(key_col > high_water_mark))
            if is_replay
            else self.undecided(warehouse, feed_df)
        )

    def record(self, warehouse: Warehouse, decisions_df: DataFrame) -> DataFrame:
        """Append decisions to the journal, quarantine the rejected ones, and return all of them as stored."""
        warehouse.append(self.table, decisions_df)
        stored_df = warehouse.last_appended(self.table)
        warehouse.append(
            self.quarantine, stored_df.filter(F.col("outcome") != self.accepted)
        )
        return stored_df

    def effective(self, decisions_df: DataFrame) -> DataFrame:
        """Return only the accepted decisions."""
        return decisions_df.filter(F.col("outcome") == self.accepted)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the decisions recorded by all runs so far."""
        return warehouse.read(self.table)
