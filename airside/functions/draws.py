"""Deterministic per-row random values, independent of partitioning and task retries."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from airside.functions.columns import ColumnOrName
from airside.functions.times import DAY, timestamp_literal, add_micros

_MILLION = 1_000_000


class SeededRandom:
    """Hash-based random value generator for the rows of one table.

    Each value is a hash of the seed, the table name, a label and the row key, so values with different
    labels are independent, and any job with the same row key can reproduce them. Ranges are inclusive.
    """

    def __init__(self, seed: int, table: str, *key: ColumnOrName) -> None:
        self._stream = f"{seed}/{table}"
        self._key = key

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer between ``low`` and ``high``."""
        if high < low:
            raise ValueError(f"cannot draw {label} from {low} to {high}")
        row_hash = F.xxhash64(F.lit(f"{self._stream}/{label}"), *self._key)
        return F.pmod(row_hash, F.lit(high - low + 1)) + low

    def six_places(self, label: str, low: int, high: int) -> Column:
        """Return a random number between ``low`` and ``high`` with at most six decimal places."""
        return self.integer(label, low * _MILLION, high * _MILLION) / _MILLION

    def chance(self, label: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.integer(label, 1, _MILLION) <= round(probability * _MILLION)

    def choice(self, label: str, options: Sequence[str | int]) -> Column:
        """Return a random element of ``options``."""
        return F.element_at(
            F.lit(list(options)), self.integer(label, 1, len(options)).cast("int")
        )

    def time_around(
        self, label: str, base_time: datetime, days_before: int, days_after: int = 0
    ) -> Column:
        """Return a random timestamp from ``days_before`` days before ``base_time`` to ``days_after`` days after it."""
        return add_micros(
            timestamp_literal(base_time),
            self.integer(label, -days_before * DAY, days_after * DAY),
        )

    def date_before(self, label: str, end_date: date, max_days: int) -> Column:
        """Return a random date from 0 to ``max_days`` days before ``end_date``."""
        return F.date_sub(F.lit(end_date), self.integer(label, 0, max_days).cast("int"))
