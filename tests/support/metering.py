"""Collect read and write row counts for a block of code from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class RowMetrics:
    """Counts of the rows written by all tasks and the rows scanned from each table."""

    written: int = 0
    _locations: dict[int, str] = field(default_factory=dict)
    _totals: Counter = field(default_factory=Counter)

    def read(self, table: str) -> int:
        """Return the number of rows read from a table's directories or its Parquet export."""
        patterns = (f"/{table}/", f"/{table}.parquet", f"/{table}]")
        return sum(
            self._totals[id_]
            for id_, path in self._locations.items()
            if any(map(path.__contains__, patterns))
        )

    def take(self, event: dict) -> None:
        if "sparkPlanInfo" in event:
            self._note_scans(event["sparkPlanInfo"])
        if "Task Metrics" in event:
            self.written += event["Task Metrics"]["Output Metrics"]["Records Written"]
            for metric in event["Task Info"]["Accumulables"]:
                if metric.get("Name") == "number of output rows":
                    self._totals[metric["ID"]] += int(metric["Update"])

    def _note_scans(self, node: dict) -> None:
        for metric in node["metrics"]:
            if (
                "Location" in node["metadata"]
                and metric["name"] == "number of output rows"
            ):
                self._locations[metric["accumulatorId"]] = node["metadata"]["Location"]
        for child in node["children"]:
            self._note_scans(child)


@contextmanager
def metered(spark: SparkSession) -> Iterator[RowMetrics]:
    """Capture Spark events for the enclosed block only. The yielded metrics are populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = RowMetrics()
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, log_conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_text().splitlines():
            metrics.take(json.loads(line))
