"""A large update feed increases the task count rather than the task size, without changing the results."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airside.jobs import all_jobs
from airside.operators.hot_keys import HOT_KEY_ROWS_SETTING
from airside.plans.operations.plane_updates import JOURNAL
from airside.plans.operations.rehearsal import diff_table
from airside.plans.operations.transitions import UPDATES_PER_TASK_SETTING
from airside.sources.layouts import TableLayout
from airside.sources.tables import conform_schema
from tests.support.approaches import FAR, NEAR, make_plane_update
from tests.support.tables import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    write_test_tables,
)

UPDATES, PLANES, UPDATES_PER_TASK = 3000, 200, 250


def write_fleet_scenario(
    data_dir: Path, plane_ids: list[int], fleet_size: int = PLANES
) -> str:
    """Write a synthetic fleet bound for one airport, with one update per ``plane_ids`` entry. The last updates are arrivals."""
    fleet_ids = range(fleet_size)
    route = {"landing_airport_id": 2, "strip_landing_id": 5}
    tables = {
        "airport": [{"airport_id": 2, "coordinates": (10.0, 0.0)}],
        "runway": [{"strip_id": 5, "airport_id": 2, "status": "busy"}],
        "plane": [
            {"plane_id": id_, "coordinates": (0.0, 0.0), "plane_state": "in flight"}
            for id_ in fleet_ids
        ],
        "flight": [{"code_flight": id_, "plane_id": id_, **route} for id_ in fleet_ids],
        "plane_update": [
            make_plane_update(seq, seq, NEAR if seq >= UPDATES - PLANES else FAR)
            | {"plane_id": id_}
            for seq, id_ in enumerate(plane_ids)
        ],
    }
    return write_test_tables(data_dir, tables)


@pytest.fixture(scope="module")
def feeds(tmp_path_factory) -> dict[str, str]:
    """Data directories for an evenly distributed feed and a skewed feed where one plane sends a third of the updates."""
    plane_ids_by_feed = {
        "even": [seq % PLANES for seq in range(UPDATES)],
        "skewed": [seq % PLANES if seq % 3 else 0 for seq in range(UPDATES)],
    }
    return {
        name: write_fleet_scenario(tmp_path_factory.mktemp(name), plane_ids)
        for name, plane_ids in plane_ids_by_feed.items()
    }


@pytest.fixture
def session(spark):
    """A session with far too few shuffle partitions for the feed and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(UPDATES_PER_TASK_SETTING, str(UPDATES_PER_TASK))
    session.conf.set(HOT_KEY_ROWS_SETTING, str(UPDATES_PER_TASK))
    return session


@pytest.fixture
def journaled(monkeypatch) -> list[int]:
    """The number of rows each task writes to the journal, recorded immediately after each write."""
    row_counts = []
    original_write_batch = TableLayout.write_batch

    def write_and_count(layout, df, path):
        original_write_batch(layout, df, path)
        if f"/{JOURNAL.table}/" in path:
            row_counts.extend(
                pq.read_metadata(file).num_rows
                for file in Path(urlparse(path).path).glob("*.parquet")
            )

    monkeypatch.setattr(TableLayout, "write_batch", write_and_count)
    return row_counts


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        ("correct_late_decisions", "skewed"),
        ("apply_plane_updates", "even"),
        ("detect_arrivals", "skewed"),
        ("release_runways", "even"),
        ("operations_cycle", "even"),
    ],
)
def test_updates_per_task_are_bounded(session, feeds, journaled, job, feed):
    rows = collect_dicts(all_jobs()[job](session, feeds[feed]))
    assert rows
    assert_same_rows(rows, run_reference_sql(feeds[feed], job))
    assert sum(journaled) == UPDATES
    assert max(journaled) <= 2 * UPDATES_PER_TASK


@pytest.mark.parametrize("shuffle_partitions", [2, 50])
def test_large_feed_is_shuffled_once(session, feeds, capsys, shuffle_partitions):
    session.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    all_jobs()["plane_update_transitions"](session, feeds["even"]).explain()
    plan = capsys.readouterr().out
    (exchange,) = [
        line
        for line in plan[: plan.index("FileScan")].splitlines()
        if "Exchange" in line
    ]
    assert "REPARTITION_BY_NUM" in exchange


@pytest.mark.parametrize("feed", ["even", "skewed"])
def test_large_feed_is_sorted_once_without_broadcasting_planes(
    session, feeds, capsys, feed
):
    all_jobs()["plane_update_transitions"](session, feeds[feed]).explain()
    sorts = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "- Sort [" in line and "event_time" in line
    ]
    assert len(sorts) == 1


def test_partition_count_accounts_for_planes_without_updates(session, tmp_path):
    fleet_size = 2 * UPDATES
    data_dir = write_fleet_scenario(
        tmp_path, [seq % PLANES for seq in range(UPDATES)], fleet_size
    )
    transitions_df = all_jobs()["plane_update_transitions"](session, data_dir)
    assert (
        transitions_df.rdd.getNumPartitions() * UPDATES_PER_TASK >= UPDATES + fleet_size
    )
    assert_same_rows(
        collect_dicts(transitions_df),
        run_reference_sql(data_dir, "plane_update_transitions"),
    )


def test_dry_run_partitions_updates_like_real_run(session, feeds, journaled):
    changes = collect_dicts(all_jobs()["rehearse_operations"](session, feeds["even"]))
    assert (
        sorted(row["table_name"] for row in changes)
        == ["plane"] * PLANES + ["runway"] + ["status_log"] * PLANES
    )
    assert sum(journaled) == UPDATES
    assert max(journaled) <= 2 * UPDATES_PER_TASK


@pytest.fixture(scope="module")
def large_fleet(tmp_path_factory) -> str:
    """A data directory with twice as many planes as updates, where one plane sends a third of the updates."""
    plane_ids = [seq % PLANES if seq % 3 else 0 for seq in range(UPDATES)]
    return write_fleet_scenario(
        tmp_path_factory.mktemp("large"), plane_ids, 2 * UPDATES
    )


@pytest.mark.parametrize(
    "job", ["release_runways", "detect_arrivals", "operations_cycle"]
)
def test_large_fleet_uses_more_tasks_with_same_results(
    session, large_fleet, journaled, job
):
    rows = collect_dicts(all_jobs()[job](session, large_fleet))
    assert rows
    assert_same_rows(rows, run_reference_sql(large_fleet, job))
    assert sum(journaled) == UPDATES
    assert len(journaled) > 2 * UPDATES / UPDATES_PER_TASK


def test_large_fleet_dry_run_uses_more_tasks_with_same_changes(
    session, large_fleet, journaled
):
    changes = collect_dicts(all_jobs()["rehearse_operations"](session, large_fleet))
    status_log_changes = ["status_log"] * len(
        run_reference_sql(large_fleet, "detect_arrivals")
    )
    assert (
        sorted(row["table_name"] for row in changes)
        == ["plane"] * PLANES + ["runway"] + status_log_changes
    )
    assert sum(journaled) == UPDATES
    assert len(journaled) > 2 * UPDATES / UPDATES_PER_TASK


@pytest.mark.parametrize("stored", [0, UPDATES - PLANES])
def test_large_table_diff_has_bounded_task_size(session, stored):
    def make_status_log(num_rows: int, status: str):
        entries_df = session.range(num_rows).select(
            F.col("id").alias("note_id"), F.lit(status).alias("status")
        )
        return conform_schema(
            entries_df.withColumn("change_time", F.timestamp_seconds("note_id")),
            "status_log",
        )

    changes_df = diff_table(
        "status_log",
        make_status_log(stored, "in flight"),
        make_status_log(UPDATES, "malfunctioning"),
    )
    rows = changes_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(
        (row.row_key, row.change_kind, row.changed_columns) for row in rows
    ) == [
        (id_, "updated", "status") if id_ < stored else (id_, "inserted", None)
        for id_ in range(UPDATES)
    ]
    assert max(Counter(row.task for row in rows).values()) <= 1.25 * UPDATES_PER_TASK
