"""Check that table changes are published atomically and that a run deletes only files it created."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airside.operators.keyed import DELETED, filter_by_batch_keys
from airside.sources import scratch, warehouse
from airside.sources.archive import FlightArchive
from airside.sources.changes import append_with_identity
from airside.sources.manifests import ConcurrentChangeError, ManifestStore, Stored
from airside.sources.tables import conform_schema, export_table
from airside.sources.warehouse import Warehouse, publishing, read_table
from tests.support.tables import NOON, table, collect_tuples, write_test_tables


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_test_tables(
        tmp_path / "input",
        {"runway": [{"strip_id": 1, "status": "busy"}], "plane": [{"plane_id": 5}]},
    )


def runways(spark, *statuses: tuple[int, str]):
    return table(
        spark,
        "runway",
        *({"strip_id": strip_id, "status": status} for strip_id, status in statuses),
    )


def read_runway_statuses(spark, directory: str) -> list[tuple]:
    return sorted(
        collect_tuples(read_table(spark, directory, "runway"), "strip_id", "status")
    )


def get_input_paths(df) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_changes_are_isolated_until_published_and_do_not_modify_input(
    spark, data_dir, output_dir
):
    with publishing(spark, data_dir, output_dir) as tables:
        tables.append("runway", runways(spark, (2, "free")))
        assert tables.read("runway").count() == 2
        assert Warehouse(spark, output_dir).find("runway") is None
    assert read_runway_statuses(spark, output_dir) == [(1, "busy"), (2, "free")]
    assert read_runway_statuses(spark, data_dir) == [(1, "busy")]


def test_output_dir_is_complete_input_for_next_job(spark, data_dir, tmp_path):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    with publishing(spark, data_dir, first_dir) as tables:
        tables.replace("runway", runways(spark, (2, "free")))
    with publishing(spark, first_dir, second_dir) as tables:
        tables.append("runway", runways(spark, (3, "free")))
    assert read_runway_statuses(spark, second_dir) == [(2, "free"), (3, "free")]
    assert collect_tuples(read_table(spark, second_dir, "plane"), "plane_id") == [(5,)]


def test_failed_write_publishes_no_tables(spark, data_dir, output_dir):
    with publishing(spark, data_dir, output_dir) as tables:
        tables.replace("runway", runways(spark, (2, "free")))
    tables.replace("runway", runways(spark, (3, "free")))
    tables.replace(
        "broken",
        spark.range(1).select(F.raise_error("disk full").cast("long").alias("value")),
    )
    with pytest.raises(PySparkException):
        tables.publish()
    assert read_runway_statuses(spark, output_dir) == [(2, "free")]
    assert len(Warehouse(spark, output_dir).superseded_folders()) == 1


def test_second_concurrent_writer_fails(spark, data_dir, output_dir):
    first_writer = Warehouse(spark, output_dir, data_dir)
    second_writer = Warehouse(spark, output_dir, data_dir)
    first_writer.publish()
    with pytest.raises(ConcurrentChangeError):
        second_writer.publish()


def test_finds_latest_manifest_for_any_version_count(spark, output_dir):
    manifests = ManifestStore(spark, output_dir)
    assert manifests.latest() == (0, {})
    for version in range(1, 11):
        manifests.publish(version, {"number": version})
        assert manifests.latest() == (version, {"number": version})


def test_upserts_write_deltas_until_compaction(
    spark, data_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(warehouse, "UPSERTS_BEFORE_MERGE", 3)
    tables = Warehouse(spark, output_dir, data_dir)
    steps = [
        (runways(spark, (2, "busy")), [(1, "busy"), (2, "busy")], 1),
        (
            runways(spark, (2, "free"), (3, "busy")),
            [(1, "busy"), (2, "free"), (3, "busy")],
            2,
        ),
        (
            runways(spark, (1, ""), (3, "")).withColumn(DELETED, F.lit(True)),
            [(2, "free")],
            3,
        ),
        (runways(spark, (3, "free")), [(2, "free"), (3, "free")], 4),
        (runways(spark, (2, "busy")), [(2, "busy"), (3, "free")], 1),
    ]
    for changes_df, expected, expected_dir_count in steps:
        tables.upsert("runway", changes_df)
        tables.publish()
        assert read_runway_statuses(spark, output_dir) == expected
        assert (
            len({path.parent for path in get_input_paths(tables.read("runway"))})
            == expected_dir_count
        )


def test_small_writes_and_lookups_avoid_full_table_rewrite_and_scan(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(warehouse, "UPSERTS_BEFORE_MERGE", 2)
    session = spark.newSession()
    for setting in ("spark.sql.adaptive.enabled", "spark.sql.exchange.reuse"):
        session.conf.set(setting, "false")
    tables = Warehouse(session, output_dir)
    tables.replace(
        "flight_ticket", session.range(100_000, numPartitions=10).toDF("ticket_code")
    )
    base_paths = get_input_paths(tables.read("flight_ticket"))
    for code in range(3):
        tables.upsert(
            "flight_ticket",
            table(session, "flight_ticket", {"ticket_code": code, "code_flight": 7}),
        )
        tables.append(
            "flight_ticket",
            table(
                session, "flight_ticket", {"ticket_code": -1 - code, "code_flight": 7}
            ),
        )
    tickets_df = tables.read("flight_ticket")
    assert base_paths < get_input_paths(tickets_df)
    assert collect_tuples(tickets_df.agg(F.count("*"), F.count("code_flight"))) == [
        (100_003, 6)
    ]

    matched_df = filter_by_batch_keys(
        tickets_df, table(session, "flight_ticket", {"ticket_code": 2}), "ticket_code"
    )
    assert matched_df.collect() == [(2, 7)]
    scans = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert (
        sum(
            scans.apply(n).metrics().apply("numOutputRows").value()
            for n in range(scans.size())
        )
        < 11_000
    )


def test_row_appended_after_key_deletion_is_retained(spark, data_dir, output_dir):
    with publishing(spark, data_dir, output_dir) as tables:
        tables.append("runway", runways(spark, (2, "busy")))
        tables.upsert(
            "runway", runways(spark, (2, "")).withColumn(DELETED, F.lit(True))
        )
        tables.append("runway", runways(spark, (2, "free")))
    assert read_runway_statuses(spark, output_dir) == [(1, "busy"), (2, "free")]


def test_generated_ids_continue_from_max_id_across_appends_and_reopens(
    spark, data_dir, output_dir
):
    for explicit_id, expected in ((40, 41), (7, 42)):
        with publishing(spark, data_dir, output_dir) as tables:
            tables.append("runway", runways(spark, (explicit_id, "busy")))
            appended_df = append_with_identity(
                tables, "runway", runways(spark, (0, "free")), order=["status"]
            )
        assert collect_tuples(appended_df, "strip_id") == [(expected,)]
    assert tables.largest_id("passenger") == 0


def test_rows_from_prunes_directories_by_max_id(spark, output_dir):
    tables = Warehouse(spark, output_dir)
    for start_id in (0, 10, 20):
        tables.append("seen", spark.range(start_id, start_id + 10, numPartitions=1))
    recent_df = tables.rows_from("seen", "id", 19)
    assert (recent_df.count(), len(get_input_paths(recent_df))) == (11, 2)
    assert tables.rows_from("seen", "id", 30) is None


def test_max_id_is_tracked_per_column(spark, output_dir):
    with publishing(spark, None, output_dir) as tables:
        tables.append("seen", spark.range(10).selectExpr("id", "id + 100 AS note_id"))
        assert tables.largest_id("seen", "id") == 9
    assert Warehouse(spark, output_dir).largest_id("seen", "note_id") == 109
    legacy_entry = Stored({}, ["seen/a"], largest_ids={"seen/a": 9})
    assert legacy_entry.with_folders(["seen/a", "seen/b"], []).largest_ids == {}


def test_compaction_merges_small_appends_without_rewriting_large_one(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(warehouse, "APPENDS_BEFORE_MERGE", 3)
    with publishing(spark, None, output_dir) as tables:
        tables.append("seen", spark.range(-100_000, 0, numPartitions=1))
    base_paths = get_input_paths(tables.read("seen"))
    for row_id in range(8):
        with publishing(spark, None, output_dir) as tables:
            tables.append("seen", spark.range(row_id, row_id + 1, numPartitions=1))
            assert collect_tuples(tables.last_appended("seen")) == [(row_id,)]
            assert sorted(collect_tuples(tables.rows_from("seen", "id", 0))) == [
                (n,) for n in range(row_id + 1)
            ]
    current_paths = get_input_paths(tables.read("seen"))
    assert base_paths < current_paths
    assert len({path.parent for path in current_paths}) <= 5
    assert tables.read("seen").count() == 100_008


def test_missing_table_raises_unless_created_by_jobs(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "dispatcher_responsibility").count() == 0
    with pytest.raises(FileNotFoundError, match="no table flight"):
        read_table(spark, str(tmp_path), "flight")
    with pytest.raises(FileNotFoundError, match="no folder"):
        read_table(spark, str(tmp_path / "mistyped"), "dispatcher_responsibility")


def test_schema_evolution_adds_nullable_and_default_columns_but_not_required_ones(
    spark, output_dir
):
    export_table(
        table(spark, "plane", {"plane_id": 1}).drop("base_airport_id"),
        output_dir,
        "plane",
    )
    assert collect_tuples(
        read_table(spark, output_dir, "plane"), "plane_id", "base_airport_id"
    ) == [(1, None)]

    log_df = table(spark, "status_log", {"note_id": 1, "status": "in flight"}).select(
        "status", "note_id"
    )
    assert collect_tuples(conform_schema(log_df, "status_log", as_of=NOON)) == [
        (1, None, None, NOON, "in flight")
    ]
    with pytest.raises(ValueError, match="required column status"):
        conform_schema(log_df.drop("status"), "status_log")


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    outer_paths = get_input_paths(scratch.materialize(spark.range(3)))
    with scratch.scope(spark):
        inner_paths = get_input_paths(scratch.materialize(spark.range(3)))
    assert all(path.exists() for path in outer_paths)
    assert inner_paths
    assert not any(path.exists() for path in inner_paths)


def test_checkpointer_keeps_only_latest_successful_iteration(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    stale_paths = get_input_paths(first_df)
    with pytest.raises(PySparkException):
        checkpointer.store(first_df.filter(F.raise_error("stopped").isNull()))
    second_df = checkpointer.store(first_df.select(F.col("id") + 1))
    assert sorted(collect_tuples(second_df)) == [(1,), (2,), (3,)]
    assert stale_paths
    assert not any(path.exists() for path in stale_paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=context
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_rewrite_month_does_not_modify_other_partitions(spark, output_dir):
    def make_flights(*codes_and_months: tuple[int, int | None]):
        rows = [
            {
                "code_flight": code,
                "actual_take_off_time": month and datetime(2026, month, 1, tzinfo=UTC),
            }
            for code, month in codes_and_months
        ]
        return table(spark, "flight", *rows)

    archive = FlightArchive(spark, output_dir)
    assert archive.read().count() == 0
    archive.replace(make_flights((9, 9)))
    archive.replace(make_flights((1, 1), (2, 2)))
    archive.append(make_flights((3, 2), (4, None)))
    paths_before = get_input_paths(archive.read())
    archive.rewrite_month("2026-02", make_flights((5, 2), (6, 1)))

    flight_months = sorted(
        collect_tuples(archive.read(), "code_flight", "flight_month")
    )
    assert flight_months == [(1, "2026-01"), (4, "none"), (5, "2026-02")]
    assert all(
        "2026-02" in str(path)
        for path in paths_before ^ get_input_paths(archive.read())
    )
