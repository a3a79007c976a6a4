"""Storage layouts let lookups, updates, reports and joins skip irrelevant data without changing results."""

import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.jobs import all_jobs
from airside.operators import keyed
from airside.operators.keyed import DELETED, filter_by_batch_keys
from airside.plans.loading.storing import run_store_tables
from airside.sources import layouts, warehouse
from airside.sources.changes import insert_if_absent, update_by_key
from airside.sources.tables import conform_schema, create_literal_df, export_table
from airside.sources.warehouse import Warehouse, publishing, read_table
from airside.streaming.operations import ticket_stream
from airside.streaming.wiring import Wiring
from tests.support.metering import metered
from tests.support.tables import (
    NOON,
    assert_same_rows,
    at,
    run_reference_sql,
    collect_dicts,
    table,
    collect_tuples,
    write_test_tables,
)

FLIGHT_COUNT = 240_000
SAMPLED_FLIGHT_CODES = [
    0,
    *random.Random(0).sample(range(1, FLIGHT_COUNT - 1), 18),
    FLIGHT_COUNT - 1,
]


def generate_flights(spark, months: int = 1) -> DataFrame:
    """Generate unsorted flights whose code ranges overlap across months."""
    code = F.col("id") * 7_919 % FLIGHT_COUNT
    take_off_time = F.make_timestamp(
        F.lit(2026), (code % months + 1).cast("int"), *map(F.lit, (9, 0, 0, 0))
    )
    columns = {
        "code_flight": code,
        "employee_id": F.lit(1),
        "actual_take_off_time": take_off_time,
    }
    return conform_schema(
        spark.range(FLIGHT_COUNT, numPartitions=1).withColumns(columns), "flight"
    )


def get_months_by_partition(df: DataFrame) -> dict[str, set[str]]:
    files_by_month = {}
    for path in df.inputFiles():
        files_by_month.setdefault(
            Path(path).parent.name.removeprefix("month="), set()
        ).add(path)
    return files_by_month


@pytest.fixture(scope="module")
def stored_dir(spark, awkward_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("it's stored"))
    run_store_tables(spark, awkward_dir, warehouse_dir, buckets=3)
    return warehouse_dir


@pytest.mark.parametrize("listed_keys", [0, 3, 4096])
def test_lookup_returns_same_rows_with_in_list_or_join(spark, monkeypatch, listed_keys):
    monkeypatch.setattr(keyed, "LISTED_KEYS", listed_keys)
    monkeypatch.setattr(keyed, "KEY_RANGES", 2)
    df = create_literal_df(
        spark,
        "id long",
        [[key] for key in (-(2**63), -4, -3, 0, 5, 6, 6, 7, 2**63 - 1, None)],
    )
    batch_df = create_literal_df(
        spark, "id long", [[key] for key in (-(2**63), -3, -3, 6, 8, 2**63 - 1, None)]
    )
    assert sorted(collect_tuples(filter_by_batch_keys(df, batch_df, "id"))) == [
        (-(2**63),),
        (-3,),
        (6,),
        (6,),
        (2**63 - 1,),
    ]
    assert (
        collect_tuples(filter_by_batch_keys(df, batch_df.filter("id IS NULL"), "id"))
        == []
    )


def test_sparse_update_reads_few_pages_and_writes_only_changed_rows(spark, output_dir):
    with publishing(spark, None, output_dir) as tables:
        tables.replace("flight", generate_flights(spark))
    updates_df = create_literal_df(
        spark,
        "code_flight long, strip_landing_id long",
        [(code, 7) for code in SAMPLED_FLIGHT_CODES],
    )
    with metered(spark) as meter, publishing(spark, None, output_dir) as tables:
        update_by_key(tables, "flight", updates_df)
    assert (
        0
        < meter.read("flight")
        <= len(SAMPLED_FLIGHT_CODES) * layouts.PAGE_ROWS
        < FLIGHT_COUNT / 20
    )
    assert meter.written == len(SAMPLED_FLIGHT_CODES)
    changed_df = tables.read("flight").filter("strip_landing_id = 7")
    assert sorted(
        code for (code,) in collect_tuples(changed_df, "code_flight")
    ) == sorted(SAMPLED_FLIGHT_CODES)


@pytest.mark.parametrize(
    ("keys", "longest_list"), [(1_000, keyed.MAX_IN_LIST_SIZE), (keyed.KEY_RANGES, 10)]
)
def test_sparse_lookup_reads_at_most_one_page_per_key(spark, keys, longest_list):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", str(longest_list))
    lookup_df = layouts.materialize_for_lookup(session.range(2_000_000), "id")
    batch_df = create_literal_df(
        session,
        "id long",
        [[key] for key in random.Random(0).sample(range(2_000_000), keys)],
    )
    with metered(session) as meter:
        assert filter_by_batch_keys(lookup_df, batch_df, "id").count() == keys
    assert keys < meter.read("by_id") <= keys * layouts.PAGE_ROWS


def test_bloom_filters_skip_appended_files_with_overlapping_key_ranges(
    spark, output_dir
):
    with publishing(spark, None, output_dir) as tables:
        for remainder in range(8):
            tables.append(
                "flight_ticket",
                spark.range(remainder, FLIGHT_COUNT, 10, numPartitions=1).toDF(
                    "ticket_code"
                ),
            )
    codes = [code - code % 10 + 9 for code in SAMPLED_FLIGHT_CODES] + [120_003]
    with metered(spark) as meter, publishing(spark, None, output_dir) as tables:
        insert_if_absent(
            tables,
            "flight_ticket",
            create_literal_df(spark, "ticket_code long", [[code] for code in codes]),
        )
    # With only the page index, the scan would read one page per code from each of the eight files.
    assert 0 < meter.read("flight_ticket") <= len(codes) * layouts.PAGE_ROWS
    assert tables.read("flight_ticket").count() == FLIGHT_COUNT * 8 // 10 + len(
        SAMPLED_FLIGHT_CODES
    )


def test_ticket_stream_micro_batch_skips_most_of_unsorted_export(
    spark, tmp_path, output_dir
):
    context = Wiring(
        spark, str(tmp_path / "inbox"), str(tmp_path / "export"), output_dir
    )
    export_table(generate_flights(spark), context.data_dir, "flight")
    with publishing(spark, context.data_dir, output_dir) as tables:
        tables.replace(
            "flight_ticket",
            spark.range(0, FLIGHT_COUNT, 2, numPartitions=1).toDF("ticket_code"),
        )
    bookings = [
        {"line_id": code, "ticket_code": code, "code_flight": code + 1}
        for code in SAMPLED_FLIGHT_CODES
    ]
    write_test_tables(tmp_path / "inbox" / "booking", {"booking": bookings}, others=())

    stream = ticket_stream(context).trigger(availableNow=True)
    with metered(spark) as meter:
        stream.start().awaitTermination()
    assert meter.read("flight") == 0
    assert 0 < meter.read("by_code_flight") < FLIGHT_COUNT / 20
    assert 0 < meter.read("flight_ticket") < FLIGHT_COUNT / 20
    expected = {
        code: "loaded" if code % 2 else "exists" for code in SAMPLED_FLIGHT_CODES
    } | {FLIGHT_COUNT - 1: "unknown_flight"}
    assert (
        dict(
            collect_tuples(
                context.tables().read("ticket_line_journal"), "line_id", "outcome"
            )
        )
        == expected
    )


def test_upsert_compaction_rewrites_only_affected_month_partitions(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(warehouse, "UPSERTS_BEFORE_MERGE", 1)
    pending_flights = [{"code_flight": -code, "employee_id": 1} for code in (1, 2, 3)]
    tables = Warehouse(spark, output_dir)
    tables.replace(
        "flight",
        generate_flights(spark, months=3).union(
            table(spark, "flight", *pending_flights)
        ),
    )
    files_before = get_months_by_partition(tables.read("flight"))
    with metered(spark) as meter:
        tables.upsert(
            "flight",
            table(spark, "flight", pending_flights[0] | {"actual_take_off_time": NOON}),
        )
        tables.upsert(
            "flight",
            table(spark, "flight", pending_flights[1]).withColumn(DELETED, F.lit(True)),
        )
        tables.publish()

    files_after = get_months_by_partition(tables.read("flight"))
    assert {
        month for month in files_after if files_after[month] != files_before.get(month)
    } == {"0", "202606"}
    assert meter.written < 10
    rewritten_df = tables.read("flight").filter("code_flight < 0")
    assert dict(
        collect_tuples(rewritten_df, "code_flight", "actual_take_off_time")
    ) == {-1: NOON, -3: None}
    assert tables.read("flight").count() == FLIGHT_COUNT + 2
    assert [path[-8:] for path in tables.superseded_folders() if "month=" in path] == [
        "/month=0"
    ]


def test_appends_are_not_compacted_into_existing_month_partitions(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(warehouse, "APPENDS_BEFORE_MERGE", 2)
    flights = [
        {"code_flight": days, "actual_take_off_time": at(days=days)}
        for days in (0, 30, 60, 90)
    ]
    tables = Warehouse(spark, output_dir)
    tables.replace("flight", table(spark, "flight", *flights[:3]))
    tables.append("flight", table(spark, "flight", flights[3]))
    assert sorted(
        collect_tuples(tables.read("flight", period=(NOON, NOON)), "code_flight")
    ) == [(0,), (90,)]


def test_job_on_stored_tables_writes_only_changed_rows(
    spark, awkward_dir, awkward, stored_dir, output_dir
):
    decisions = collect_dicts(
        all_jobs()["assign_runways"](spark, stored_dir, output_dir)
    )
    assert_same_rows(decisions, run_reference_sql(awkward_dir, "assign_runways"))
    assigned_count = sum(row["outcome"] == "assigned" for row in decisions)
    for name, inserted_count in (("flight", 0), ("strip_log", assigned_count)):
        assert spark.read.parquet(f"{output_dir}/{name}/*").count() == assigned_count
        assert (
            read_table(spark, output_dir, name).count()
            == len(awkward[name]) + inserted_count
        )


def test_modified_table_is_readable_after_source_export_is_deleted(
    spark, tmp_path, output_dir
):
    export_dir = write_test_tables(
        tmp_path / "export", {"runway": [{"strip_id": 1}]}, others=()
    )
    with publishing(spark, export_dir, None) as temp_tables:
        temp_tables.append("runway", table(spark, "runway", {"strip_id": 2}))
    assert spark.read.parquet(f"{temp_tables.root}/runway/*").count() == 1
    with publishing(spark, temp_tables.root, output_dir) as tables:
        tables.upsert("runway", table(spark, "runway", {"strip_id": 3}))
    shutil.rmtree(export_dir)
    assert sorted(
        collect_tuples(read_table(spark, output_dir, "runway"), "strip_id")
    ) == [(1,), (2,), (3,)]
