"""Late plane updates produce the same tables as a single run, at a cost independent of history size."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from airside.jobs import all_jobs, load_reference_sql
from airside.plans.operations import corrections, update_history
from airside.plans.operations.corrections import run_correct_late_decisions
from airside.plans.operations.plane_updates import (
    ARRIVALS,
    JOURNAL,
    run_detect_arrivals,
)
from airside.plans.operations.runway_release import RELEASES, run_release_runways
from airside.sources.warehouse import Warehouse
from tests.support import one_at_a_time
from tests.support.approaches import (
    FAR,
    NEAR,
    write_approach_scenario,
    make_plane_update,
)
from tests.support.metering import metered
from tests.support.tables import (
    assert_same_rows,
    at,
    run_reference_sql,
    run_duckdb_query,
    collect_dicts,
    stored,
    table,
    collect_tuples,
    write_test_tables,
)

INSPECTION_DUE_STATE = "ready for mechanic inspection"


def assert_matches_single_run(
    spark, input_tables: dict, data_dir: str, output_dir: str
) -> None:
    warehouse = Warehouse(spark, output_dir)
    planes, arrivals, released_ids = one_at_a_time.update_planes(
        input_tables, order=("event_time", "seq")
    )
    runways = [
        {**row, "status": "free"} if row["strip_id"] in released_ids else row
        for row in input_tables["runway"]
    ]
    assert_same_rows(stored(spark, output_dir, "plane"), planes)
    assert_same_rows(stored(spark, output_dir, "runway"), runways)
    assert_same_rows(
        collect_dicts(RELEASES.standing(warehouse)),
        run_reference_sql(data_dir, "release_runways"),
    )

    active_arrivals = collect_dicts(ARRIVALS.standing(warehouse))
    assert sorted(row["seq"] for row in active_arrivals) == sorted(arrivals)
    new_log_rows = [
        {name: row[name] for name in input_tables["status_log"][0]}
        for row in active_arrivals
    ]
    assert_same_rows(
        stored(spark, output_dir, "status_log"),
        input_tables["status_log"] + new_log_rows,
    )

    progress = stored(spark, output_dir, "plane_progress")
    expected = [
        row
        for row in run_reference_sql(data_dir, "apply_plane_updates")
        if row["updates_applied"]
    ]
    columns = ("plane_id", "updates_applied", "last_event_time")
    assert_same_rows(
        *(
            [{name: row[name] for name in columns} for row in rows]
            for rows in (progress, expected)
        )
    )
    assert sum(row["arrivals"] for row in progress) == len(arrivals)


@pytest.mark.parametrize(("session", "parts"), [("spark", 4), ("splitting_spark", 2)])
def test_out_of_order_batches_match_single_run(
    request, session, parts, awkward, awkward_dir, tmp_path, output_dir
):
    spark = request.getfixturevalue(session)
    updates = awkward["plane_update"]
    shuffled = random.Random(parts).sample(updates, len(updates))
    for part in range(parts):
        data_dir = write_test_tables(
            tmp_path / str(part), awkward | {"plane_update": shuffled[part::parts]}
        )
        job = run_release_runways if part in (0, parts - 1) else run_detect_arrivals
        job(spark, data_dir, output_dir)
    assert_matches_single_run(spark, awkward, awkward_dir, output_dir)
    assert {row["action"] for row in stored(spark, output_dir, RELEASES.table)} == {
        "added",
        "withdrawn",
    }


def test_late_update_cost_scales_with_lateness_not_history_size(spark, tmp_path):
    def measure_io(hours_of_history: int, hours_late: int) -> tuple[int, int, int]:
        run_dir = tmp_path / f"{hours_of_history}-{hours_late}"
        history = [
            make_plane_update(
                minutes,
                minutes,
                *((NEAR, None) if minutes % 20 else (FAR, "in flight")),
            )
            for minutes in range(-60 * hours_of_history, 0, 10)
        ]
        run_release_runways(
            spark, write_approach_scenario(run_dir / "history", *history), str(run_dir)
        )
        data_dir = write_approach_scenario(
            run_dir / "grown", *history, make_plane_update(1, 5 - 60 * hours_late, NEAR)
        )
        with metered(spark) as meter:
            releases = run_release_runways(spark, data_dir, str(run_dir))
        assert releases.count() == len(history) // 2
        return meter.written, meter.read(JOURNAL.table), len(history)

    (
        (short_history_writes, _, _),
        (long_history_writes, rows_read, history_size),
        (very_late_writes, _, _),
    ) = (measure_io(30, 2), measure_io(6_000, 2), measure_io(30, 20))
    assert short_history_writes == long_history_writes < 40 < very_late_writes
    assert rows_read < history_size / 4


def test_very_late_update_skips_history_of_other_planes(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(update_history, "NAMED_PLANES", 1)
    planes = [
        {"plane_id": id_, "coordinates": (0.0, 0.0), "plane_state": "in flight"}
        for id_ in (1, 2)
    ]
    other_plane_updates = [
        make_plane_update(minutes, minutes, FAR) | {"plane_id": 2}
        for minutes in range(-200_000, 0, 10)
    ]
    late_updates = [
        make_plane_update(1, -300_100, NEAR),
        make_plane_update(2, -95, FAR, INSPECTION_DUE_STATE) | {"plane_id": 2},
    ]
    for batch_id, batch in enumerate(
        [
            [make_plane_update(-300_000, -300_000, NEAR)],
            other_plane_updates,
            late_updates,
        ]
    ):
        data_dir = write_approach_scenario(tmp_path / str(batch_id), *batch)
        write_test_tables(Path(data_dir), {"plane": planes}, others=())
        with metered(spark) as meter:
            arrivals = run_detect_arrivals(spark, data_dir, output_dir)
    assert 0 < meter.read(JOURNAL.table) < len(other_plane_updates) / 10
    assert collect_tuples(arrivals, "seq") == [(1,)]
    assert [row["plane_state"] for row in stored(spark, output_dir, "plane")] == [
        INSPECTION_DUE_STATE,
        INSPECTION_DUE_STATE,
    ]


def test_retracted_arrival_reverts_runway_release_and_never_reuses_note_id(
    spark, tmp_path, output_dir
):
    # The plane arrives. A late update shows it was already due for inspection, then another shows it took off after that.
    updates = [
        make_plane_update(1, 200, NEAR),
        make_plane_update(2, 300, NEAR),
        make_plane_update(3, 10, 0.0, INSPECTION_DUE_STATE) | {"altitude": None},
    ]
    updates += [
        make_plane_update(4, 400, NEAR),
        make_plane_update(5, 100, FAR, "in flight"),
    ]
    cutoffs = [at(minutes=300), at(minutes=400)]

    run_correct_late_decisions(
        spark,
        write_approach_scenario(tmp_path / "two", *updates[:3]),
        output_dir,
        cutoffs[:1],
    )
    assert [row["status"] for row in stored(spark, output_dir, "runway")] == ["busy"]
    assert [row["note_id"] for row in stored(spark, output_dir, "status_log")] == [40]
    initial_files = (
        Warehouse(spark, output_dir).read(corrections.CORRECTIONS_TABLE).inputFiles()
    )

    data_dir = write_approach_scenario(tmp_path / "three", *updates)
    journal = run_correct_late_decisions(spark, data_dir, output_dir, cutoffs)
    assert sorted(
        collect_tuples(
            journal, "delivery", "seq", "decision", "action", "strip_id", "note_id"
        )
    ) == [
        (1, 1, "arrival", "added", None, 41),
        (1, 1, "landing", "added", 5, None),
        (2, 1, "arrival", "withdrawn", None, 41),
        (2, 1, "landing", "withdrawn", 5, None),
        (3, 1, "arrival", "added", None, 42),
        (3, 1, "landing", "added", 5, None),
    ]
    assert set(initial_files) < set(journal.inputFiles())
    assert [row["status"] for row in stored(spark, output_dir, "runway")] == ["free"]
    assert sorted(
        row["note_id"] for row in stored(spark, output_dir, "status_log")
    ) == [40, 42]
    with pytest.raises(ValueError, match="cut_1"):
        run_correct_late_decisions(spark, data_dir, output_dir, cutoffs[1:])


def test_interrupted_and_replayed_batches_record_each_correction_exactly_once(
    spark, awkward, awkward_dir, output_dir, monkeypatch
):
    cutoffs = [
        datetime(2026, 12, day, hour, tzinfo=UTC)
        for day, hour in ((31, 0), (31, 0), (31, 3))
    ]
    query = load_reference_sql("correct_late_decisions")
    for default, cutoff in zip(
        corrections.DEFAULT_DELIVERY_CUTOFFS, cutoffs, strict=True
    ):
        query = query.replace(f"{default:%F %T}", f"{cutoff:%F %T}")
    expected = run_duckdb_query(awkward_dir, query)
    assert {row["delivery"] for row in expected if row["action"] == "withdrawn"} == {
        3,
        4,
    }

    def process_then_interrupt(warehouse: Warehouse, batch_id: int, *args) -> None:
        process_batch(warehouse, batch_id, *args)
        if batch_id == 3:
            warehouse.snapshot()
            raise InterruptedError

    process_batch = corrections.take_delivery
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corrections, "take_delivery", process_then_interrupt)
        run_correct_late_decisions(spark, awkward_dir, output_dir, cutoffs)
    for _ in range(2):
        assert_same_rows(
            collect_dicts(
                run_correct_late_decisions(spark, awkward_dir, output_dir, cutoffs)
            ),
            expected,
        )
    assert_matches_single_run(spark, awkward, awkward_dir, output_dir)


def test_empty_feed_produces_no_corrections(spark, tmp_path):
    assert (
        collect_dicts(
            run_correct_late_decisions(spark, write_approach_scenario(tmp_path))
        )
        == []
    )


def test_detects_new_rows_below_high_water_mark(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    journal = JOURNAL
    batches = [
        ([1, 1, 5], [1, 1, 5]),
        ([2, 2, 5], [2, 2]),
        ([2, 2, 5, 6], [6]),
        ([8], [8]),
        ([], []),
        ([6, 7], [7]),
    ]
    for input_seqs, expected_seqs in batches:
        new_df = journal.beyond_mark(
            warehouse,
            table(spark, "plane_update", *({"seq": seq} for seq in input_seqs)),
        )
        assert sorted(seq for (seq,) in collect_tuples(new_df, "seq")) == expected_seqs
        warehouse.append(
            journal.table,
            new_df.select("seq").selectExpr("*", "true AS notable", "0 AS hour"),
        )


def test_operations_cycle_counts_previously_applied_updates_in_release_step(
    spark, tmp_path, output_dir
):
    data_dir = write_approach_scenario(
        tmp_path / "input", make_plane_update(1, 0, FAR), make_plane_update(2, 10, NEAR)
    )
    run_detect_arrivals(spark, data_dir, output_dir)
    counts = collect_tuples(all_jobs()["operations_cycle"](spark, data_dir, output_dir))
    assert counts[1:3] == [("apply_plane_updates", 0, 0), ("release_runways", 2, 1)]
