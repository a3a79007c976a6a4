"""Tests that the earliest-flight views stay correct as flights change and let later runs avoid a full scan."""

import random
from functools import partial

from pyspark.sql import functions as F

from airside.operators.keyed import DELETED
from airside.plans.operations.first_flights import (
    FIRST_LANDINGS,
    FIRST_TAKEOFFS,
    EarliestFlightView,
)
from airside.plans.operations.runway_release import RELEASES, run_release_runways
from airside.sources import warehouse
from airside.sources.changes import update_by_key
from airside.sources.tables import conform_schema, create_literal_df
from airside.sources.warehouse import publishing
from airside.streaming.operations import plane_update_stream
from airside.streaming.wiring import Wiring
from tests.support.approaches import (
    FAR,
    NEAR,
    write_approach_scenario,
    make_plane_update,
)
from tests.support.metering import metered
from tests.support.reruns import run_concurrently
from tests.support.tables import (
    NOON,
    assert_same_rows,
    at,
    collect_dicts,
    table,
    collect_tuples,
    write_test_tables,
)

OTHER_FLIGHT_COUNT = 50_000


def reference_first_flights(
    view: EarliestFlightView, flights: list[dict]
) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        return row[view.time] is None, row[view.time] or NOON, row["code_flight"]

    earliest_by_plane = {}
    columns = ("plane_id", "code_flight", view.time, *view.columns)
    for row in sorted(flights, key=sort_key):
        if all(row[name] is not None for name in ("plane_id", *view.required)):
            earliest_by_plane.setdefault(
                row["plane_id"], {name: row[name] for name in columns}
            )
    return list(earliest_by_plane.values())


def random_flights(rng: random.Random, codes: list[int]) -> list[dict]:
    times = [None, at(hours=1), at(hours=2), at(hours=3)]
    ids = [None, 1, 2, 3]
    choices = {
        "plane_id": [None, *range(40)],
        **dict.fromkeys(("planed_take_off_time", "planed_landing_time"), times),
        **dict.fromkeys(
            ("landing_airport_id", "strip_take_off_id", "strip_landing_id"), ids
        ),
    }
    return [
        {"code_flight": code}
        | {name: rng.choice(values) for name, values in choices.items()}
        for code in codes
    ]


def update_landing_runway(
    spark, data_dir: str | None, output_dir: str, strip_id: int
) -> None:
    update_df = create_literal_df(
        spark, "code_flight long, strip_landing_id long", [(100, strip_id)]
    )
    with publishing(spark, data_dir, output_dir) as tables:
        update_by_key(tables, "flight", update_df)


def test_views_stay_correct_after_appends_upserts_deletes_and_compaction(
    spark, tmp_path, monkeypatch
):
    def check_view(view: EarliestFlightView) -> None:
        rng, flights = random.Random(view.table), {}
        for new_codes in (range(60), range(60, 90), None, None, None):
            rows = random_flights(rng, new_codes or rng.sample(range(100), 40))
            deleted_codes = (
                [] if new_codes else [row["code_flight"] for row in rows[:15]]
            )
            flights |= {row["code_flight"]: row for row in rows}
            flights = {
                code: row for code, row in flights.items() if code not in deleted_codes
            }
            with publishing(spark, None, str(tmp_path / view.table)) as tables:
                changes_df = table(spark, "flight", *rows).withColumn(
                    DELETED, F.col("code_flight").isin(deleted_codes)
                )
                (tables.append if new_codes else tables.upsert)("flight", changes_df)
                assert_same_rows(
                    collect_dicts(view.current(tables)),
                    reference_first_flights(view, list(flights.values())),
                )

    monkeypatch.setattr(warehouse, "UPSERTS_BEFORE_MERGE", 2)
    for future in run_concurrently(
        {view: partial(check_view, view) for view in (FIRST_LANDINGS, FIRST_TAKEOFFS)}
    ).values():
        future.result()


def test_incremental_batches_read_only_changed_flights(spark, tmp_path, output_dir):
    def run_landing_batch(batch_id: int) -> tuple[int, list[tuple]]:
        updates = make_plane_update(
            2 * batch_id, 20 * batch_id, FAR, "in flight"
        ), make_plane_update(2 * batch_id + 1, 20 * batch_id + 10, NEAR)
        with metered(spark) as metrics:
            releases_df = run_release_runways(
                spark,
                write_approach_scenario(tmp_path / str(batch_id), *updates),
                output_dir,
            )
        return metrics.read("flight"), sorted(
            collect_tuples(releases_df, "seq", "strip_id")
        )

    other_flights_df = spark.range(OTHER_FLIGHT_COUNT).selectExpr(
        "id + 101 AS code_flight", "id % 50 AS plane_id", "1 AS employee_id"
    )
    with publishing(
        spark, write_approach_scenario(tmp_path / "export"), output_dir
    ) as tables:
        tables.append("flight", conform_schema(other_flights_df, "flight"))
    assert run_landing_batch(0)[1] == [(1, 5)]
    assert run_landing_batch(1) == (0, [(1, 5), (3, 5)])

    update_landing_runway(spark, None, output_dir, 6)
    rows_read, releases = run_landing_batch(2)
    assert 0 < rows_read < OTHER_FLIGHT_COUNT / 100
    assert releases == [(1, 5), (3, 5), (5, 6)]


def test_stream_releases_runway_assigned_after_stream_is_built(
    spark, tmp_path, output_dir
):
    context = Wiring(
        spark,
        str(tmp_path / "inbox"),
        write_approach_scenario(tmp_path / "export"),
        output_dir,
    )
    stream = plane_update_stream(context).trigger(availableNow=True)
    update_landing_runway(spark, context.data_dir, output_dir, 6)
    write_test_tables(
        tmp_path / "inbox" / "plane_update",
        {"plane_update": [make_plane_update(1, 0, NEAR)]},
        others=(),
    )
    stream.start().awaitTermination()
    assert collect_tuples(RELEASES.standing(context.tables()), "seq", "strip_id") == [
        (1, 6)
    ]
