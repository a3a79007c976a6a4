"""Check the scans, shuffles and window limits in physical plans so that jobs scale to large inputs."""

import re

import pytest

from airside.jobs import all_jobs


@pytest.fixture
def plan_of(spark, data_root, capsys):
    """Return a function that gets a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(job: str) -> str:
        all_jobs()[job](session, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        ("check_foreign_keys", "flight", 1),
        ("approx_chatty_planes", "plane_update", 1),
        ("passenger_connections", "booking", 0),
    ],
)
def test_table_scan_count_in_final_plan(plan_of, job, table, scans):
    assert plan_of(job).count(f"{table}.parquet") == scans


def test_update_feed_is_shuffled_only_by_plane_id(plan_of):
    plan = plan_of("plane_update_transitions")
    feed_branch = plan[: plan.index("plane_update.parquet")]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", feed_branch) == ["plane_id"]
    assert feed_branch.count("Window [") == 2


@pytest.mark.parametrize("job", ["flight_board_page", "worst_delays_per_airport"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job))
