"""Helpers for running jobs concurrently, since a single small job leaves most cores idle."""

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from airside.jobs import all_jobs
from tests.support.tables import assert_same_rows, collect_dicts, stored

MAX_CONCURRENT_JOBS = 5


def run_concurrently(tasks: Mapping[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run all tasks to completion. A task's exception is raised only in the test that requests its result."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {key: pool.submit(task) for key, task in tasks.items()}


@dataclass(frozen=True)
class RerunResult:
    """The result of a job that ran twice against one output directory and returned the same rows both times."""

    rows: list[dict]
    table: Callable[[str], list[dict]]


def run_twice(
    spark: SparkSession, data_dir: str, output_root: Path, jobs: Mapping[str, dict]
) -> Callable[[str], RerunResult]:
    """Run each job twice with its options, and return a function that looks up a job's ``RerunResult``."""

    def check_idempotency(job: str) -> RerunResult:
        output_dir = str(output_root / job)
        first, second = (
            collect_dicts(all_jobs()[job](spark, data_dir, output_dir, **jobs[job]))
            for _ in range(2)
        )
        assert_same_rows(second, first)
        return RerunResult(second, partial(stored, spark, output_dir))

    futures = run_concurrently({job: partial(check_idempotency, job) for job in jobs})
    return lambda job: futures[job].result()
