"""Tests that the CLI exposes every job and its parameters."""

from datetime import date

import pytest

from airside.cli import build_parser, main
from airside.jobs import all_jobs
from tests.support.tables import collect_tuples


def test_every_job_requires_only_input_argument():
    parser = build_parser()
    assert [parser.parse_args([job, "input"]).job for job in all_jobs()] == list(
        all_jobs()
    )


def test_job_saves_or_prints_result(spark, awkward_dir, output_dir, capsys):
    command = ["worst_delays_per_airport", awkward_dir, "--top", "2"]
    main([*command, "--save", output_dir])
    assert set(collect_tuples(spark.read.parquet(output_dir), "delay_rank")) == {
        (1,),
        (2,),
    }
    main(command)
    assert "delay_minutes" in capsys.readouterr().out
