"""The command line runs any job and writes its result without replacing
existing output."""

from __future__ import annotations

import os
import tempfile

import pytest

from seasonlab import jobs
from seasonlab.__main__ import available_jobs, main

from league_helpers import rows_of


def test_every_job_is_a_command():
    names = set(available_jobs())
    assert {"training_set", "wins_points", "elo_ratings", "score_playoff_model"} <= names
    assert not any(n.startswith("_") for n in names)


def test_writes_the_job_result_and_refuses_existing_output(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wins")
    assert main(["wins_points", sf_small, out], spark=spark) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(jobs.wins_points(spark, sf_small))
    with pytest.raises(Exception):
        main(["wins_points", sf_small, out], spark=spark)
    assert rows_of(spark.read.parquet(out)) == rows_of(jobs.wins_points(spark, sf_small))


def test_csv_output_has_a_header(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "standings")
    main(["season_standings", sf_small, out, "--format", "csv"], spark=spark)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == jobs.season_standings(spark, sf_small).columns
    assert back.count() == jobs.season_standings(spark, sf_small).count()


def test_list_prints_the_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert "wins_points" in out and "score_file --model [--labels]" in out


def test_parameters_reach_the_job(spark, sf_small, tmp_path):
    every = jobs.training_set(spark, sf_small, 10, ())
    first = every.agg({"year": "min"}).first()[0]
    main(["training_set", sf_small, str(tmp_path / "out"), "--cutoff", "10", "--exclude", str(first)], spark=spark)
    found = rows_of(spark.read.parquet(str(tmp_path / "out")))
    assert found == rows_of(every.where(f"year <> {first}")) and found


def test_wrong_and_missing_parameters_are_refused(spark, sf_small, tmp_path, capsys):
    for arguments, message in ((["wins_points", "--cutoff", "3"], "cutoff"), (["score_file"], "model")):
        with pytest.raises(SystemExit):
            main([arguments[0], sf_small, str(tmp_path / "out"), *arguments[1:]], spark=spark)
        assert message in capsys.readouterr().err
