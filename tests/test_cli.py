"""The command line runs a job and writes its result."""

from __future__ import annotations

from starmart.__main__ import main
from starmart.plans import jobs
from starmart.sources.files import new_run_dir
from tests.conftest import data_root, normalised


def test_run_writes_a_job_result(spark):
    root = data_root("sf0.001")
    out = new_run_dir(spark, "cli")
    assert main(["run", "arrivals_by_mode", root, out]) == 0
    written = normalised(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == normalised(tuple(r) for r in jobs.arrivals_by_mode(spark, root).collect())


def test_build_star_prints_sizes(spark, capsys):
    out = new_run_dir(spark, "cli_star")
    assert main(["build-star", data_root("sf0.001"), out]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [l.split("\t")[0] for l in lines] == ["staged_arrivals", "staged_cities", "staged_airports",
                                                 "immigration", "person", "destination", "flight", "airport"]
    counts = new_run_dir(spark, "cli_counts")
    assert main(["query", out, "SELECT count(*) AS total FROM immigration", counts]) == 0
    assert str(spark.read.parquet(counts).first()["total"]) == dict(l.split("\t") for l in lines)["immigration"]
    assert main(["compact", out]) == 0
    assert len(capsys.readouterr().out.strip().splitlines()) == 5
