"""The command-line runner lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

from snowgraph.__main__ import main
from snowgraph.jobs import JOBS


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "orders_by_subcategory_country:" in out
    assert len(out.splitlines()) == len(JOBS)


def test_run_writes_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "reach")
    assert main(["run", "lecturer_reach", "--root", f"{data_dir}/sf0.001", "--out", out,
                 "--param", "k=3"]) == 0
    rows = spark.read.parquet(out).collect()
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == [1, 2, 3]
