"""Tests for the command-line interface."""

import pytest

from playledger.cli import main
from playledger.streaming import outputs
from tests.support import play, collect_sorted, write_table, write_tables


def test_query_reads_store_written_by_jobs(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source", plays=[play(1, "A"), play(2, "a"), play(9, "A")]
    )
    store_dir = str(tmp_path / "store")
    result_dir = str(tmp_path / "result")
    for command in (
        f"job create_store --source {source_dir} --store {store_dir} --as-of 2015-03-01",
        f"job rewind_history --store {store_dir} --cutoff 9",
        f"query artist_plays_monthly --data-dir {store_dir} --artist A --save-to {result_dir}",
    ):
        main(command.split(), spark)
    assert collect_sorted(spark.read.parquet(result_dir)) == [("1970-01", 2)]


def test_stream_processes_available_input_and_stops(spark, tmp_path):
    write_table(tmp_path / "in", "plays", [play(1), play(1)])
    path_args = (
        f"--plays {tmp_path}/in --output {tmp_path} --checkpoint {tmp_path}/checkpoint"
    )
    main(f"stream stream_monthly {path_args} --buckets 1".split(), spark)
    assert collect_sorted(outputs.monthly_plays(spark, str(tmp_path)).read()) == [
        ("1970-01", 1)
    ]


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["job", "rewind_history", "--store", "somewhere"])
    assert "--cutoff" in capsys.readouterr().err
