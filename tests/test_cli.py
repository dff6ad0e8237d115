"""Tests for the command-line interface."""

import pytest

from dropsift.cli import JOBS, main
from tests.builders import make_listing_page, collect_rows, save

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_has_a_command_with_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job.__name__.replace("_", "-"), "--help"])
    assert (
        exc_info.value.code == 0 and "positional arguments" in capsys.readouterr().out
    )


def test_end_to_end_ingest_export_restore_and_query(
    spark, tmp_path, store_path, capsys
):
    available_names = ["cold.com", "old.com"]
    pages = save(
        tmp_path,
        "listing_pages",
        [{"html": make_listing_page([*available_names, "gone.com"], title="Lapsed")}],
    )
    checks = save(
        tmp_path,
        "availability_checks",
        [{"name": name, "available": True} for name in available_names],
    )
    (tmp_path / "terms.txt").write_text("old")
    export_path, restored_path, result_path = (
        str(tmp_path / name) for name in ("export", "restored", "result")
    )
    for command in (
        [
            "ingest-listings",
            store_path,
            pages,
            "--strict",
            "--expected-title",
            "Lapsed",
        ],
        ["backfill-listing-ranks", store_path, pages],
        ["daily-refresh", store_path, checks, "--max-files", "1"],
        ["flag-censored", store_path, str(tmp_path / "terms.txt"), "--mode", "token"],
        ["export-database", store_path, export_path, "--file-format", "csv"],
        ["import-database", restored_path, export_path],
        ["valid-domains", restored_path, "--output", result_path],
        ["query-views", restored_path, "SELECT upper(name) FROM valid_domains"],
    ):
        assert main(command) == 0
    assert collect_rows(spark.read.parquet(result_path)) == [("cold.com",)]
    assert "COLD.COM" in capsys.readouterr().out


def test_run_query_respects_as_of_date(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "run-query",
                "filter_recent",
                data_dir,
                "--as-of",
                "2024-02-10",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert (
        str(spark.read.parquet(output).agg({"dropped_on": "max"}).first()[0])
        == "2024-02-10"
    )


def test_errors_print_one_line_and_return_nonzero_exit_code(store_path, capsys):
    assert main(["import-files", store_path, "csv", "/no/such/folder"]) == 1
    assert (
        main(
            ["import-jdbc", store_path, "jdbc:madeup:x", "t", "--properties", "user=me"]
        )
        == 1
    )
    assert capsys.readouterr().err.splitlines() == [
        "dropsift: /no/such/folder does not exist",
        "dropsift: Spark has no connector for jdbc:madeup; add its jar with --jars or --packages",
    ]
