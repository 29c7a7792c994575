"""Tests for CLI commands other than `report`, which is tested alongside its published output."""

from tests.support import checkout, collect_sorted_tuples, make_upload_row, write_table
from tillscore.cli import main
from tillscore.storage.publication import Publication


def test_queries_command_lists_queries_with_descriptions(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("overall_scorecard ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_query_command_publishes_and_supersedes_previous_version(
    spark, land, tmp_path, capsys
):
    for name in ("Ada", "Bo"):
        input_dir = land(checkouts=[checkout(name)])
        main(
            [
                "query",
                "weekly_scorecards",
                "--tables",
                input_dir,
                "--out",
                str(tmp_path),
            ]
        )
    assert collect_sorted_tuples(
        Publication(spark, str(tmp_path)).read("weekly_scorecards"), "staff"
    ) == [("Bo",)]
    capsys.readouterr()
    main(["superseded", str(tmp_path)])
    assert capsys.readouterr().out == f"{tmp_path}/version=1\n"


def test_stream_command_processes_available_files(spark, tmp_path, capsys):
    write_table(
        tmp_path / "checkouts" / "1.parquet",
        "checkouts",
        map(checkout, ["Ada", "Gone"]),
    )
    (tmp_path / "list.json").write_text('{"former_staff": ["gone"]}')
    dir_args = ["--inbox", str(tmp_path), "--state", f"{tmp_path}/state"]
    main(["stream", "speed", *dir_args, "--exclusions", f"{tmp_path}/list.json"])
    stdout = capsys.readouterr().out
    assert "Ada" in stdout and "Gone" not in stdout


def test_refresh_command_tolerates_missing_upload_tables(spark, tmp_path):
    files = [make_upload_row(1, "TransactionBy\nAda")]
    write_table(tmp_path / "checkout_files" / "1.parquet", "checkout_files", files)
    dir_args = ["--inbox", str(tmp_path), "--state", f"{tmp_path}/state"]
    main(["refresh", *dir_args, "--out", f"{tmp_path}/out"])
    assert collect_sorted_tuples(
        Publication(spark, f"{tmp_path}/out").read("overall"), "staff"
    ) == [("Ada",)]
