"""Tests for the CLI commands, run in-process against the small bank dataset."""

import csv

import pyarrow.parquet as pq
import pytest

from tallymill import cli, schemas
from tallymill.catalog import QUERIES
from tests.small_bank import TABLES
from tests.support import make_arrow_table, get_file_mtimes, texts, write_data_folder

MESSAGES = [
    (delivery_id, "2021-10-01", "9", "solo", "2021-10-01", "1.00", "deposit")
    for delivery_id in (1, 2)
]


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_converts_csv_exports_and_builds_report(spark, run, tmp_path, capsys):
    for name, schema in schemas.BANK_SCHEMAS.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as csv_file:
            csv.writer(csv_file).writerows([schema.names, *TABLES[f"bank_{name}"]])
    args_file = tmp_path / "weekly.args"
    args_file.write_text(
        f"--high-above 999.99  # a comment\n--output 'weekly_aggregates={tmp_path}/by week'\n"
    )

    run("convert", tmp_path, tmp_path / "data")
    run(
        "report",
        tmp_path / "data",
        tmp_path / "reports",
        "--only",
        "weekly_aggregates",
        f"@{args_file}",
    )
    assert "high 1 2" in texts(spark.read.parquet(f"{tmp_path}/by week"))
    assert "weekly_aggregates" in capsys.readouterr().out


def test_verify_identifies_report_from_different_run(run, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", **TABLES)
    reports_dir = tmp_path / "reports"
    run("report", data_dir, reports_dir)
    run(
        "report",
        data_dir,
        reports_dir,
        "--only",
        "weekly_aggregates",
        "--medium-from",
        "1",
    )
    with pytest.raises(SystemExit, match="classified_data: weekly_aggregates$"):
        run("verify", reports_dir)


def test_query_saves_result_but_rejects_overwriting_input(spark, run, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", **TABLES)
    run("query", "orphan_keys", data_dir, "--save", tmp_path / "orphans")
    assert texts(spark.read.parquet(str(tmp_path / "orphans"))) == [
        "unknown_account SOLO 1"
    ]
    with pytest.raises(ValueError, match="would overwrite the input"):
        run("query", "orphan_keys", data_dir, "--save", data_dir)


def test_update_creates_table_and_saves_copy_to_separate_path(spark, run, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", **TABLES, transaction_feed=MESSAGES)
    run(
        "update",
        "transactions",
        data_dir,
        tmp_path / "table",
        "--save",
        tmp_path / "copy",
    )
    assert (
        spark.read.parquet(str(tmp_path / "copy"))
        .where("row_state = 'inserted'")
        .count()
        == 1
    )
    with pytest.raises(ValueError, match="would overwrite the input"):
        run(
            "update",
            "transactions",
            data_dir,
            tmp_path / "table",
            "--save",
            tmp_path / "table",
        )


def test_stream_consumes_feed_directory(spark, run, tmp_path):
    (tmp_path / "transaction_feed.parquet").mkdir()
    pq.write_table(
        make_arrow_table(schemas.FEED, MESSAGES),
        tmp_path / "transaction_feed.parquet" / "1.parquet",
    )
    run("stream", "distinct-messages", tmp_path, tmp_path / "job")
    assert texts(spark.read.parquet(str(tmp_path / "job" / "output"))) == [
        "9 solo 2021-10-01 1.00 deposit"
    ]


def test_month_close_leaves_other_months_unchanged(spark, run, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", **TABLES, transaction_feed=MESSAGES)
    run("close", "2021-09", data_dir, tmp_path / "editions")
    mtimes_before = get_file_mtimes(tmp_path)
    run("close", "2021-10", data_dir, tmp_path / "editions")
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    snapshots = (
        spark.read.parquet(f"{tmp_path}/editions/2021-{month}/classified_data")
        for month in ("09", "10")
    )
    assert [df.count() for df in snapshots] == [7, 8]


def test_pseudonymize_reads_key_from_environment(spark, run, tmp_path, monkeypatch):
    monkeypatch.setenv("TALLYMILL_PSEUDONYM_KEY", "made up for this test")
    run(
        "pseudonymize",
        write_data_folder(tmp_path / "data", **TABLES),
        tmp_path / "copies",
    )
    names = texts(
        spark.read.parquet(f"{tmp_path}/copies/bank_customers.parquet").select(
            "customer_name"
        )
    )
    assert [len(name) for name in names] == [32] * 3


def test_list_shows_every_query_with_description(run, capsys):
    run("list")
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [name for name, *description in lines if description] == [*QUERIES]


@pytest.mark.parametrize(
    "mistake", [["--input", "acounts=x"], ["--output", "x"], ["--high-above", "much"]]
)
def test_rejects_invalid_option(run, mistake):
    with pytest.raises(SystemExit):
        run("report", "data", "reports", *mistake)
