"""Tests for reading typed tables, converting CSV exports and exporting results."""

import logging
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallymill import schemas
from tallymill.operators.rows import union_with_source_label
from tallymill.plans.conversion import convert_csv_tables, convert_exports
from tallymill.quality.inputs import table_row_counts
from tallymill.session import temporary_settings
from tallymill.sources.csv_files import parse_archive, read_csv, restore_files
from tallymill.sources.export import default_format, export_results
from tallymill.sources.tables import (
    TableLoadError,
    load_bank,
    load_mixed_schema_transactions,
    read_table,
)
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    make_dataframe,
    texts,
    write_csv_files,
    write_data_folder,
)

# Synthetic CSV lines, most of them deliberately malformed, mapped to their expected parsed rows.
CSV_CASES = {
    "1,a,2021-10-01,40,deposit": "1 a 2021-10-01 40.00 deposit",
    '2,"a,b",2021-10-01,"1,080.005","say ""hi"""': '2 a,b 2021-10-01 1080.01 say "hi"',
    "3, a,21/12/2021,-7.845,fee ": "3  a None -7.85 fee ",
    "4,,2021-11-31,$303.67,": "4 None None None None",
    f"5,a\\,0000-00-00,{'9' * 20},fee,surplus": "5 a\\ None None fee",
    "6,a": "6 a None None None",
    ",,,,": "None None None None None",
    "id,account,day,sum,kind": "id account None None kind",
}
CSV_LINES = ["id,account,day,sum,kind", "", *CSV_CASES, "  "]


@pytest.fixture
def exports(tmp_path):
    contents = {
        "transactions": "\n".join(CSV_LINES),
        "accounts": "a,b,c,d\r\nsolo,ada,checking,1\r\n",
        "customers": "a,b,c\nada,Ada Quill,2018-01-01\n",
    }
    for name, text in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    return {name: str(tmp_path / f"{name}.csv") for name in contents}


@pytest.fixture
def targets(tmp_path):
    return {name: str(tmp_path / "tables" / name) for name in schemas.BANK_SCHEMAS}


def test_conversion_casts_fields_independently_and_overwrites_existing_tables(
    spark, exports, targets
):
    spark.range(3).write.parquet(targets["accounts"])
    assert [*convert_exports(spark, exports, targets).items()] == [*targets.items()]
    tables = {name: spark.read.parquet(path) for name, path in targets.items()}
    assert {
        name: table.schema for name, table in tables.items()
    } == schemas.BANK_SCHEMAS
    assert texts(tables["transactions"]) == sorted(CSV_CASES.values())
    assert texts(tables["accounts"]) == ["solo ada checking 1.00"]


@pytest.mark.parametrize("lacking", ["file", "csv path", "table path", "schema"])
def test_conversion_skips_table_with_missing_file_or_config(
    spark, exports, targets, lacking, caplog
):
    table_schemas = dict(schemas.BANK_SCHEMAS)
    if lacking == "file":
        exports["accounts"] += ".absent"
    else:
        del {"csv path": exports, "table path": targets, "schema": table_schemas}[
            lacking
        ]["accounts"]
    assert [*convert_exports(spark, exports, targets, table_schemas)] == [
        "transactions",
        "customers",
    ]
    assert any(message.startswith('Skipping "accounts"') for message in caplog.messages)


def test_conversion_logs_and_raises_other_failures(
    spark, exports, targets, tmp_path, caplog
):
    original_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="would overwrite the input"):
        convert_exports(spark, exports, targets | {"transactions": str(tmp_path)})
    assert 'Could not convert "transactions".' in caplog.messages
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_parsed_archive_matches_restored_files_regardless_of_chunk_size(
    spark, tmp_path
):
    lines = make_dataframe(
        spark,
        schemas.CSV_LINES,
        [("x.csv", line_no, text) for line_no, text in enumerate(CSV_LINES, start=1)],
    )
    assert restore_files(lines, str(tmp_path / "pieces"), lines_per_piece=3) == 4
    assert restore_files(lines.repartition(3), str(tmp_path / "whole")) == 1
    assert next(tmp_path.glob("whole/*/*/part-*")).read_text().split("\n") == [
        *CSV_LINES,
        "",
    ]
    for folder in ("pieces", "whole"):
        assert texts(
            read_csv(spark, str(tmp_path / folder), schemas.TRANSACTIONS)
        ) == sorted(CSV_CASES.values())
    assert texts(parse_archive(lines, schemas.TRANSACTIONS)) == sorted(
        CSV_CASES.values()
    )


def test_conversion_preserves_rows_with_blank_headers_and_hidden_file_names(
    spark, awkward_dir, tmp_path, targets
):
    exports = {
        name: write_csv_files(awkward_dir, name, tmp_path / name)
        for name in schemas.BANK_SCHEMAS
    }
    tables = load_bank(spark, convert_exports(spark, exports, targets))
    assert_matches_sql(
        convert_csv_tables,
        awkward_dir,
        union_with_source_label(tables.items(), "table_name"),
    )


def test_read_csv_skips_only_first_line_of_file_with_multiple_splits(
    spark, tmp_path, caplog
):
    (tmp_path / "_long.csv").write_text(
        "".join(f"c{i},Ada,2020-01-01\n" for i in range(300))
    )
    (tmp_path / ".uploading.csv").write_text("header\nc1,Bo,2020-01-01\n")
    settings = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with temporary_settings(spark, settings):
        for path in (tmp_path, tmp_path / "_long.csv"):
            ids = read_csv(spark, str(path), schemas.CUSTOMERS).select("customer_id")
            assert texts(ids) == sorted(f"c{i}" for i in range(1, 300))
    assert any(".uploading.csv" in message for message in caplog.messages)


def test_input_validation_reports_all_missing_columns(spark, tmp_path):
    data_dir = write_data_folder(tmp_path)
    pq.write_table(
        pa.table({"account_id": ["a"], "customer_id": ["c"]}),
        tmp_path / "bank_accounts.parquet",
    )
    pq.write_table(
        pa.table({"customer_id": ["c"], "customer_name": ["Ada"]}),
        tmp_path / "bank_customers.parquet",
    )
    with pytest.raises(
        ValueError,
        match=r"\['account_type', 'balance'\].*accounts.*\['join_date'\].*customers",
    ):
        table_row_counts(spark, data_dir)


@pytest.mark.parametrize("extensions", ["", "io.delta.sql.DeltaSparkSessionExtension"])
@pytest.mark.parametrize("has_connector", [False, True])
def test_default_format_is_delta_only_with_extension_and_connector(
    spark, extensions, has_connector
):
    # Stub the Spark session, using a built-in format in place of the Delta connector.
    reader = SimpleNamespace(
        format=lambda _: spark.read.format("orc" if has_connector else "absent")
    )
    session = SimpleNamespace(conf={"spark.sql.extensions": extensions}, read=reader)
    assert default_format(session) == (
        "delta" if extensions and has_connector else "parquet"
    )


def test_parquet_columns_match_by_name(spark, tmp_path):
    pq.write_table(
        pa.table({"note": ["x"], "account_id": ["a"], "transaction_id": ["1"]}),
        tmp_path / "old.parquet",
    )
    assert texts(
        load_mixed_schema_transactions(spark, {"old": tmp_path / "old.parquet"})
    ) == ["1 a None None None None"]


def test_parquet_type_mismatch_raises(spark, tmp_path):
    pq.write_table(pa.table({"amount": ["much"]}), tmp_path / "wrong.parquet")
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="PARQUET_COLUMN_DATA_TYPE_MISMATCH"
    ):
        read_table(spark, str(tmp_path), schemas.TRANSACTIONS).collect()


def test_table_load_failures_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(ValueError, match='Data path for "new"'):
        load_mixed_schema_transactions(spark, {"old": tmp_path, "new": None})
    with pytest.raises(FileNotFoundError, match="absent"):
        load_mixed_schema_transactions(
            spark, {"old": tmp_path, "new": tmp_path / "absent"}
        )
    with pytest.raises(TableLoadError):
        read_table(
            spark,
            str(tmp_path),
            schemas.concat_schemas(schemas.ACCOUNTS, schemas.ACCOUNTS),
        )


def test_export_overwrites_tables_but_skips_empty_or_missing_results(
    spark, tmp_path, caplog
):
    paths = {name: str(tmp_path / name) for name in ("replaced", "kept", "absent")}
    assert export_results(
        {"kept": spark.range(2), "replaced": spark.range(2)}, paths
    ) == ["kept", "replaced"]
    with caplog.at_level(logging.WARNING):
        export_results(
            {"replaced": spark.range(5, 6), "kept": spark.range(0), "absent": None},
            paths,
        )
    assert texts(spark.read.parquet(paths["replaced"])) == ["5"]
    assert texts(spark.read.parquet(paths["kept"])) == ["0", "1"]
    assert not (tmp_path / "absent").exists()
    assert [
        record.args[0] for record in caplog.records if record.levelname == "WARNING"
    ] == ["kept", "absent"]


def test_export_requires_path_even_for_empty_result(spark, tmp_path):
    with pytest.raises(ValueError, match='Export path for "second" is not specified.'):
        export_results(
            {"first": spark.range(1), "second": spark.range(0)},
            {"first": str(tmp_path / "first")},
        )
    assert not get_file_mtimes(tmp_path)


def test_failed_write_is_logged_and_raised(spark, tmp_path, caplog):
    with pytest.raises(PySparkException):
        export_results(
            {"numbers": spark.range(1)}, {"numbers": str(tmp_path / "numbers")}, "text"
        )
    assert f"Could not write {tmp_path / 'numbers'}." in caplog.messages
