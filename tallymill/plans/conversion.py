"""Convert CSV exports to the typed Parquet tables that the batch job reads."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.operators.rows import union_with_source_label
from tallymill.plans.batch import compute_control_totals, report_paths, run_batch
from tallymill.schemas import BANK_SCHEMAS
from tallymill.sources.csv_files import read_csv, restore_files
from tallymill.sources.export import overwrite_table, require_no_input_overlap
from tallymill.sources.filesystem import join_path
from tallymill.sources.tables import DataFolder, load_bank
from tallymill.workspace import new_folder, scratch_folder

log = logging.getLogger(__name__)


def convert_exports(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    table_paths: Mapping[str, str],
    schemas: Mapping[str, StructType] = BANK_SCHEMAS,
) -> dict[str, str]:
    """Overwrite the transactions, accounts and customers tables from their exports; return the paths written.

    Exports are delivered independently, so a table without a file, path or schema is logged and skipped while the
    others are still converted. Any other failure stops the job. No shuffle is required.
    """
    converted_paths = {}
    for name in BANK_SCHEMAS:
        source = csv_paths.get(name)
        target = table_paths.get(name)
        schema = schemas.get(name)
        if not (source and target and schema):
            log.error(
                'Skipping "%s": it needs a CSV path, a table path and a schema.', name
            )
            continue
        try:
            require_no_input_overlap(spark, filter(None, csv_paths.values()), target)
            overwrite_table(read_csv(spark, str(source), schema), target)
            converted_paths[name] = target
        except FileNotFoundError:
            log.error('Skipping "%s": there is no export at %s.', name, source)
        except Exception:
            log.exception('Could not convert "%s".', name)
            raise
    return converted_paths


def convert_archived_exports(
    spark: SparkSession, data_dir: str, table_paths: Mapping[str, str]
) -> dict[str, str]:
    """Restore the CSV files from the line archive in `data_dir` and convert them to typed tables."""
    archive = DataFolder(spark, data_dir)
    with scratch_folder(spark, "exports") as folder:
        csv_paths = {name: join_path(folder, name) for name in BANK_SCHEMAS}
        for name, path in csv_paths.items():
            restore_files(archive.csv_lines(name), path)
        return convert_exports(spark, csv_paths, table_paths)


def _convert_into_new_folder(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return convert_archived_exports(
        spark, data_dir, DataFolder(spark, new_folder(spark, "tables")).bank_paths()
    )


def convert_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the three CSV exports and return every row of the written tables."""
    return union_with_source_label(
        load_bank(spark, _convert_into_new_folder(spark, data_dir)).items(),
        "table_name",
    )


def csv_to_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV exports, write the six reports from them and return their control totals."""
    table_paths = _convert_into_new_folder(spark, data_dir)
    return compute_control_totals(
        run_batch(spark, table_paths, report_paths(new_folder(spark, "reports")))
    )
