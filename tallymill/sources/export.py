"""Export named results, overwriting their previous versions."""

import json
import logging
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallymill.sources import filesystem

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"


def has_connector(spark: SparkSession, table_format: str) -> bool:
    """Check whether a format is available. Loaded without a path, an available one fails only on the missing path."""
    try:
        spark.read.format(table_format).load()
    except (PySparkException, Py4JJavaError) as error:
        return "DATA_SOURCE_NOT_FOUND" not in str(error)
    return True


def default_format(spark: SparkSession) -> str:
    """Choose Delta for its atomic overwrites if the session has its extension and connector, otherwise Parquet."""
    has_extension = "DeltaSparkSessionExtension" in (
        spark.conf.get("spark.sql.extensions", None) or ""
    )
    return "delta" if has_extension and has_connector(spark, "delta") else "parquet"


def require_export_paths(names: Iterable[str], paths: Mapping[str, str]) -> None:
    """Validate that every result has an export path before anything is written."""
    for name in names:
        if not paths.get(name):
            raise ValueError(f'Export path for "{name}" is not specified.')


def require_no_input_overlap(
    spark: SparkSession, input_paths: Iterable[str], target: str
) -> None:
    """Raise `ValueError` if overwriting `target` would destroy one of the job's inputs."""
    for source in input_paths:
        if filesystem.contains_path(spark, target, source):
            raise ValueError(f"Writing to {target} would overwrite the input {source}.")


def table_writer(df: DataFrame, table_format: str = "parquet") -> DataFrameWriter:
    """Return a writer that compresses Parquet with Zstandard unless the session configures a codec."""
    writer = df.write.format(table_format)
    if table_format != "parquet":
        return writer
    return writer.option(
        "compression",
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


def overwrite_table(df: DataFrame, path: str, table_format: str = "parquet") -> None:
    """Overwrite a table with `df`, even if `df` is empty."""
    try:
        table_writer(df, table_format).mode("overwrite").save(str(path))
    except Exception:
        log.exception("Could not write %s.", path)
        raise
    log.info("Wrote %s.", path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Check whether a folder contains the `_SUCCESS` marker of a completed write."""
    return bool(filesystem.glob(spark, filesystem.join_path(path, SUCCESS_MARKER)))


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet folder idempotently, skipping the write if an earlier attempt completed.

    Partial output is overwritten. Raise `FileExistsError` if the folder contains unrelated files.
    """
    spark = df.sparkSession
    if is_write_complete(spark, path):
        return
    allowed_prefixes = ("_", ".", "part-", *(f"{column}=" for column in partition_by))
    for entry in filesystem.glob(spark, filesystem.join_path(path, "*")):
        if not entry.rpartition("/")[2].startswith(allowed_prefixes):
            raise FileExistsError(f"Refusing to write a table over {entry}.")
    writer = table_writer(df).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, mode="overwrite", partitionBy=[*partition_by])


def get_or_create_metadata(
    spark: SparkSession, path: str, default_factory: Callable[[], Any]
) -> Any:
    """Return a small JSON value that must stay fixed for the lifetime of a table or stream, storing it on first use."""
    fs, final_path = filesystem.hadoop_path(spark, path)
    if not fs.exists(final_path):
        temp_path = final_path.suffix(f".{secrets.token_hex(8)}")
        with closing(fs.create(temp_path)) as file:
            file.write(json.dumps(default_factory()).encode())
        fs.rename(temp_path, final_path)
    with closing(fs.open(final_path)) as file:
        return json.loads(file.readAllBytes())


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append `df` to a Parquet folder without modifying existing files."""
    # With the default attempt ID, the commit would also publish task output left here by a crashed job.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.parquet(path, mode="append", partitionBy=[*partition_by])


def export_results(
    results: Mapping[str, DataFrame | None],
    paths: Mapping[str, str],
    table_format: str | None = None,
) -> list[str]:
    """Overwrite each result's table in the given order and return the names that were written.

    Empty results are skipped and their tables left unchanged, as they more often mean a failed load than no activity.
    """
    require_export_paths(results, paths)
    written = []
    for name, df in results.items():
        if df is None or df.isEmpty():
            log.warning(
                'Result "%s" is empty; %s is left untouched.', name, paths[name]
            )
        else:
            overwrite_table(
                df, paths[name], table_format or default_format(df.sparkSession)
            )
            written.append(name)
    return written
