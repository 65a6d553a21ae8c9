"""Read CSV exports from files or from an archive table with one row per line.

Both use Spark's CSV parser with the same options. Fields map to columns by position and are not trimmed. Empty,
missing, unparseable or overflowing values become null without affecting other fields, and extra fields are ignored.
Monetary values may contain thousands separators and are rounded to cents.
"""

import hashlib
import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    from_csv,
    get,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    unhex,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from tallymill.schemas import concat_schemas, schema_of
from tallymill.sources.filesystem import copy_file, count_files, find_files, join_path
from tallymill.sources.tables import read_table
from tallymill.workspace import new_folder

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "escape": '"',
    "dateFormat": "yyyy-M-d",
    "enableDateTimeParsingFallback": "false",
}
TEXT_LINES = schema_of(value=StringType())

LINES_PER_CHUNK = 100_000

# Files under a folder named with this prefix plus a hex-encoded file name are reported under that file name.
_FILE_ALIAS_PREFIX = "stands_for=0x"
_NON_BLANK_PATTERN = r"[^\x00-\x20]"
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or all files under a folder, into typed rows. Skip each file's first line and blank lines."""
    paths = [path]
    if hidden_files := find_hidden_files(spark, path):
        paths.append(
            stage_hidden_files(spark, hidden_files, new_folder(spark, "exposed"))
        )
    lines = read_table(spark, paths, TEXT_LINES, "text", recursiveFileLookup="true")
    return parse_files(lines, schema).drop("file_name")


def parse_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a text scan or stream into typed rows with a leading `file_name` column, without a shuffle.

    Spark's `header` option skips the first non-blank line, so it would drop a data row when line 1 is empty.
    """

    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for values in map(np.asarray, batches):
            yield pa.array(np.append(values[:1] != previous, values[1:] != values[:-1]))
            previous = values[-1]

    block_id = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    is_block_start = arrow_udf(differs_from_previous, "boolean").asNondeterministic()(
        block_id
    )
    is_header = is_block_start & (col("_metadata.file_block_start") == 0)
    flagged = lines.select(
        _source_file_name().alias("file_name"),
        col("value").alias("line_text"),
        is_header.alias("first"),
    )
    data_lines = flagged.where(
        ~col("first") & col("line_text").rlike(_NON_BLANK_PATTERN)
    )
    return data_lines.select("file_name", inline(array(parse_line(schema))))


def _source_file_name() -> Column:
    hex_alias = get(
        regexp_extract_all(
            "_metadata.file_path", lit(f"/{_FILE_ALIAS_PREFIX}([0-9A-F]*)/")
        ),
        0,
    )
    # Spark reports a URI-encoded name, where "+" is literal. Escape it so it is not decoded as a space.
    decoded_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return coalesce(unhex(hex_alias).cast("string"), decoded_name)


def find_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List the `_*.csv` files at or under a path, which Spark silently ignores.

    Files matching `.*.csv` are usually uploads in progress and are skipped with a warning.
    """
    candidates = find_files(spark, path, "[_.]*.[cC][sS][vV]")
    hidden_files = [
        file for file in candidates if file.rpartition("/")[2].startswith("_")
    ]
    for file in sorted(set(candidates) - set(hidden_files)):
        log.warning("Not reading %s: its name begins with a dot.", file)
    return hidden_files


def stage_hidden_files(spark: SparkSession, files: list[str], folder: str) -> str:
    """Copy hidden files to alias paths that Spark will read, skipping existing copies. Return the staging folder."""
    for file in files:
        hex_name = file.rpartition("/")[2].encode().hex().upper()
        digest = hashlib.sha256(file.encode()).hexdigest()
        copy_file(
            spark,
            file,
            join_path(folder, _FILE_ALIAS_PREFIX + hex_name, f"{digest}.csv"),
        )
    return folder


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header and blank lines from the archived lines."""
    return lines.where(
        (col("line_no") != 1) & col("line_text").rlike(_NON_BLANK_PATTERN)
    )


def parse_line(schema: StructType) -> Column:
    """Parse an archived line into a struct of typed fields."""
    return from_csv("line_text", schema.simpleString(), CSV_OPTIONS)


def is_malformed(schema: StructType) -> Column:
    """Flag archived lines with an unparseable value or the wrong number of fields."""
    extended_schema = concat_schemas(schema, schema_of(_malformed=StringType()))
    options = {**CSV_OPTIONS, "columnNameOfCorruptRecord": "_malformed"}
    return from_csv("line_text", extended_schema.simpleString(), options)[
        "_malformed"
    ].isNotNull()


def field_count() -> Column:
    """Count the fields in an archived line, ignoring commas inside quotes."""
    return (
        regexp_count(regexp_replace("line_text", _QUOTED_FIELD_PATTERN, ""), lit(","))
        + 1
    )


def parse_archive(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse archived lines into the same typed rows that `read_csv` returns for the original files."""
    # The generator blocks predicate pushdown, which would otherwise rerun the parser for each downstream filter.
    return filter_data_lines(lines).select(inline(array(parse_line(schema))))


def restore_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> int:
    """Write archived lines verbatim, with headers and blanks, to alias paths in a new folder. Return the file count.

    Large files are split into chunks so that no single task has to write a whole file. Chunks that do not contain the
    file's first line get an empty header line.
    """
    is_chunk_start = (
        row_number().over(Window.partitionBy("file_name", "piece").orderBy("line_no"))
        == 1
    )
    (
        lines.withColumn("piece", floor((col("line_no") - 1) / lines_per_piece))
        .withColumn(
            "line_text",
            concat_ws(
                "\n", when(is_chunk_start & (col("line_no") != 1), ""), "line_text"
            ),
        )
        .withColumn("stands_for", concat(lit("0x"), F.hex("file_name")))
        .sortWithinPartitions("stands_for", "piece", "line_no")
        .select("stands_for", "piece", "line_text")
        .write.partitionBy("stands_for", "piece")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    return count_files(lines.sparkSession, join_path(folder, "*", "*", "part-*"))
