"""Pseudonymise the bank tables for analysts, replacing ids and names with keyed tokens that preserve joins."""

import hashlib
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, sha2, substring, unhex

from tallymill.operators.rows import union_with_source_label
from tallymill.schemas import BANK_SCHEMAS
from tallymill.sources.export import (
    overwrite_table,
    require_no_input_overlap,
    require_export_paths,
)
from tallymill.sources.tables import BankTables, DataFolder, load_bank
from tallymill.workspace import new_folder

IDENTIFYING_COLUMNS = ("transaction_id", "account_id", "customer_id", "customer_name")
TOKEN_DIGITS = 32
# For demos only. Tokens generated with this key are not secure.
EXAMPLE_KEY = "example-key"

# The block size of SHA-256, and the inner and outer pad bytes of HMAC (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = {"inner": 0x36, "outer": 0x5C}


def pseudonymize(df: DataFrame, key: str | None) -> DataFrame:
    """Replace each non-null id and name with the truncated HMAC-SHA-256 hex digest of `column:value`.

    The key is passed to Spark as data rather than as a literal, so it does not appear in query plans or logs.
    """
    if not key:
        raise ValueError("Pseudonymisation needs a key.")
    secret = key.encode()
    key_block = (
        hashlib.sha256(secret).digest() if len(secret) > _HMAC_BLOCK_BYTES else secret
    ).ljust(_HMAC_BLOCK_BYTES, b"\0")
    padded_keys = {
        name: bytes(byte ^ pad for byte in key_block)
        for name, pad in _HMAC_PADS.items()
    }
    pads = df.sparkSession.createDataFrame(pa.table({"pads": [padded_keys]})).scalar()

    def tokenize(column: str) -> Column:
        message = concat(lit(f"{column}:"), column).cast("binary")
        inner_digest = unhex(sha2(concat(pads["inner"], message), 256))
        return substring(
            sha2(concat(pads["outer"], inner_digest), 256), 1, TOKEN_DIGITS
        )

    return df.withColumns(
        {
            column: tokenize(column)
            for column in IDENTIFYING_COLUMNS
            if column in df.columns
        }
    )


def write_pseudonymized(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    output_paths: Mapping[str, str],
    key: str | None,
) -> BankTables:
    """Overwrite the pseudonymised copy of each bank table and read the copies back. No shuffle is required."""
    require_export_paths(BANK_SCHEMAS, output_paths)
    pseudonymized = {
        name: pseudonymize(table, key)
        for name, table in load_bank(spark, input_paths).items()
    }
    for name in pseudonymized:
        require_no_input_overlap(spark, input_paths.values(), output_paths[name])
    for name, df in pseudonymized.items():
        overwrite_table(df, output_paths[name])
    return load_bank(spark, output_paths)


def pseudonymized_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the three tables, with ids and names tokenised using an example key."""
    input_paths, output_paths = (
        DataFolder(spark, folder).bank_paths()
        for folder in (data_dir, new_folder(spark, "pseudonyms"))
    )
    return union_with_source_label(
        write_pseudonymized(spark, input_paths, output_paths, EXAMPLE_KEY).items(),
        "table_name",
    )
