import os
from pathlib import Path

import pytest

from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return the edge-case documents as a Parquet-backed DataFrame, with extra columns to test name collisions."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(documents(spark, edge_case_rows())).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def odd_dir(odd_docs):
    return odd_docs.inputFiles()[0].partition("/documents.parquet")[0]


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files.",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
