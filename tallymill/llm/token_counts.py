"""Exact token counts, computed by batch encoding in an Arrow UDF that returns only lengths."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.batches import apply_text_udf
from tallymill.llm.encoding import SegmentEncoder, TokenizerFile
from tallymill.llm.tables import with_struct_fields


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, matching the tokenizer library's count for the full text without added special tokens.

    No shuffle is needed. Batches are sized by bytes rather than rows, and texts of any length are split at safe
    boundaries; only a span with no such boundary is encoded whole. Null and empty texts have zero tokens, duplicate
    rows are each counted, an existing `n_tokens` column is replaced, and empty input produces empty output.
    """
    get_encoder = SegmentEncoder.per_worker(
        docs.sparkSession, TokenizerFile.read(tokenizer_path), summary=len
    )

    def count_batch_tokens(texts: pa.Array) -> dict[str, np.ndarray]:
        segments, lengths = get_encoder()(texts)
        return {"n_tokens": segments.total(np.array(lengths, np.int64))}

    return with_struct_fields(
        docs, apply_text_udf(lambda: count_batch_tokens, "n_tokens long")
    )
