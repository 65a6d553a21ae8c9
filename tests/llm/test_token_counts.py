"""Tests for token counts and IDs against the tokenizer libraries run on unsplit texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.encoding import (
    SegmentEncoder,
    TokenizerFile,
    find_safe_boundaries,
    split_unspaced_text,
)
from tallymill.llm.queries import token_counts
from tallymill.llm.token_counts import count_tokens
from tests.llm.corpus import edge_case_rows
from tests.support import physical_plan

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"  \n\n\t\r'sa1.Σé́  　\x85\x1c▁語",
    "<|endoftext|>",
    "<s>",
    "'ll",
    "the",
    *",/。か\u3099",
]


def whole_text_encoder(path):
    if path.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("longest_unsplit", [1, 1000])
@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_preserves_token_ids(
    tokenizer_dir, monkeypatch, name, longest_unsplit
):
    monkeypatch.setattr("tallymill.llm.encoding.LONGEST_UNSPLIT", longest_unsplit)
    tokenizer_file = TokenizerFile.read(name)
    encode = whole_text_encoder(tokenizer_dir / name)
    assert find_safe_boundaries(tokenizer_file.load()).separators
    encoder = SegmentEncoder(tokenizer_file, summary=list)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        segments, ids = encoder(pa.array(texts))
        actual = [
            sum((ids[i] for i in segment_ids), [])
            for segment_ids in np.split(segments.ids, segments.bounds[1:-1])
        ]
        assert actual == [encode(text) for text in texts]

    assert_token_ids_match()


def test_unspaced_text_is_split_only_for_tokenizers_with_matching_word_boundaries(
    tokenizer_dir,
):
    assert list(split_unspaced_text("ab,cd1.ef/語。it's", 3)) == [
        "ab,cd",
        "1.ef",
        "/語。it's",
    ]
    assert [
        TokenizerFile.read(name).ends_words_after_letters() for name in TOKENIZER_FILES
    ] == [True, True, False]
    with_special_token, with_prefix_space = (
        tokenizers.Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILES[1]))
        for _ in range(2)
    )
    with_special_token.add_special_tokens(["[unused1]"])
    with_prefix_space.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    for tokenizer in (with_special_token, with_prefix_space):
        assert not TokenizerFile(
            ".json", tokenizer.to_str().encode()
        ).ends_words_after_letters()


def test_no_safe_separators_when_tokens_span_words():
    assert (
        find_safe_boundaries(lambda texts: [[len(text)] for text in texts]).separators
        == b""
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES[1:])
def test_count_tokens_overwrites_conflicting_column_without_shuffle(
    odd_docs, tokenizer_dir, name
):
    encode = whole_text_encoder(tokenizer_dir / name)
    counts_df = count_tokens(odd_docs, str(tokenizer_dir / name))
    assert counts_df.columns == odd_docs.columns
    assert all(
        row.n_tokens == len(encode(row.text or "")) for row in counts_df.collect()
    )
    assert "Exchange" not in physical_plan(counts_df)


def test_token_counts_query_handles_edge_case_rows(spark, odd_dir, tokenizer_dir):
    encode = whole_text_encoder(tokenizer_dir / TOKENIZER_FILES[0])
    sizes = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert Counter(token_counts(spark, odd_dir).collect()) == Counter(
        (*row, row[2] > 2048) for row in sizes
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs_df = spark.sql("SELECT string(X'61FF2062') AS text UNION ALL SELECT 'a� b'")
    assert (
        len(
            {
                row.n_tokens
                for row in count_tokens(docs_df, TOKENIZER_FILES[0])
                .drop("text")
                .collect()
            }
        )
        == 1
    )


def test_rejects_unsupported_tokenizer_file_extension():
    with pytest.raises(ValueError, match="ends in .json or .model"):
        TokenizerFile.read("ranks.tiktoken")
