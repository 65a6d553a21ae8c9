"""Encode batches of texts with a pretrained tokenizer, segment by segment.

Texts are split at boundaries that no token can span: before whitespace that follows a non-whitespace character. This
keeps tokenizer inputs short and lets repeated segments be served from a cache. A long segment, such as unspaced script
or minified code, is split further at the ends of letter runs if the pre-tokenizer also splits there.
"""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from tallymill.llm.batches import (
    split_texts_by_bytes,
    lengths_to_offsets,
    flatten_bytes,
)
from tallymill.llm.words import Words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTES_PER_ENCODE_CALL = 16 * 1024
MAX_CACHED_SEGMENTS = 500_000
MAX_CACHED_SEGMENT_LENGTH = 48
LONGEST_UNSPLIT = 16 * 1024

# All whitespace characters are below U+3001. SentencePiece also treats U+2581 as a space.
_WHITE_SPACE = [
    chr(code).encode()
    for code in range(0x3001)
    if chr(code).isspace() or code == 0x2581
]
# Synthetic text covering the edge cases in which tokenizers handle whitespace differently.
_PROBE_TEXT = " One,  two's three.\n\nFour 12 345 \n\tfive  é ́e ! ? <|endoftext|> 六 七\r\n of the end.  "
# Matches between a Latin, kana or Han letter and a digit, tab or common punctuation. The probe text covers such cases.
_AFTER_LETTER = re.compile(
    r"(?<=[A-Za-z\u3041-\u3096\u4e00-\u9fa5])(?=[0-9\t,.;/、。，])"
)
_UNSPACED_PROBE_TEXT = "One,two's.H2O;mp3/and/or\tsix，六七。はい、the.end"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `.json` (tokenizers) or `.model` (SentencePiece) file, shipped to executors with the job."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a tokenizer file, resolving relative paths against the `TOKENIZER_DIR` environment variable if set."""
        file_path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / path
        if file_path.suffix not in (".json", ".model"):
            raise ValueError(
                f'A tokenizer file ends in .json or .model, unlike "{path}".'
            )
        return cls(file_path.suffix, file_path.read_bytes())

    def load(self) -> Callable[[list[str]], list[list[int]]]:
        """Return a function that encodes texts to token ids without adding special tokens, truncating or padding."""
        if self.suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: processor.encode(texts, num_threads=1)
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def token_bytes(self) -> np.ndarray | None:
        """Return each token's byte length, indexed by id, or None unless the tokenizer preserves every input byte."""
        if self.suffix == ".model":
            return None
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            tokenizer.normalizer is not None
            or not isinstance(pre_tokenizer, ByteLevel)
            or pre_tokenizer.add_prefix_space
        ):
            return None
        vocab = tokenizer.get_vocab()
        if (
            not all(map(str.isascii, vocab.keys() - tokenizer.get_vocab(False)))
            or ByteLevel.alphabet() - vocab.keys()
        ):
            return None
        return np.bincount(list(vocab.values()), list(map(len, vocab))).astype(np.int64)

    def ends_words_after_letters(self) -> bool:
        """Return whether the tokenizer splits wherever `split_unspaced_text` can, and adds nothing to the chunks."""
        if self.suffix == ".model":
            return False
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.single_word or _AFTER_LETTER.search(f"a{token.content}0")
            for token in added_tokens
        ):
            return False
        normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )

        def pre_tokenize(*texts: str) -> list[str]:
            return [
                word
                for text in texts
                for word, _ in pre_tokenizer.pre_tokenize_str(normalize(text))
            ]

        return pre_tokenize(
            *split_unspaced_text(_UNSPACED_PROBE_TEXT, 1)
        ) == pre_tokenize(_UNSPACED_PROBE_TEXT)


def split_unspaced_text(text: str, min_length: int) -> Iterator[str]:
    """Split text into chunks, each ending at the first end of a letter run after `min_length` characters."""
    start = 0
    while boundary := _AFTER_LETTER.search(text, start + min_length):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@dataclass(frozen=True)
class SplitBoundaries:
    """Separator bytes to split before. They are `implied`, and dropped, if the tokenizer prepends one to every text."""

    separators: bytes
    implied: bool = False

    def split(self, texts: pa.Array) -> Words:
        data, offsets = flatten_bytes(texts)
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        is_candidate = np.zeros(len(data), bool)
        for separator in self.separators:
            is_candidate |= data == separator
        is_candidate[text_starts] = is_candidate[text_starts - 1] = False
        split_points = np.flatnonzero(is_candidate)
        split_points = split_points[~_follows_white_space(data, split_points)]
        starts = np.insert(
            split_points, np.searchsorted(split_points, text_starts), text_starts
        )
        segment_offsets = np.searchsorted(starts, offsets)
        if self.implied:
            data = np.delete(data, split_points)
            starts = starts - np.searchsorted(split_points, starts)
        return Words.cut(data, starts, segment_offsets)


def _follows_white_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(positions), bool)
    preceding_bytes = np.zeros(len(positions), np.int32)
    for width in (1, 2, 3):
        preceding_bytes |= data.take(positions - width, mode="clip").astype(
            np.int32
        ) << 8 * (width - 1)
        mask |= np.isin(
            preceding_bytes,
            [int.from_bytes(space) for space in _WHITE_SPACE if len(space) == width],
        )
    return mask


def find_safe_boundaries(
    encode: Callable[[list[str]], list[list[int]]],
) -> SplitBoundaries:
    """Return the finest split that leaves the probe text's token ids unchanged, falling back to no splitting."""
    [expected_ids] = encode([_PROBE_TEXT])
    for boundaries in (
        SplitBoundaries(b" \n"),
        SplitBoundaries(b" "),
        SplitBoundaries(b" ", implied=True),
    ):
        segments = boundaries.split(pa.array([_PROBE_TEXT]))
        if (
            sum(encode(segments.vocabulary.take(segments.ids).to_pylist()), [])
            == expected_ids
        ):
            return boundaries
    return SplitBoundaries(b"")


class SegmentEncoder:
    """A per-worker tokenizer that keeps only a `summary` of each segment's token ids, such as their count."""

    def __init__(
        self, tokenizer_file: TokenizerFile, summary: Callable[[list[int]], int | bytes]
    ) -> None:
        self._file = tokenizer_file
        self._encode = tokenizer_file.load()
        self._boundaries = find_safe_boundaries(self._encode)
        self._token_bytes = tokenizer_file.token_bytes()
        self._summary = summary
        self._remembered: dict[str, int | bytes] = {}

    @classmethod
    def per_worker(
        cls,
        spark: SparkSession,
        tokenizer_file: TokenizerFile,
        summary: Callable[[list[int]], int | bytes],
    ) -> Callable[[], "SegmentEncoder"]:
        """Return a getter for the worker's encoder, cached in a broadcast variable so it is reused across tasks."""
        encoder_cache = spark.sparkContext.broadcast([])

        def get_or_create_encoder() -> "SegmentEncoder":
            if not encoder_cache.value:
                encoder_cache.value.append(cls(tokenizer_file, summary))
            return encoder_cache.value[0]

        return get_or_create_encoder

    def __call__(self, texts: pa.Array) -> tuple[Words, list]:
        """Return the segments of the texts and the summary of each distinct segment."""
        segments = self._boundaries.split(texts)
        batches = split_texts_by_bytes(segments.vocabulary, BYTES_PER_ENCODE_CALL)
        return segments, [
            summary
            for batch in batches
            for summary in self._summaries(np.asarray(batch).tolist())
        ]

    @cached_property
    def _splits_unspaced(self) -> bool:
        return self._file.ends_words_after_letters()

    def _summaries(self, segments: list[str]) -> list:
        cached_summaries = list(map(self._remembered.get, segments))
        cache_misses = [
            segment
            for segment, summary in zip(segments, cached_summaries)
            if summary is None
        ]
        new_summaries = {
            segment: self._summary(ids)
            for segment, ids in self._encode_segments(cache_misses)
        }
        if len(self._remembered) < MAX_CACHED_SEGMENTS:
            self._remembered.update(
                item
                for item in new_summaries.items()
                if len(item[0]) <= MAX_CACHED_SEGMENT_LENGTH
            )
        return list(map(new_summaries.get, segments, cached_summaries))

    def _encode_segments(self, segments: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each segment with its token ids.

        If token byte lengths are known, interior segments are concatenated and encoded as one text, at half the cost.
        """
        separators = (
            ()
            if self._token_bytes is None
            else tuple(self._boundaries.separators.decode())
        )
        interior, standalone = [], []
        for segment in segments:
            if len(segment) > LONGEST_UNSPLIT and self._splits_unspaced:
                chunks = split_unspaced_text(segment, LONGEST_UNSPLIT)
                yield segment, [
                    token for chunk in chunks for token in self._encode([chunk])[0]
                ]
            else:
                (
                    interior
                    if segment.startswith(separators) and not segment[-1].isspace()
                    else standalone
                ).append(segment)
        interior_ids, *standalone_ids = self._encode(["".join(interior), *standalone])
        yield from zip(standalone, standalone_ids)
        if interior:
            byte_offsets = lengths_to_offsets(
                [len(segment.encode()) for segment in interior]
            )
            token_offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[interior_ids]), byte_offsets
            ).tolist()
            yield from zip(
                interior,
                map(
                    interior_ids.__getitem__,
                    map(slice, token_offsets, token_offsets[1:]),
                ),
            )
