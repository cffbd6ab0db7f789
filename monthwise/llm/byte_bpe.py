"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Both operations are row-wise and need no shuffle. Token ids are stored as packed little-endian
unsigned 32-bit integers, the format training loaders memory-map; `unpack_token_ids` unpacks them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame

from monthwise.functions.columns import ColumnOrName, as_column
from monthwise.llm.corpus import utf8_bytes, with_struct_fields
from monthwise.llm.tasks import Kernel, make_text_udf
from monthwise.llm.vocabulary import read_vocabulary

# The GPT-2 split pattern. BPE merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions where a SPLIT_PATTERN match ends regardless of context: between non-whitespace and
# whitespace, and between a Latin letter, Chinese character or digit and punctuation.
SAFE_BOUNDARY = r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-z一-龥])(?=\p{P})"

TOKEN_ID = np.dtype("<u4")
CHUNK_CHARS = 2**16


class ByteBpe:
    """Byte-level BPE encoder and decoder built from a rank file, without special tokens."""

    def __init__(self, rank_file: bytes, chunk_chars: int = CHUNK_CHARS):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encodings: dict[str, tiktoken.Encoding] = {}
        self._boundary = regex.compile(SAFE_BOUNDARY)
        self._chunk_chars = chunk_chars

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            boundary = self._boundary.search(text, start + self._chunk_chars)
            stop = boundary.start() if boundary else len(text)
            yield text[start:stop]
            start = stop

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._encoding(SPLIT_PATTERN).encode_ordinary(chunk)
        # tiktoken's regex engine overflows its stack on very long runs of whitespace.
        encode_piece = self._encoding(r"(?s).+").encode_ordinary
        return [
            token
            for match in regex.finditer(SPLIT_PATTERN, chunk)
            for token in encode_piece(match[0])
        ]

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids. Long texts are chunked without affecting the ids."""
        parts = (
            np.array(self._encode_chunk(chunk), TOKEN_ID)
            for chunk in self._chunks(text)
        )
        return b"".join(part.tobytes() for part in parts)

    def decode(self, packed: bytes | None) -> bytes | None:
        """Decode packed ids to bytes. Return None for null, truncated or out-of-vocabulary ids."""
        if packed is None or len(packed) % TOKEN_ID.itemsize:
            return None
        ids = np.frombuffer(packed, TOKEN_ID)
        step = self._chunk_chars
        decode = self._encoding(SPLIT_PATTERN).decode_bytes
        try:
            return b"".join(
                decode(ids[i : i + step].tolist()) for i in range(0, len(ids), step)
            )
        except KeyError:
            return None


def encode(
    docs: DataFrame,
    rank_file: str,
    verify: bool = False,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add `token_ids` (packed) and `n_tokens`, matching tiktoken's encoding of each full text.

    Null or empty text has no tokens. Special tokens are encoded as ordinary text, and invalid UTF-8
    is replaced with U+FFFD. `verify` also adds `round_trips`: whether the ids decode to the
    original bytes. Unlike a separate `decode` call, this needs no second Python worker per task.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def make_kernel() -> Kernel:
        codec = ByteBpe(ranks.value, chunk_chars)

        def encode_batch(texts: list[bytes]) -> Iterator[list]:
            yield (
                packed := [
                    codec.encode(text.decode(errors="replace")) for text in texts
                ]
            )
            yield [len(ids) // TOKEN_ID.itemsize for ids in packed]
            if verify:
                yield [codec.decode(ids) == text for ids, text in zip(packed, texts)]

        return encode_batch

    schema = "token_ids binary, n_tokens bigint" + (
        ", round_trips boolean" if verify else ""
    )
    return with_struct_fields(docs, make_text_udf(make_kernel, schema)(utf8_bytes()))


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Add `decoded`, the raw bytes of `token_ids`, which may begin or end mid-character.

    The result is null where the ids are null, truncated or out of vocabulary.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def make_kernel() -> Kernel:
        codec = ByteBpe(ranks.value)
        return lambda batch: list(map(codec.decode, batch))

    return df.withColumn("decoded", make_text_udf(make_kernel, "binary")("token_ids"))


def unpack_token_ids(token_ids: ColumnOrName = "token_ids") -> Column:
    """Unpack binary token ids into an integer array, preserving nulls."""

    def unpack_batch(batch: list[bytes | None]) -> list[np.ndarray | None]:
        return [None if ids is None else np.frombuffer(ids, "<i4") for ids in batch]

    return make_text_udf(lambda: unpack_batch, "array<int>")(as_column(token_ids))
