"""Token counting with a cache keyed by content digest and tokenizer digest.

Cache misses are deduplicated and tokenized once, and their counts are appended to the cache.
Recounting a corpus after a small change therefore costs little more than hashing it.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.core.execution import settle
from monthwise.core.skew import SizedCheckpoint, join_lookup, checkpoint_and_measure
from monthwise.functions.columns import scratch_name
from monthwise.llm.arrays import sizes_to_offsets, list_sizes
from monthwise.llm.tasks import rebatch_by_bytes, make_text_udf
from monthwise.llm.vocabulary import read_vocabulary
from monthwise.llm.words import byte_strings
from monthwise.sources import storage

TokenCounter = Callable[[list[bytes]], np.ndarray]

_CACHE_SCHEMA = "digest binary, n_tokens bigint"
# Options that make matching an added token depend on the surrounding text.
_CONTEXT_OPTIONS = ("lstrip", "rstrip", "single_word")
_PIECE_CACHE_SIZE = 600_000
_COUNT_BATCH_BYTES = 2**22
_ENCODE_BATCH_BYTES = 2**18


def _make_batched_counter(encode: Callable[[list[str]], list]) -> TokenCounter:
    """Build a token counter that encodes in small batches to limit memory use.

    The tokenizer libraries hold about 100 bytes per token until a call returns.
    """

    def count_tokens(texts: list[bytes]) -> np.ndarray:
        strings = byte_strings(b"".join(texts), sizes_to_offsets(list_sizes(texts)))
        batches = rebatch_by_bytes([(strings,)], _ENCODE_BATCH_BYTES)
        counts = [
            list_sizes(encode([text.decode() for text in batch]))
            for (batch,) in batches
        ]
        return np.concatenate([np.empty(0, np.int64), *counts])

    return count_tokens


def _piece_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of context-independent token boundaries for every byte after the first.

    A token always starts at a space or newline after a visible character, at a letter after such
    a newline, and at a comma or period after an ASCII letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    ends_visible = (data > ord(" ")) & (data <= ord("~"))
    # Two-byte characters from U+00C0 onwards are never whitespace.
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    next_bytes = data[1:]
    is_first_newline = ends_visible[:-1] & (next_bytes == ord("\n"))
    starts = is_first_newline | ends_visible[:-1] & (next_bytes == ord(" "))
    starts[1:] |= is_first_newline[:-1] & is_letter[2:]
    return starts | is_letter[:-1] & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )


def _make_cached_counter(count: TokenCounter) -> TokenCounter:
    """Build a counter that splits texts into independent pieces and caches their token counts."""
    cache: dict[bytes, int] = {}

    def count_tokens(texts: list[bytes]) -> np.ndarray:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets(list_sizes(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _piece_starts(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        encoded = byte_strings(data, piece_offsets).dictionary_encode()
        pieces = encoded.dictionary.to_pylist()
        if len(cache) > _PIECE_CACHE_SIZE:
            cache.clear()
        misses = [piece for piece in pieces if piece not in cache]
        cache.update(zip(misses, count(misses).tolist()))
        counts = np.fromiter(map(cache.get, pieces), np.int64, len(pieces))
        cumulative_counts = sizes_to_offsets(counts[encoded.indices.to_numpy()])
        return np.diff(cumulative_counts[np.searchsorted(piece_offsets, text_offsets)])

    return count_tokens


def _uses_gpt2_pretokenizer(config: dict) -> bool:
    """Check whether the tokenizer splits on the GPT-2 pattern that `_piece_starts` assumes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            set(token["content"]) & set(" \n,.")
            or any(map(token.get, _CONTEXT_OPTIONS))
            for token in config["added_tokens"]
        )
    )


def _make_tokenizers_counter(content: bytes) -> TokenCounter:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    counter = _make_batched_counter(
        lambda batch: tokenizer.encode_batch_fast(batch, False, False)
    )
    return (
        _make_cached_counter(counter)
        if _uses_gpt2_pretokenizer(json.loads(content))
        else counter
    )


def _make_sentencepiece_counter(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return _make_batched_counter(lambda batch: processor.encode(batch, num_threads=1))


_LIBRARIES = {
    ".json": ("tokenizers", _make_tokenizers_counter),
    ".model": ("sentencepiece", _make_sentencepiece_counter),
}


def as_written(text: Column) -> Column:
    """Return the text unchanged (no-op normalisation)."""
    return text


@dataclass(frozen=True)
class TokenCountResult:
    """Documents with an `n_tokens` column, and the number of distinct cache misses encoded."""

    docs: DataFrame
    encoded: int


class TokenCountCache:
    """Persistent token count cache for a tokenizers `.json` or sentencepiece `.model` file.

    Tokenizers can share a cache directory. It is partitioned by a digest of the tokenizer file
    and library version, so a changed tokenizer never reads stale counts.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer_file: str):
        suffix = os.path.splitext(tokenizer_file)[1]
        if suffix not in _LIBRARIES:
            raise ValueError(
                f"{tokenizer_file} must end in one of {', '.join(_LIBRARIES)}"
            )
        library, self._counter = _LIBRARIES[suffix]
        self._spark = spark
        self._content = read_vocabulary(tokenizer_file)
        version_tag = f"{library} {version(library)}\n".encode()
        self.path = f"{cache_dir}/tokenizer={hashlib.sha256(version_tag + self._content).hexdigest()}"

    def entries(self) -> DataFrame:
        """Read the cached `digest` and `n_tokens`. Concurrent runs may have written duplicates."""
        if not storage.exists(self._spark, self.path):
            return self._spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(self.path)

    def count(
        self, docs: DataFrame, normalise: Callable[[Column], Column] = as_written
    ) -> TokenCountResult:
        """Count the tokens in each normalised text, excluding BOS, EOS and padding tokens.

        Null texts have zero tokens, and invalid UTF-8 bytes are replaced with U+FFFD. Special
        tokens inside a text follow the library's default handling.
        """
        content = F.make_valid_utf8(
            F.coalesce(normalise(F.col("text")), F.lit(""))
        ).cast("binary")
        digest = F.unhex(F.sha2(content, 256))
        digests_df = settle(docs.select(digest.alias("digest")).distinct())
        missing_digests = checkpoint_and_measure(
            digests_df.join(self.entries(), "digest", "left_anti"), settle
        )
        if missing_digests.rows:
            self._append(
                docs.select(digest.alias("digest"), content.alias("content")),
                missing_digests,
            )

        join_key = scratch_name("digest")
        counts_df = (
            self.entries()
            .join(digests_df, "digest", "left_semi")
            .groupBy("digest")
            .min("n_tokens")
        )
        keyed_df = docs.withColumn(join_key, digest).drop("n_tokens")
        joined_df = join_lookup(
            keyed_df,
            checkpoint_and_measure(counts_df.toDF(join_key, "n_tokens"), settle),
            [join_key],
        )
        return TokenCountResult(joined_df.drop(join_key), missing_digests.rows)

    def _append(self, contents_df: DataFrame, missing_digests: SizedCheckpoint) -> None:
        """Tokenize the cache misses and append their counts.

        Both join strategies shuffle the texts once, after map-side deduplication.
        """
        if missing_digests.fits_broadcast:
            misses_df = contents_df.join(
                F.broadcast(missing_digests.frame), "digest", "left_semi"
            )
            misses_df = misses_df.dropDuplicates(["digest"])
        else:
            misses_df = contents_df.dropDuplicates(["digest"]).join(
                missing_digests.frame.hint("merge"), "digest"
            )
        vocabulary = self._spark.sparkContext.broadcast(self._content)
        make_counter = self._counter
        count_udf = make_text_udf(
            lambda: make_counter(vocabulary.value), "bigint", _COUNT_BATCH_BYTES
        )
        counts_df = misses_df.select("digest", count_udf("content").alias("n_tokens"))
        counts_df.write.mode("append").parquet(self.path)
