"""Feature extraction for the two document views used by the quality classifiers.

The content view captures word and suffix frequencies, but not page layout. The metadata view
captures categorical metadata, size and layout, but not vocabulary. Each feature is quantized to
one byte, with the content features stored first.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.columns import named
from monthwise.llm.arrays import mix64, parent_indices, list_sizes
from monthwise.llm.words import TokenizedTexts

_WORD_BUCKETS = 256
_ENDING_BUCKETS = 256
_LABEL_BUCKETS = 128
_MEASURES, _KNOTS = 7, 16

CONTENT = slice(0, _WORD_BUCKETS + _ENDING_BUCKETS)
METADATA = slice(CONTENT.stop, CONTENT.stop + _LABEL_BUCKETS + _MEASURES * _KNOTS)
VIEWS = (CONTENT, METADATA)

# ASCII uppercase letters, digits and punctuation.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~""",
)


def label_buckets(columns: Sequence[str]) -> Column:
    """Hash each metadata column's value into a bucket. Null is treated like any other value."""
    hashes = (F.xxhash64(F.lit(name), named(name).cast("string")) for name in columns)
    return F.array(
        *(F.pmod(hash_col, F.lit(_LABEL_BUCKETS)) for hash_col in hashes)
    ).cast("array<int>")


def _histograms(sizes: np.ndarray, buckets: np.ndarray, n_buckets: int) -> np.ndarray:
    flat_idx = parent_indices(sizes) * n_buckets + buckets.astype(np.int64)
    return np.bincount(flat_idx, minlength=len(sizes) * n_buckets).reshape(
        -1, n_buckets
    )


def _content(tokens: TokenizedTexts) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed words and suffixes."""
    byte_pairs = np.ndarray(len(tokens.data) - 1, "<u2", tokens.data, strides=(1,))
    counts = (
        _histograms(tokens.counts, tokens.hashes() % _WORD_BUCKETS, _WORD_BUCKETS),
        _histograms(
            tokens.counts,
            mix64(byte_pairs[tokens.ends - 2]) % _ENDING_BUCKETS,
            _ENDING_BUCKETS,
        ),
    )
    return np.sqrt(np.hstack(counts) / np.maximum(tokens.counts, 1)[:, None])


def _metadata_features(
    texts: list[bytes], n_words: np.ndarray, labels: list[list[int]]
) -> np.ndarray:
    """Encode metadata as multi-hot and text statistics as linear splines, for nonlinear effects."""
    n_bytes = np.maximum(list_sizes(texts), 1)
    n_lines = np.array([text.count(b"\n") + 1 for text in texts])
    compress = zstandard.ZstdCompressor(level=1).compress
    text_stats = [
        np.log2(n_bytes) / 20,
        np.log2(n_bytes / n_lines + 1) / 15,
        n_bytes / np.maximum(n_words, 1) / 15,
        np.array([len(compress(text)) for text in texts]) / n_bytes,
    ]
    for byte_class in _BYTE_CLASSES:
        class_counts = [
            len(text) - len(text.translate(None, byte_class)) for text in texts
        ]
        text_stats.append(np.sqrt(class_counts / n_bytes))
    positions = np.clip(np.column_stack(text_stats), 0, 1) * (_KNOTS - 1)
    spline_basis = np.maximum(1 - np.abs(positions[:, :, None] - np.arange(_KNOTS)), 0)
    bucket_counts = _histograms(
        list_sizes(labels), np.array(labels).ravel(), _LABEL_BUCKETS
    )
    return np.hstack(
        (np.minimum(bucket_counts, 1), spline_basis.reshape(len(texts), -1))
    )


def features(texts: list[bytes], labels: list[list[int]]) -> list[bytes]:
    """Return each document's content and metadata features, packed as one byte per feature."""
    tokens = TokenizedTexts(texts, lower=True)
    matrix = np.hstack(
        (_content(tokens), _metadata_features(texts, tokens.counts, labels))
    )
    return [row.tobytes() for row in np.rint(matrix * 255).astype(np.uint8)]


def to_feature_matrix(packed: Sequence[bytes]) -> np.ndarray:
    """Unpack features into a matrix with one row per document and values in [0, 1]."""
    quantized = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, METADATA.stop)
    return quantized * np.float32(1 / 255)
