"""Persistent positional inverted index for exact phrase and proximity search over a corpus.

The index is partitioned by document into segments of bounded size. It is stored as a Parquet table
with one row per segment and term, holding the term's positions in that segment. Postings lists
therefore stay bounded even for frequent terms, and building the index requires no shuffle.

A search reads the rows for the query terms and groups them by segment. For each phrase, it takes
the postings of the rarest term, subtracts that term's offset in the phrase, and intersects them
with the postings of the remaining terms in ascending frequency order.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.core.execution import settle
from monthwise.core.frames import union_all
from monthwise.core.skew import checkpoint_and_measure
from monthwise.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    parent_indices,
    batch_slices,
    ranges,
    list_sizes,
)
from monthwise.llm.corpus import utf8_bytes
from monthwise.llm.tasks import iter_batch_columns, rebatch_by_bytes
from monthwise.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts, byte_strings
from monthwise.models.batches import Batches, Columns, map_batches, map_groups
from monthwise.sources.sinks import write_parquet

SEGMENT_BYTES = 2**23
# Queries are broadcast in blocks of about this size, one block at a time.
QUERY_BLOCK_BYTES = 2**23

# Each segment has an extra row, keyed by the empty term, that lists its documents.
_SCHEMA = "segment bigint, term binary, postings binary, doc_ids array<bigint>, n_words array<int>"
_CONTENTS_TERM = b""
_GAP = np.dtype("<u4")
_CANDIDATES_PER_BATCH = 2**19
_PHRASES_PER_BATCH = 2**15


def _tokenize(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts(texts, LOWER_ALPHANUMERIC, lower=True)


def _build_segment_rows(
    texts: list[bytes], doc_ids: list[int | None], segment_id: int
) -> Iterator[Columns]:
    tokens = _tokenize(texts)
    yield {
        "segment": [segment_id],
        "term": [_CONTENTS_TERM],
        "postings": [b""],
        "doc_ids": [doc_ids],
        "n_words": [tokens.counts],
    }
    term_ids, terms = tokens.codes()
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype(_GAP)
    offsets = sizes_to_offsets(np.bincount(term_ids, minlength=len(terms)))
    gaps = np.diff(positions, prepend=_GAP.type(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    yield {
        "segment": np.full(len(terms), segment_id),
        "term": terms,
        "postings": byte_strings(gaps, offsets * _GAP.itemsize),
        "doc_ids": pa.nulls(len(terms)),
        "n_words": pa.nulls(len(terms)),
    }


class _Phrases(NamedTuple):
    """Phrase `i` belongs to query `items[i]` and has `sizes[i]` term ids from `codes[starts[i]]`."""

    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]
    n_terms: int


@dataclass(frozen=True)
class PositionalIndex:
    """An index that treats each input row as a document, identified by `segment` and `slot`.

    Rows with a null or duplicate id are therefore indexed like any other.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, index_dir: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index every word of every text and write the index to `index_dir`."""

        def index_partition(batches: Batches) -> Iterator[Columns]:
            for texts, doc_ids, row_ids in rebatch_by_bytes(
                iter_batch_columns(batches), segment_bytes
            ):
                yield from _build_segment_rows(texts, doc_ids, row_ids[0])

        texts = docs.select(
            utf8_bytes(),
            F.col("doc_id").cast("bigint"),
            F.monotonically_increasing_id(),
        )
        write_parquet(
            map_batches(texts, index_partition, _SCHEMA), index_dir, "postings"
        )
        return cls.load(docs.sparkSession, index_dir)

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> PositionalIndex:
        """Load the index that `build` wrote to `index_dir`."""
        return cls(spark.read.schema(_SCHEMA).parquet(f"{index_dir}/postings"))

    def documents(self) -> DataFrame:
        """Return `segment`, `slot`, `doc_id` and `n_words` for every document."""
        exploded = F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias(
            "slot", "document"
        )
        slots = self.rows.filter(F.col("term") == _CONTENTS_TERM).select(
            "segment", exploded
        )
        n_words = F.col("document.n_words").cast("bigint").alias("n_words")
        return slots.select(
            "segment", "slot", F.col("document.doc_ids").alias("doc_id"), n_words
        )

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find phrase matches for the query items (`item_id`, `text`).

        Each run of `window` consecutive words in an item is a phrase. A shorter item is a single
        phrase, and an item without words has none. A phrase matches where its words appear in
        order, with at most `slop` intervening words in total.

        Returns `segment`, `slot`, `doc_id`, `item_id` as a string, and the zero-based word span
        [`start`, `end`). Overlapping matches of the same item are merged.
        """
        normalized = items.select(
            F.col("item_id").cast("string"), utf8_bytes().alias("text")
        )
        queries = checkpoint_and_measure(normalized.distinct(), settle)
        n_blocks = max(1, math.ceil(queries.size / block_bytes))
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        return union_all(
            self._search_block(
                queries.frame.filter(block_id == i).toArrow(), window, slop
            )
            for i in range(n_blocks)
        )

    def _search_block(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        spark = self.rows.sparkSession
        tokens = _tokenize(items["text"].to_pylist())
        term_ids, terms = tokens.codes()
        phrase_counts = np.where(
            tokens.counts > 0, np.maximum(tokens.counts - window + 1, 1), 0
        )
        item_idx = parent_indices(phrase_counts)
        starts = ranges(tokens.offsets[:-1], phrase_counts)
        sizes = np.minimum(tokens.counts, window)[item_idx]
        arrays = (
            values.astype(np.int32) for values in (term_ids, starts, sizes, item_idx)
        )
        broadcast_phrases = spark.sparkContext.broadcast(
            (*arrays, items["item_id"].to_pylist(), len(terms))
        )

        term_lookup = {
            "term": [*terms.to_pylist(), _CONTENTS_TERM],
            "code": np.arange(len(terms) + 1),
        }
        query_postings = self.rows.join(
            F.broadcast(spark.createDataFrame(pa.table(term_lookup))), "term"
        )
        matches = map_groups(
            query_postings.drop("term"),
            ["segment"],
            lambda segment: _match_segment(
                segment, _Phrases(*broadcast_phrases.value), slop
            ),
            "segment bigint, slot int, doc_id bigint, item_id string, start int, end int",
        )
        materialized = settle(matches)
        broadcast_phrases.unpersist()
        return materialized


class _Postings:
    """One segment's postings for the query terms, packed into sorted (term id, position) keys."""

    def __init__(self, term_ids: np.ndarray, postings_lists: list[bytes], n_terms: int):
        sizes = list_sizes(postings_lists) // _GAP.itemsize
        prefix_sums = sizes_to_offsets(np.frombuffer(b"".join(postings_lists), _GAP))
        keys = prefix_sums[1:] + np.repeat(
            (term_ids << 32) - prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes
        )
        self._keys = np.append(keys, 2**62)
        self.counts = np.zeros(n_terms, np.int64)
        self.counts[term_ids] = sizes
        self._offsets = sizes_to_offsets(self.counts)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated postings lists of the given terms."""
        return (
            self._keys[ranges(self._offsets[term_ids], self.counts[term_ids])]
            & 0xFFFFFFFF
        )

    def next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one; out of range if none exists."""
        return self._keys[np.searchsorted(self._keys, (term_ids << 32) + positions)] - (
            term_ids << 32
        )


def _match_segment(segment: pa.RecordBatch, phrases: _Phrases, slop: int) -> Columns:
    ordered = segment.sort_by("code")
    term_rows, (contents,) = ordered[:-1], ordered[-1:].to_pylist()
    postings = _Postings(
        term_rows["code"].to_numpy(), term_rows["postings"].to_pylist(), phrases.n_terms
    )
    doc_offsets = sizes_to_offsets(np.array(contents["n_words"]))

    missing_cumsum = sizes_to_offsets(postings.counts[phrases.codes] == 0)
    candidates = np.flatnonzero(
        missing_cumsum[phrases.starts] == missing_cumsum[phrases.starts + phrases.sizes]
    )
    spans = [np.empty((3, 0), np.int64)]
    for size in np.unique(phrases.sizes[candidates]):
        same_size = candidates[phrases.sizes[candidates] == size]
        for batch in np.array_split(
            same_size, math.ceil(len(same_size) / _PHRASES_PER_BATCH)
        ):
            term_ids = phrases.codes[
                phrases.starts[batch, None] + np.arange(size)
            ].astype(np.int64)
            for rows, first_pos, last_pos in _find_occurrences(
                postings, term_ids, slop
            ):
                slots = np.searchsorted(doc_offsets, first_pos, "right") - 1
                within_doc = last_pos < doc_offsets[slots + 1]
                span_keys = slots << 32 | phrases.items[batch[rows]]
                spans.append(
                    merge_spans(
                        span_keys[within_doc],
                        first_pos[within_doc],
                        last_pos[within_doc] + 1,
                    )
                )

    span_keys, starts, ends = merge_spans(*map(np.concatenate, zip(*spans)))
    slots = span_keys >> 32
    return {
        "segment": np.full(len(slots), contents["segment"]),
        "slot": slots,
        "doc_id": pa.array(contents["doc_ids"], pa.int64()).take(slots),
        "item_id": [phrases.item_ids[i] for i in (span_keys & 0xFFFFFFFF).tolist()],
        "start": starts - doc_offsets[slots],
        "end": ends - doc_offsets[slots],
    }


def _find_occurrences(
    postings: _Postings, term_ids: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (row, first position, last position) matches. Each input row is a phrase."""
    size = term_ids.shape[1]
    all_rows = np.arange(len(term_ids))
    by_rarity = np.argsort(postings.counts[term_ids], axis=1, kind="stable")
    rarest_terms = term_ids[all_rows, by_rarity[:, 0]]
    for batch in batch_slices(
        postings.counts[rarest_terms] * (slop + 1), _CANDIDATES_PER_BATCH
    ):
        rows = np.repeat(all_rows[batch], postings.counts[rarest_terms[batch]])
        first_pos = postings.positions(rarest_terms[batch]) - by_rarity[rows, 0]
        # A match may start up to `slop` words earlier.
        rows = np.repeat(rows, slop + 1)
        first_pos = (first_pos[:, None] - np.arange(slop + 1)).ravel()
        for rank in range(1, size):
            offsets = by_rarity[rows, rank]
            expected_pos = first_pos + offsets
            within_slop = (
                postings.next(term_ids[rows, offsets], expected_pos)
                <= expected_pos + slop
            )
            rows = rows[within_slop]
            first_pos = first_pos[within_slop]

        last_pos = first_pos + size - 1
        if slop:
            valid_start = postings.next(term_ids[rows, 0], first_pos) == first_pos
            rows, first_pos, last_pos = (
                rows[valid_start],
                first_pos[valid_start],
                first_pos[valid_start],
            )
            for offset in range(1, size):
                last_pos = postings.next(term_ids[rows, offset], last_pos + 1)
                within_slop = last_pos <= first_pos + offset + slop
                rows = rows[within_slop]
                first_pos = first_pos[within_slop]
                last_pos = last_pos[within_slop]
        yield rows, first_pos, last_pos
