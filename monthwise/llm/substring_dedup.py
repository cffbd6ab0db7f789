"""Remove passages that already occurred earlier in the corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so text is partitioned by
content. Each window of words has an anchor (minimizer): its half-length n-gram with the smallest
hash. Equal windows have equal anchors, so only windows with the same anchor need to be compared:

1. Count anchors across the corpus. Windows with a unique anchor cannot be duplicates.
2. Merge the remaining windows into passages and partition them, colocating equal windows.
3. Index each shard, query the index with the shard's own passages, and report the spans that
   match a full window of an earlier passage.

Hashes are only used for partitioning. Matching compares the words themselves, so it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import join_large
from monthwise.functions.columns import named, scratch_name
from monthwise.llm.arrays import (
    run_start_mask,
    find_in_sorted,
    merge_spans,
    mix64,
    sizes_to_offsets,
    parent_indices,
    ranges,
    find_runs,
    list_sizes,
    decompress_records,
)
from monthwise.llm.corpus import Corpus, utf8_bytes, with_struct_fields
from monthwise.llm.fm_index import FMIndex
from monthwise.llm.shared_keys import OCCURRENCE, find_shared_keys
from monthwise.llm.tasks import (
    iter_batch_columns,
    rebatch_by_bytes,
    iter_rows,
    make_text_udf,
)
from monthwise.llm.words import TokenizedTexts, ngram_hashes
from monthwise.models.batches import Batches, Columns, map_batches

_BYTES_PER_WORD = 5
# Anchors first seen in a long document get one routing key per segment of this many words.
_STRETCH_WORDS = 1024
# Approximate number of frequent passages a task caches to avoid shuffling their text twice.
_PASSAGE_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for partitioning windows into shards. They do not affect the results.

    A window is routed by its anchor's first occurrence, which keeps duplicated text in long
    passages. An anchor with more than `frequent` occurrences gets its own routing key; above
    `crowded` occurrences, each distinct window does. This bounds the distinct text per key.
    """

    shard_words: int = 2**19
    frequent: int = 32
    crowded: int = 4096


class _Passage(NamedTuple):
    """The words in [`start`, `end`). `text` is None for a duplicate of an emitted passage."""

    text: bytes | None
    route: int
    doc_id: int
    start: int
    end: int


def find_repeated_spans(
    corpus: Corpus, window: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return `doc_id`, `start` and `end` of the zero-based word spans covered by repeated windows.

    A window is repeated if the same words occur in a document with a lower id, or start earlier in
    the same document. A document's spans may overlap.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def extract_anchor_keys(
        texts: list[bytes],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts)
        _, anchors, keys = _find_anchors(words, words.hashes(), window)
        anchors = anchors[run_start_mask(anchors)]
        text_indices = np.searchsorted(words.offsets, anchors, "right") - 1
        return text_indices, anchors - words.offsets[text_indices], keys[anchors]

    expected_anchors = corpus.text_bytes / _BYTES_PER_WORD * 2 / (window // 2 + 2)
    shared_anchors = find_shared_keys(
        corpus.docs, extract_anchor_keys, expected_anchors
    )
    # Sort by id so that each task emits its earliest occurrence of a passage.
    candidates = join_large(
        corpus.docs, shared_anchors.select("doc_id", "shared"), "doc_id"
    )
    sorted_docs = candidates.sortWithinPartitions("doc_id").select(
        utf8_bytes(), shared_anchors["shared"], "doc_id"
    )
    passages = map_batches(
        sorted_docs,
        lambda batches: _route_passages(batches, window, sharding),
        "text binary, route bigint, doc_id bigint, start int, end int",
    )
    return map_batches(
        passages.repartition("route").sortWithinPartitions("route", "doc_id", "start"),
        lambda batches: _search_partition(batches, window, sharding.shard_words),
        "doc_id bigint, start int, end int",
    )


def remove_repeats(
    docs: DataFrame, window: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add `kept_text`, `n_words`, `n_removed` and `removed` (the removed word spans).

    Words are split on ASCII whitespace and compared without normalization. Every word covered by
    a repeated window is removed; repeats are detected on the original input. Remaining whitespace
    is preserved, so a text without repeats is unchanged, and a null text stays null.

    Rows with a null id are excluded from matching and keep their full text. For duplicate ids,
    only the row whose text sorts last is returned.
    """
    result_col = scratch_name("cut")
    return with_struct_fields(
        _with_dedup_result(docs, result_col, window, sharding), F.col(result_col)
    ).drop(result_col)


def drop_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Replace `text` with the deduplicated text from `remove_repeats`, adding no columns.

    Documents that lose all their words are dropped. `n_chars`, if present, is updated for changed texts.
    """
    result_col = scratch_name("cut")
    result = F.col(result_col)
    deduped = _with_dedup_result(docs, result_col, window, ShardingConfig())
    updates = {"text": result["kept_text"]}
    if "n_chars" in docs.columns:
        length = F.char_length(result["kept_text"]).cast(
            docs.schema["n_chars"].dataType
        )
        updates["n_chars"] = F.when(result["n_removed"] > 0, length).otherwise(
            F.col("n_chars")
        )
    remaining = deduped.filter(
        (result["n_removed"] == 0) | (result["n_removed"] < result["n_words"])
    )
    return remaining.withColumns(updates).drop(result_col)


def _with_dedup_result(
    docs: DataFrame, result_col: str, window: int, sharding: ShardingConfig
) -> DataFrame:
    corpus = Corpus.of(docs)
    grouped_spans = find_repeated_spans(corpus, window, sharding).groupBy("doc_id")
    spans_by_doc = grouped_spans.agg(
        F.flatten(F.collect_list(F.array("start", "end"))).alias(result_col)
    )
    docs_with_spans = join_large(corpus.docs, spans_by_doc, "doc_id", "left")
    all_docs = docs_with_spans.select(
        *map(named, docs.columns), result_col
    ).unionByName(docs.filter(F.col("doc_id").isNull()), allowMissingColumns=True)
    remove_spans_udf = make_text_udf(
        lambda: _remove_spans,
        "kept_text binary, n_words bigint, n_removed bigint, "
        "removed array<struct<start:int,end:int>>",
    )
    kept_text = F.when(
        F.col("text").isNotNull(), F.col(result_col)["kept_text"].cast("string")
    )
    deduped = all_docs.withColumn(
        result_col, remove_spans_udf(utf8_bytes(), result_col)
    )
    return deduped.withColumn(
        result_col, F.col(result_col).withField("kept_text", kept_text)
    )


def _find_anchors(
    words: TokenizedTexts, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start of each window, the start of its anchor, and the n-gram hash at each word."""
    ngram_size = (window + 1) // 2
    keys = ngram_hashes(hashes, ngram_size)
    # Store the position in the low bits so that ties resolve to the leftmost n-gram.
    rolling_min = keys >> 32 << 32 | np.arange(len(keys), dtype=np.uint64)
    n_covered = 1
    n_candidates = window - ngram_size + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_covered = n_covered + step
    windows = words.windows(window)
    return windows, (rolling_min[windows] & 0xFFFFFFFF).astype(np.int64), keys


def _split_passages(
    words: TokenizedTexts,
    shared_anchors: list[bytes],
    window: int,
    sharding: ShardingConfig,
) -> tuple[np.ndarray, ...]:
    """Return each passage's text index, start, exclusive end, routing key and is-frequent flag."""
    parts = [decompress_records(blob, OCCURRENCE) for blob in shared_anchors]
    occurrences = np.concatenate(parts)
    text_indices = parent_indices(list_sizes(parts))
    is_frequent = occurrences["count"] > sharding.frequent
    first_positions = occurrences["first_place"]
    group = np.where(is_frequent, ~first_positions, first_positions // _STRETCH_WORDS)
    anchor_routes = mix64(mix64(occurrences["first_doc"]) ^ group.astype(np.uint64))

    hashes = words.hashes()
    windows, anchors, _ = _find_anchors(words, hashes, window)
    anchors = find_in_sorted(
        words.offsets[text_indices] + occurrences["place"], anchors
    )
    windows = windows[anchors >= 0]
    anchors = anchors[anchors >= 0]
    routes = anchor_routes[anchors]
    if (is_hot_key := occurrences["count"][anchors] > sharding.crowded).any():
        routes[is_hot_key] = ngram_hashes(hashes, window)[windows[is_hot_key]]

    # First-occurrence positions must increase within a passage, so it has no internal repeats.
    is_start = (
        run_start_mask(routes)
        | run_start_mask(windows - np.arange(len(windows)))
        | run_start_mask(text_indices[anchors])
    )
    is_start[1:] |= (np.diff(anchors) != 0) & (np.diff(first_positions[anchors]) <= 0)
    run_starts, sizes = find_runs(is_start)
    starts = windows[run_starts]
    first_anchors = anchors[run_starts]
    routes = routes[run_starts].view(np.int64)
    return (
        text_indices[first_anchors],
        starts,
        starts + sizes + window - 1,
        routes,
        is_frequent[first_anchors],
    )


def _route_passages(
    batches: Batches, window: int, sharding: ShardingConfig
) -> Iterator[Columns]:
    seen: set[bytes] = set()
    for texts, shared_anchors, doc_ids in rebatch_by_bytes(iter_batch_columns(batches)):
        words = TokenizedTexts(texts)
        text_indices, starts, ends, routes, is_frequent = _split_passages(
            words, shared_anchors, window, sharding
        )
        byte_bounds = words.starts[starts].tolist(), words.ends[ends - 1].tolist()
        passages, is_new = [], np.zeros(len(text_indices), bool)
        for i, (byte_start, byte_end, should_cache) in enumerate(
            zip(*byte_bounds, is_frequent.tolist())
        ):
            passage = words.data[byte_start:byte_end]
            if should_cache and passage in seen:
                continue
            if should_cache:
                seen.add(passage)
            passages.append(passage)
            is_new[i] = True
        if len(seen) > _PASSAGE_CACHE_SIZE:
            seen.clear()

        spans = (
            np.array(doc_ids)[text_indices],
            starts - words.offsets[text_indices],
            ends - words.offsets[text_indices],
        )
        yield _Passage(
            passages, routes[is_new], *(column[is_new] for column in spans)
        )._asdict()
        duplicate_spans = merge_spans(*(column[~is_new] for column in spans))
        duplicate_routes = mix64(duplicate_spans[0]).view(np.int64)
        yield _Passage(
            [None] * len(duplicate_routes), duplicate_routes, *duplicate_spans
        )._asdict()


def _search_partition(
    batches: Batches, window: int, shard_words: int
) -> Iterator[Columns]:
    """Split a partition's sorted passages into shards and search each for repeats."""
    shard, buffered_words = [], 0
    for passage in map(_Passage._make, iter_rows(batches)):
        shard.append(passage)
        buffered_words += passage.end - passage.start
        if buffered_words >= shard_words:
            spans, shard = _search_shard(shard, window)
            buffered_words = 0
            yield spans
    if buffered_words:
        yield _search_shard(shard, window)[0]


def _search_shard(shard: list[_Passage], window: int) -> tuple[Columns, list[_Passage]]:
    """Return a shard's repeated spans and the passages to carry over for its last routing key."""
    texts, *numeric_columns = zip(*shard)
    routes, doc_ids, starts, ends = (np.array(values) for values in numeric_columns)
    words = TokenizedTexts([text or b"" for text in texts])
    symbols, vocabulary = words.codes()

    # Only earlier matches count, so a group's first passage is not queried, nor its last indexed.
    is_group_start = run_start_mask(routes)
    first_index_by_text: dict[bytes | None, int] = {}
    is_original = np.array(
        [first_index_by_text.setdefault(text, i) == i for i, text in enumerate(texts)]
    )
    indexed = np.flatnonzero(is_original[:-1] & ~is_group_start[1:])
    queried = np.flatnonzero(~is_group_start)

    def get_sequences(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            symbols[ranges(words.offsets[indices], words.counts[indices])],
            words.counts[indices],
        )

    index = FMIndex(*get_sequences(indexed), len(vocabulary), window)
    lengths, sources = index.matching_statistics(*get_sequences(queried))
    full_matches = np.flatnonzero(lengths >= window)
    offsets = sizes_to_offsets(words.counts[queried])
    query_indices = np.searchsorted(offsets, full_matches, "right") - 1
    has_earlier_source = indexed[sources[full_matches]] < queried[query_indices]
    hits = queried[query_indices[has_earlier_source]]
    match_starts = (
        starts[hits] + (full_matches - offsets[query_indices])[has_earlier_source]
    )

    duplicates = np.flatnonzero(words.counts == 0)
    spans = merge_spans(
        doc_ids[np.append(hits, duplicates)],
        np.append(match_starts, starts[duplicates]),
        np.append(match_starts + window, ends[duplicates]),
    )
    has_new_windows = (
        np.bincount(hits, minlength=len(shard)) < words.counts - window + 1
    )
    carryover = np.flatnonzero(has_new_windows & (routes == routes[-1]))
    return dict(zip(("doc_id", "start", "end"), spans)), [shard[i] for i in carryover]


def _remove_spans(texts: list[bytes], spans: list[list[int] | None]) -> tuple:
    words = TokenizedTexts(texts)
    span_lists = [text_spans or [] for text_spans in spans]
    bounds = np.array(
        [bound for text_spans in span_lists for bound in text_spans], np.int64
    )
    text_indices, starts, ends = merge_spans(
        parent_indices(list_sizes(span_lists) // 2), bounds[::2], bounds[1::2]
    )
    removed = [[] for _ in texts]
    for i, start, end in zip(text_indices.tolist(), starts.tolist(), ends.tolist()):
        removed[i].append((start, end))

    kept_texts = list(texts)
    for i in set(text_indices.tolist()):
        word_slice = slice(words.offsets[i], words.offsets[i + 1])
        byte_starts, byte_ends = (
            offsets[word_slice] - words.origins[i]
            for offsets in (words.starts, words.ends)
        )
        segments, cursor = [], 0
        for start, end in removed[i]:
            # Also remove the whitespace after the span, or before it if the span ends the text.
            if end < len(byte_starts):
                segments.append(texts[i][cursor : byte_starts[start]])
                cursor = byte_starts[end]
            else:
                segments.append(texts[i][cursor : byte_ends[start - 1] if start else 0])
                cursor = len(texts[i])
        kept_texts[i] = b"".join([*segments, texts[i][cursor:]])
    n_removed = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    return kept_texts, words.counts, n_removed, removed
