"""Find document keys, such as n-gram hashes, that occur more than once in a corpus.

There are about as many keys as words, so they are shuffled in compressed blobs instead of as rows:

1. Each task processes its documents in batches. For each distinct key in a batch, it sends one
   request to the key's bucket and defers the remaining occurrences (flagged `parked`). Even a key
   that appears in every document therefore adds only one record per batch to its bucket.
2. Each bucket sums the counts in its requests and responds to those with a duplicated key.
3. Each batch's responses are joined with its deferred occurrences and grouped by document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.arrays import (
    run_start_mask,
    mix64,
    compress_records,
    find_runs,
    decompress_records,
)
from monthwise.llm.corpus import utf8_bytes
from monthwise.llm.tasks import iter_batch_columns, rebatch_by_bytes
from monthwise.models.batches import Batches, Columns, map_batches, map_groups

# Returns each occurrence's text index, position within that text (ascending), and key.
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]

# A key occurrence, with the key's corpus-wide count and the location of its first occurrence.
OCCURRENCE = np.dtype(
    [
        ("doc", "i8"),
        ("place", "i4"),
        ("count", "i8"),
        ("first_doc", "i8"),
        ("first_place", "i4"),
    ]
)
_KEY_REQUEST = np.dtype(
    [("key", "u8"), ("count", "i4"), ("doc", "i8"), ("place", "i4")]
)

KEYS_PER_BATCH = 2**19
KEYS_PER_BUCKET = 2**19


def find_shared_keys(
    docs: DataFrame, extract_keys: KeyExtractor, expected_keys: float
) -> DataFrame:
    """Return `doc_id`, `n_shared` and `shared` for each document that has a duplicated key.

    `shared` holds those keys' occurrences, sorted by position and compressed. Document ids must be
    unique. `expected_keys` only determines the number of buckets.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, math.ceil(expected_keys / KEYS_PER_BUCKET))
    # Sort by id so that a retried task produces the same batches.
    sorted_docs = docs.select(
        utf8_bytes(), F.col("doc_id").cast("bigint")
    ).sortWithinPartitions("doc_id")

    def build_requests(batches: Batches) -> Iterator[Columns]:
        return (
            _build_key_requests(*batch, n_buckets)
            for batch in _iter_key_batches(batches, extract_keys)
        )

    requests = map_batches(
        sorted_docs,
        build_requests,
        "bucket bigint, batch bigint, parked boolean, cell binary",
    )
    responses = map_groups(
        requests, ["bucket"], _resolve_key_requests, "batch bigint, cell binary"
    )
    schema = "doc_id bigint, n_shared bigint, shared binary"
    return map_groups(responses, ["batch"], _group_by_document, schema)


def _iter_key_batches(
    batches: Batches, extract_keys: KeyExtractor
) -> Iterator[list[np.ndarray]]:
    """Yield batches of document ids, positions and keys, never splitting a document."""
    parts, n_buffered = [], 0
    for texts, doc_ids in rebatch_by_bytes(iter_batch_columns(batches)):
        text_indices, positions, keys = extract_keys(texts)
        parts.append(
            (np.array(doc_ids)[text_indices], positions.astype(np.int32), mix64(keys))
        )
        n_buffered += len(keys)
        if n_buffered >= KEYS_PER_BATCH:
            batch = list(map(np.concatenate, zip(*parts)))
            parts = []
            n_buffered = 0
            yield batch
    if n_buffered:
        yield list(map(np.concatenate, zip(*parts)))


def _build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _pack_by_label(
    records: np.ndarray, labels: np.ndarray
) -> tuple[list[int], list[bytes]]:
    """Return the label and compressed records for each run of equal labels."""
    starts, sizes = find_runs(run_start_mask(labels))
    blobs = [
        compress_records(records[start:stop])
        for start, stop in zip(starts, starts + sizes)
    ]
    return labels[starts].tolist(), blobs


def _build_key_requests(
    doc_ids: np.ndarray, positions: np.ndarray, keys: np.ndarray, n_buckets: int
) -> Columns:
    order = np.argsort(keys)
    starts, counts = find_runs(run_start_mask(keys[order]))
    first_indices = np.minimum.reduceat(order, starts)
    requests = _build_records(
        _KEY_REQUEST,
        keys[first_indices],
        counts,
        doc_ids[first_indices],
        positions[first_indices],
    )
    bucket_ids, blobs = _pack_by_label(
        requests, (requests["key"] >> 32) * np.uint64(n_buckets) >> 32
    )

    # A deferred occurrence has count 0 and references its key's first occurrence in the batch.
    refs = np.empty_like(order)
    refs[order] = np.repeat(first_indices, counts)
    duplicates = np.flatnonzero(refs != np.arange(len(keys)))
    duplicate_refs = refs[duplicates]
    deferred = _build_records(
        OCCURRENCE,
        doc_ids[duplicates],
        positions[duplicates],
        0,
        doc_ids[duplicate_refs],
        positions[duplicate_refs],
    )
    return {
        "bucket": [*bucket_ids, int(mix64(doc_ids[:1])[0]) % n_buckets],
        "batch": np.full(len(bucket_ids) + 1, doc_ids[0]),
        "parked": [False] * len(bucket_ids) + [True],
        "cell": [*blobs, compress_records(deferred)],
    }


def _resolve_key_requests(bucket: pa.RecordBatch) -> Columns:
    deferred_rows = bucket.filter(bucket["parked"])
    request_rows = bucket.filter(pc.invert(bucket["parked"]))
    parts = [
        decompress_records(blob, _KEY_REQUEST)
        for blob in request_rows["cell"].to_pylist()
    ]
    requests = np.concatenate([np.empty(0, _KEY_REQUEST), *parts])
    source_batch_ids = np.repeat(
        request_rows["batch"].to_numpy(), [len(part) for part in parts]
    )

    order = np.argsort(requests["key"].copy())
    starts, sizes = find_runs(run_start_mask(requests["key"][order]))
    totals = np.add.reduceat(requests["count"][order], starts, dtype=np.int64)
    is_shared = totals > 1
    order, sizes, totals = (
        order[np.repeat(is_shared, sizes)],
        sizes[is_shared],
        totals[is_shared],
    )

    def min_per_key(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(values, np.cumsum(sizes) - sizes), sizes)

    doc_ids = requests["doc"][order]
    positions = requests["place"][order]
    first_doc_ids = min_per_key(doc_ids)
    first_positions = min_per_key(
        np.where(doc_ids == first_doc_ids, positions, np.iinfo(np.int32).max)
    )
    responses = _build_records(
        OCCURRENCE,
        doc_ids,
        positions,
        np.repeat(totals, sizes),
        first_doc_ids,
        first_positions,
    )
    # Sorting by document and position makes adjacent responses similar, so they compress well.
    output_order = np.lexsort((positions, doc_ids, source_batch_ids[order]))
    batch_ids, blobs = _pack_by_label(
        responses.take(output_order), source_batch_ids[order][output_order]
    )
    return {
        "batch": batch_ids + deferred_rows["batch"].to_pylist(),
        "cell": blobs + deferred_rows["cell"].to_pylist(),
    }


def _group_by_document(batch: pa.RecordBatch) -> Columns:
    occurrences = np.concatenate(
        [decompress_records(blob, OCCURRENCE) for blob in batch["cell"].to_pylist()]
    )
    doc_ids, doc_indices = np.unique(occurrences["doc"], return_inverse=True)
    sort_keys = doc_indices << 32 | occurrences["place"]
    order = np.argsort(sort_keys)
    occurrences = occurrences.take(order)
    sort_keys = sort_keys[order]

    deferred = np.flatnonzero(occurrences["count"] == 0)
    lookup_keys = (
        np.searchsorted(doc_ids, occurrences["first_doc"][deferred]) << 32
        | occurrences["first_place"][deferred]
    )
    refs = np.searchsorted(sort_keys, lookup_keys)
    for field in ("count", "first_doc", "first_place"):
        occurrences[field][deferred] = occurrences[field][refs]
    _, blobs = _pack_by_label(occurrences, occurrences["doc"])
    return {"doc_id": doc_ids, "n_shared": np.bincount(doc_indices), "shared": blobs}
