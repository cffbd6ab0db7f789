"""Approximate nearest neighbour search for zips with highly correlated recent monthly changes.

For centred, unit-length vectors, correlation is a dot product. Each pass sorts the vectors by a
locality-sensitive hash (LSH), splits them into equal-sized cells, and compares all pairs within
each cell. Every pass uses different random projections, and passes are added until a sample of
zips reaches the target recall.

Each pass shuffles every vector once, and more cells require more passes. The cell count is
therefore capped at `CELLS`, and cell size grows with the data up to `MAX_CELL_SIZE`, regardless of
how the vectors cluster. Beyond that (two million zips), the cell count grows again, and on pure
noise the number of passes scales roughly with the cube root of the zip count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import checkpoint, settle
from monthwise.core.frames import join_large, create_empty_df, top_n_per_group
from monthwise.core.ranking import number_rows
from monthwise.core.skew import SizedCheckpoint, join_lookup, checkpoint_and_measure
from monthwise.models.batches import (
    Columns,
    matrix_to_lists,
    lists_to_matrix,
    map_groups,
    map_series,
)
from monthwise.operators.series import collect_month_values
from monthwise.settings import TIMELINE, Timeline

CELL_SIZE = 64
CELLS = 256
MAX_CELL_SIZE = 8192
RECALL_SAMPLE = 400

# An LSH code has 15 four-bit digits, each the nearest of eight orthogonal directions and its sign.
_DIGITS, _DIRECTIONS, _DIGIT_BITS = 15, 8, 4
_FINE_BITS, _FINE_BITS_PER_HALVING = 62, 3
_FIRST_PASSES, _PASSES_AT_ONCE = 4, 32
_PRODUCTS_AT_ONCE = 2**19
_TOLERANCE = 1e-11
_VECTORS = "zip string, target array<double>"
_MATCHES = "zip string, neighbour_zip string, similarity double"


@dataclass(frozen=True)
class SearchResult:
    """The matches found by a search and the number of pairs it compared."""

    matches: DataFrame
    compared: int


def _normalise_changes(block: pa.RecordBatch) -> Columns:
    """Centre and L2-normalise monthly changes, dropping series with missing or constant changes."""
    changes = np.diff(lists_to_matrix(block["target"]), axis=1)
    is_valid = np.isfinite(changes).all(axis=1) & (changes != changes[:, :1]).any(
        axis=1
    )
    centred = changes[is_valid] - changes[is_valid].mean(axis=1, keepdims=True)
    centred /= np.abs(centred).max(axis=1, keepdims=True)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    return {
        "zip": block["zip"].filter(is_valid),
        "target": matrix_to_lists(unit_vectors),
    }


def _top_k_candidates(
    seekers: pa.RecordBatch, candidates: pa.RecordBatch, count: int
) -> Columns:
    """Return the top `count` candidates for each query in `seekers`, allowing self-matches."""
    count = min(count, len(candidates))
    queries = lists_to_matrix(seekers["target"])
    candidate_matrix = lists_to_matrix(candidates["target"]).T
    top_indices = np.empty((len(queries), count), np.int64)
    similarity = np.empty((len(queries), count))
    tile_rows = max(1, _PRODUCTS_AT_ONCE // len(candidates))
    for tile in (
        slice(start, start + tile_rows) for start in range(0, len(queries), tile_rows)
    ):
        dot_products = queries[tile] @ candidate_matrix
        top_indices[tile] = np.argpartition(dot_products, -count, axis=1)[:, -count:]
        similarity[tile] = np.take_along_axis(dot_products, top_indices[tile], axis=1)
    return {
        "zip": seekers["zip"].take(np.arange(len(seekers)).repeat(count)),
        "neighbour_zip": candidates["zip"].take(top_indices.ravel()),
        "similarity": similarity.ravel().clip(-1, 1),
    }


def _cell_size(vectors: int) -> int:
    return min(max(CELL_SIZE, math.ceil(vectors / CELLS)), MAX_CELL_SIZE, vectors)


def _top_k_matches(matches: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        matches, ["zip"], [F.desc("similarity"), "neighbour_zip"], count
    )


def _lsh_code(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Hash each vector to an integer so that nearby vectors tend to share a prefix."""
    rng = np.random.default_rng(seed)
    dim = vectors.shape[1]
    random_matrices = rng.normal(
        size=(math.ceil(_DIGITS * _DIRECTIONS / dim), dim, dim)
    )
    directions = np.hstack(np.linalg.qr(random_matrices).Q)[:, : _DIGITS * _DIRECTIONS]
    projections = (vectors @ directions).reshape(-1, _DIGITS, _DIRECTIONS)
    digits = np.concatenate([projections, -projections], axis=2).argmax(axis=2)
    return digits @ (1 << _DIGIT_BITS * np.arange(_DIGITS)[::-1])


def _fine_lsh_code(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Break `_lsh_code` ties using the bin parity of random projections at decreasing bin widths."""
    rng = np.random.default_rng([seed, 1])
    bits = np.arange(_FINE_BITS)
    projections = vectors @ rng.normal(size=(vectors.shape[1], _FINE_BITS))
    bin_positions = projections * 2 ** (bits / _FINE_BITS_PER_HALVING) + rng.uniform(
        0, 2, _FINE_BITS
    )
    return (np.floor(bin_positions).astype(np.int64) & 1) @ (1 << bits[::-1])


def _search_cells(
    vectors: SizedCheckpoint, centre: np.ndarray, passes: range, count: int
) -> DataFrame:
    def hash_block(block: pa.RecordBatch) -> Columns:
        centred = lists_to_matrix(block["target"]) - centre
        return {
            "zip": pa.concat_arrays([block["zip"]] * len(passes)),
            "pass": np.repeat(passes, len(block)),
            "code": np.concatenate([_lsh_code(centred, seed) for seed in passes]),
            "fine": np.concatenate([_fine_lsh_code(centred, seed) for seed in passes]),
        }

    codes = map_series(
        vectors.frame, hash_block, "zip string, pass int, code bigint, fine bigint"
    )
    ordered = number_rows(codes, ["pass", "code", "fine", "zip"], ["zip", "pass"])
    num_cells = math.ceil(vectors.rows / _cell_size(vectors.rows))
    cell_id = F.floor(F.col("number") % vectors.rows / vectors.rows * num_cells)
    members = join_large(
        ordered.select("zip", "pass", cell_id.alias("cell")), vectors.frame, "zip"
    )
    return map_groups(
        members,
        ["pass", "cell"],
        lambda group: _top_k_candidates(group, group, count),
        _MATCHES,
    )


def find_nearest_neighbours(
    vectors: SizedCheckpoint, count: int, recall: float
) -> SearchResult:
    """Find the `count` approximate nearest neighbours of each unit vector (`zip`, `target`).

    The search aims for the given `recall`. The results also include each vector's self-match.
    """
    matches = create_empty_df(vectors.frame.sparkSession, _MATCHES)
    if not vectors.rows:
        return SearchResult(matches, 0)
    sample_table = (
        vectors.frame.orderBy(F.xxhash64("zip")).limit(RECALL_SAMPLE).toArrow()
    )
    (sample,) = sample_table.combine_chunks().to_batches()
    centre = lists_to_matrix(sample["target"]).mean(axis=0)
    top_k = min(count + 1, vectors.rows)
    search_block = partial(_top_k_candidates, sample, count=top_k)
    exact_matches = _top_k_matches(
        map_series(vectors.frame, search_block, _MATCHES), top_k
    )
    thresholds = F.broadcast(
        checkpoint(exact_matches.groupBy("zip").agg(F.min("similarity").alias("floor")))
    )

    passes_run = 0
    target_passes = _FIRST_PASSES if vectors.rows > CELL_SIZE else 1
    while passes_run < target_passes:
        passes = range(
            passes_run, passes_run := min(target_passes, passes_run + _PASSES_AT_ONCE)
        )
        combined = matches.union(
            _search_cells(vectors, centre, passes, top_k)
        ).repartition("zip")
        unique_pairs = combined.groupBy("zip", "neighbour_zip").agg(
            F.max("similarity").alias("similarity")
        )
        matches = settle(_top_k_matches(unique_pairs, top_k).drop("place"))
        true_positives = matches.join(thresholds, "zip").filter(
            F.col("similarity") >= F.col("floor") - _TOLERANCE
        )
        miss_rate = (len(sample) * top_k - true_positives.count()) / max(
            len(sample) * (top_k - 1), 1
        )
        if miss_rate <= 1 - recall:
            break
        # Passes miss a neighbour independently and with roughly equal probability.
        estimated_passes = (
            passes_run
            * math.log(max(1 - recall, 1e-3))
            / math.log(min(miss_rate, 0.99))
        )
        target_passes = max(passes_run + 1, math.ceil(1.1 * estimated_passes))
    return SearchResult(
        matches, vectors.rows * (passes_run * _cell_size(vectors.rows) + len(sample))
    )


def find_similar_series(
    panel: DataFrame,
    count: int = 5,
    months: int = 36,
    recall: float = 0.87,
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """For each zip, find the `count` others most correlated over the last `months` training changes.

    Zips missing any of those changes are excluded. The search is approximate and finds roughly a
    fraction `recall` or more of the true neighbours; the reported similarities are exact.
    """
    window = range(timeline.last_train - months, timeline.last_train + 1)
    shape_key = F.transform("target", lambda x: F.rint(x * 1e12).cast("bigint")).cast(
        "string"
    )
    vectors = map_series(
        collect_month_values(panel, window), _normalise_changes, _VECTORS
    )
    vectors = checkpoint(vectors.withColumn("shape", F.md5(shape_key)))
    # Ties are broken by ascending zip, so only the first few zips with the same `shape` hash can be
    # selected. All zips with that hash reuse the matches of the first one.
    candidates = checkpoint_and_measure(
        top_n_per_group(vectors, ["shape"], ["zip"], count + 1)
    )
    result = find_nearest_neighbours(
        candidates.narrowed(candidates.frame.select("zip", "target")), count, recall
    )
    representatives = candidates.frame.filter(F.col("place") == 1).select(
        "zip", "shape"
    )
    match_list = F.collect_list(F.struct("neighbour_zip", "similarity")).alias("found")
    by_shape = checkpoint_and_measure(
        join_large(result.matches, representatives, "zip")
        .groupBy("shape")
        .agg(match_list)
    )
    by_zip = join_lookup(vectors.drop("target"), by_shape, ["shape"])
    neighbours = by_zip.select("zip", F.inline("found")).filter(
        F.col("zip") != F.col("neighbour_zip")
    )
    return _top_k_matches(neighbours, count).select(
        "zip", "place", "neighbour_zip", "similarity"
    )
