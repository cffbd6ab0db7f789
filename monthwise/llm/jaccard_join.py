"""Exact n-gram Jaccard self-join, computed as a blocked sparse product of the incidence matrix.

The matrix has one row per distinct shingle set and one column per shingle. Multiplying it by its
transpose gives all pairwise overlaps. A link is a pair that meets the similarity threshold. Bounds
derived from the set sizes determine which blocks can contain a link, and only those are computed:

1. Screening: a set cannot link if too many of its shingles are unique to it. A fixed fraction of
   the columns is enough to rule out most rows.
2. Prefix filtering: with columns ordered rarest first, the prefixes of two linked rows share a
   column (Xiao et al., 2008). Columns are grouped into blocks by the first row containing them,
   and each row is assigned to the blocks of its prefix columns.
3. Tiling: each block is split into tiles of bounded size, which are multiplied in separate tasks.
   A tile returns one row per document, with its link count and one document it is connected to.

Counting links in a large cluster of near duplicates requires all its tiles, whose number grows
quadratically with cluster size. Finding the cluster is cheaper: one strip of tiles connects most
of it, and a second pass multiplies only the tiles of the remaining rows.

No links are missed. The only approximation is that shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import settle
from monthwise.core.frames import join_large
from monthwise.core.skew import SizedCheckpoint, join_lookup, checkpoint_and_measure
from monthwise.llm.arrays import (
    distinct,
    mix64,
    parent_indices,
    ranges,
    list_sizes,
    decompress_records,
)
from monthwise.llm.components import connected_components, local_components
from monthwise.llm.corpus import (
    Corpus,
    utf8_bytes,
    with_struct_fields,
    exclude_documents,
)
from monthwise.llm.shared_keys import OCCURRENCE, KeyExtractor, find_shared_keys
from monthwise.llm.sparse_product import overlap_counts
from monthwise.llm.tasks import iter_rows, make_text_udf
from monthwise.llm.words import TokenizedTexts, ngram_hashes
from monthwise.models.batches import Batches, Columns, map_batches

# Matrix entries per tile side. The per-row overhead limits each side to about 1,000 rows.
STRIP_ENTRIES = 2**19
_ROW_SURCHARGE = 512
# Fraction of columns screened in step 1, as a multiple of the fraction allowed to be unmatched.
_SCREENING_MARGIN = 1.6
_ROWS_PER_RESULT = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words (`ngram`) and minimum Jaccard similarity for a link (`percent`).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `ngram` words is a
    single shingle. A text without words has no shingles and no links.
    """

    ngram: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.ngram < 1 or not 0 < self.percent <= 100:
            raise ValueError("ngram must be positive and percent from 1 to 100")

    def shingles(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        tokens = TokenizedTexts(texts, lower=True)
        hashes, width = tokens.hashes(), self.ngram
        per_text = zip(
            tokens.per_text(hashes), tokens.per_text(ngram_hashes(hashes, width))
        )
        return [
            (
                distinct(shingle_hashes[: len(word_hashes) - width + 1])
                if len(word_hashes) >= width
                else ngram_hashes(word_hashes, len(word_hashes))[:1]
            )
            for word_hashes, shingle_hashes in per_text
        ]

    def screened(self, shingles: np.ndarray) -> np.ndarray:
        """Return the shingles in the hash range used for screening."""
        fraction = _SCREENING_MARGIN * (101 - self.percent) / 100
        return shingles[
            : np.searchsorted(
                shingles, np.uint64(min(int(fraction * 2**64), 2**64 - 1))
            )
        ]

    def leading_columns(self, size: int) -> tuple[int, int]:
        """Return the prefix lengths for matching against a larger set and a smaller set."""
        min_overlap_larger = -(-2 * self.percent * size // (100 + self.percent))
        min_overlap_smaller = -(-self.percent * size // 100)
        return size - min_overlap_larger + 1, size - min_overlap_smaller + 1

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether each overlap meets the Jaccard threshold for the given set sizes."""
        return overlap * (100 + self.percent) >= self.percent * (size + other_size)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    strip_entries: int = STRIP_ENTRIES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and, if `count_links`, `n_links` per document.

    `component_id` is the minimum id in the connected component, and `n_links` counts directly
    linked documents, including exact duplicates. Rows with a null id are dropped. Rows sharing an
    id are treated as one document, using their lexicographically greatest text.
    """
    texts = Corpus.of(docs.select(F.col("doc_id").cast("bigint"), "text")).docs
    set_stats = checkpoint_and_measure(
        _summarize_shingle_sets(texts, similarity), settle, screened=F.sum("n_screened")
    )
    # Deduplicate identical sets into one matrix row, keyed by their minimum id.
    by_digest = set_stats.frame.filter(F.col("n_shingles") > 0).groupBy("digest")
    unique_sets = settle(
        by_digest.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )

    rows = _build_matrix_rows(
        texts, _filter_candidates(texts, set_stats, unique_sets, similarity), similarity
    )
    members = _explode_block_members(rows)
    tiles, partial_blocks = _assign_tiles(
        members, strip_entries, all_strips=count_links
    )
    tile_links = _multiply(tiles, similarity, count_links)
    components = _find_components(tile_links)
    if partial_blocks and not count_links:
        tiles, _ = _assign_tiles(
            _unresolved_members(members, partial_blocks, components),
            strip_entries,
            all_strips=True,
        )
        components = _find_components(
            tile_links.union(_multiply(tiles, similarity, count_links))
        )
    link_counts = tile_links.groupBy("doc_id").agg(F.sum("links").alias("links"))

    joined = join_large(
        join_large(unique_sets, link_counts, "doc_id", "left"),
        components,
        "doc_id",
        "left",
    )
    set_results = joined.select(
        "digest",
        F.coalesce("component", "doc_id").alias("component"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
    )
    result = join_lookup(
        set_stats.frame, checkpoint_and_measure(set_results, settle), ["digest"]
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.zeroifnull("links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each connected component, preserving all columns.

    Documents without words, rows with a null id and all rows sharing a retained id are also kept.
    """
    components = jaccard_join(docs, similarity, count_links=False)
    return exclude_documents(
        docs, components.filter(F.col("component_id") != F.col("doc_id"))
    )


def _summarize_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def summarize_batch(batch: list[bytes]) -> tuple:
        shingle_sets = similarity.shingles(batch)
        screened_counts = [
            len(similarity.screened(shingles)) for shingles in shingle_sets
        ]
        return (
            list_sizes(shingle_sets),
            screened_counts,
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        )

    schema = "n_shingles bigint, n_screened bigint, digest binary"
    return with_struct_fields(
        texts, make_text_udf(lambda: summarize_batch, schema)(utf8_bytes())
    ).drop("text")


def _make_key_extractor(similarity: SimilarityConfig, screening: bool) -> KeyExtractor:
    def extract_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingle_sets = similarity.shingles(texts)
        shingle_sets = (
            list(map(similarity.screened, shingle_sets)) if screening else shingle_sets
        )
        sizes = list_sizes(shingle_sets)
        return parent_indices(sizes), ranges(0, sizes), np.concatenate(shingle_sets)

    return extract_keys


def _filter_candidates(
    texts: DataFrame,
    set_stats: SizedCheckpoint,
    unique_sets: DataFrame,
    similarity: SimilarityConfig,
) -> SizedCheckpoint:
    """Drop sets whose screened columns contain too many unique shingles to meet the threshold."""
    shared = find_shared_keys(
        texts, _make_key_extractor(similarity, True), set_stats.metrics["screened"] or 0
    )
    with_sizes = join_large(unique_sets.drop("digest"), set_stats.frame, "doc_id")
    max_overlap = F.col("n_shingles") - F.col("n_screened") + F.zeroifnull("n_shared")
    candidates = join_large(with_sizes, shared.drop("shared"), "doc_id", "left").filter(
        100 * max_overlap >= similarity.percent * F.col("n_shingles")
    )
    rows = candidates.select("doc_id", "n_shingles", "copies")
    return checkpoint_and_measure(rows, settle, entries=F.sum("n_shingles"))


def _build_matrix_rows(
    texts: DataFrame, candidates: SizedCheckpoint, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate's shared columns and its blocks as the smaller or larger set of a pair."""
    candidate_texts = join_lookup(texts, candidates, ["doc_id"], "left_semi")
    shared = find_shared_keys(
        candidate_texts,
        _make_key_extractor(similarity, False),
        candidates.metrics["entries"] or 0,
    )

    def get_prefix_blocks(packed: bytes, size: int) -> list[np.ndarray]:
        columns = decompress_records(packed, OCCURRENCE)
        rarest_first = columns["first_doc"][np.argsort(columns["count"], kind="stable")]
        n_unshared = size - len(columns)
        return [
            distinct(rarest_first[: max(n - n_unshared, 0)])
            for n in similarity.leading_columns(size)
        ]

    def assign_blocks(packed: list[bytes], sizes: list[int]) -> Iterator[tuple]:
        return zip(*map(get_prefix_blocks, packed, sizes))

    blocks_udf = make_text_udf(
        lambda: assign_blocks, "as_smaller array<bigint>, as_larger array<bigint>"
    )
    with_sizes = join_large(shared, candidates.frame, "doc_id")
    rows = with_struct_fields(with_sizes, blocks_udf("shared", "n_shingles"))
    return settle(rows.filter(F.array_size("as_larger") > 0))


def _explode_block_members(rows: DataFrame) -> DataFrame:
    """Explode matrix rows by block, flagging which sides of the product each belongs to."""
    smaller = F.array_contains("as_smaller", F.col("block"))
    side_columns = {"part": F.lit(0), "smaller": smaller, "larger": F.lit(True)}
    return rows.withColumn("block", F.explode("as_larger")).withColumns(side_columns)


def _find_components(tile_links: DataFrame) -> DataFrame:
    return connected_components(tile_links.select("doc_id", "root")).toDF(
        "doc_id", "component"
    )


def _unresolved_members(
    members: DataFrame, blocks: SizedCheckpoint, components: DataFrame
) -> DataFrame:
    """Return each block's members in two parts that exclude pairs within its largest component."""
    block_members = join_lookup(members, blocks, ["block"], "left_semi")
    joined = join_large(block_members, components, "doc_id", "left")
    with_components = settle(
        joined.withColumn("component", F.coalesce("component", "doc_id"))
    )
    component_sizes = (
        with_components.groupBy("block", "component").count().groupBy("block")
    )
    largest = component_sizes.agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    outside_largest = F.col("component") != F.col("largest")
    is_first_part = F.col("part") == 0
    return (
        join_lookup(with_components, checkpoint_and_measure(largest, settle), ["block"])
        .withColumn("part", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "smaller": F.col("smaller") & (outside_largest == is_first_part),
                "larger": outside_largest | is_first_part,
            }
        )
    )


def _assign_tiles(
    members: DataFrame, strip_entries: int, all_strips: bool
) -> tuple[DataFrame, SizedCheckpoint | None]:
    """Return one row per member and tile, plus any blocks whose later strips were skipped."""

    def count_strips(side: str) -> Column:
        weight = F.least(F.col("n_shared") + _ROW_SURCHARGE, F.lit(strip_entries))
        return F.ceil(F.sum(F.when(F.col(side), weight)) / strip_entries)

    smaller, larger, height, width = map(
        F.col, ("smaller", "larger", "height", "width")
    )
    block_stats = members.groupBy("block", "part").agg(
        count_strips("smaller").alias("height"),
        count_strips("larger").alias("width"),
        F.count("*").alias("n"),
    )
    blocks_with_pairs = block_stats.filter(
        (height * width > 0) & (F.col("n") > 1)
    ).drop("n")
    shapes = checkpoint_and_measure(
        blocks_with_pairs, settle, tall=F.count_if(height > 1)
    )
    with_shapes = join_lookup(members, shapes, ["block", "part"], "inner")
    partial_blocks = None

    tile_row, tile_col = (
        F.pmod(F.xxhash64("doc_id"), side) for side in (height, width)
    )
    if shapes.metrics["tall"] and not all_strips:
        partial_blocks = shapes.narrowed(
            shapes.frame.filter(height > 1).select("block")
        )
        with_shapes = with_shapes.withColumns(
            {"smaller": smaller & (tile_row == 0), "height": F.lit(1)}
        )
    column_tiles = F.when(
        larger, F.sequence(tile_col, height * width - 1, width)
    ).otherwise(F.array())
    row_tiles = F.when(
        smaller, F.sequence(tile_row * width, (tile_row + 1) * width - 1)
    ).otherwise(F.array())
    side_columns = {
        "smaller": smaller & (F.floor(F.col("tile") / width) == tile_row),
        "larger": larger & (F.col("tile") % width == tile_col),
        "tile": 2 * F.col("tile") + F.col("part"),
    }
    tiles = with_shapes.withColumn(
        "tile", F.explode(F.array_union(column_tiles, row_tiles))
    )
    return tiles.withColumns(side_columns), partial_blocks


class _BlockMember(NamedTuple):
    shared: bytes
    block: int
    tile: int
    doc_id: int
    n_shingles: int
    copies: int
    smaller: bool
    larger: bool
    as_smaller: list[int]
    as_larger: list[int]


def _multiply(
    tiles: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    def multiply_partition(batches: Batches) -> Iterator[Columns]:
        members = map(_BlockMember._make, iter_rows(batches))
        results = []
        for _, tile_members in groupby(
            members, lambda member: (member.block, member.tile)
        ):
            results += _find_links_in_tile(list(tile_members), similarity)
            if len(results) >= _ROWS_PER_RESULT:
                yield dict(zip(("doc_id", "root", "links"), zip(*results)))
                results = []
        if results:
            yield dict(zip(("doc_id", "root", "links"), zip(*results)))

    def keep_earlier_blocks(column_name: str) -> Column:
        return F.filter(
            column_name, lambda block: F.lit(count_links) & (block < F.col("block"))
        )

    trimmed = tiles.withColumns(
        {name: keep_earlier_blocks(name) for name in ("as_smaller", "as_larger")}
    )
    partitioned = trimmed.select(*_BlockMember._fields).repartition("block", "tile")
    ordered = partitioned.sortWithinPartitions("block", "tile", "n_shingles", "doc_id")
    return settle(
        map_batches(
            ordered, multiply_partition, "doc_id bigint, root bigint, links bigint"
        )
    )


def _find_links_in_tile(
    members: list[_BlockMember], similarity: SimilarityConfig
) -> list[tuple[int, int, int]]:
    """Return each linked member's id, minimum reachable id and link count within this tile.

    Members must be sorted by set size. Each pair is counted only in the first block containing it.
    """
    left = np.flatnonzero([member.smaller for member in members[:-1]])
    right = np.flatnonzero([member.larger for member in members[1:]]) + 1
    sizes = np.array([member.n_shingles for member in members])
    size_compatible = 100 * sizes[left, None] >= similarity.percent * sizes[right]
    pair_mask = size_compatible & (left[:, None] < right)
    if not pair_mask.any():
        return []
    has_right = pair_mask.any(axis=1)
    has_left = pair_mask.any(axis=0)
    left, right, pair_mask = (
        left[has_right],
        right[has_left],
        pair_mask[has_right][:, has_left],
    )

    columns = {i: _column_ids(members[i].shared) for i in {*left, *right}}
    overlap = overlap_counts([columns[i] for i in left], [columns[i] for i in right])
    pair_mask &= similarity.links(overlap, sizes[left, None], sizes[right])
    if any(members[i].as_smaller for i in left):
        left_blocks = [np.array(members[i].as_smaller, np.int64) for i in left]
        right_blocks = [np.array(members[i].as_larger, np.int64) for i in right]
        pair_mask &= overlap_counts(left_blocks, right_blocks) == 0

    copies = np.array([member.copies for member in members])
    link_counts = np.zeros(len(members), np.int64)
    link_counts[left] += pair_mask @ copies[right]
    link_counts[right] += copies[left] @ pair_mask
    doc_ids, nodes = np.unique(
        [member.doc_id for member in members], return_inverse=True
    )
    left_idx, right_idx = np.nonzero(pair_mask)
    roots = doc_ids[
        local_components(len(doc_ids), nodes[left][left_idx], nodes[right][right_idx])
    ]
    linked = np.flatnonzero(link_counts)
    return list(
        zip(
            *(
                values[linked].tolist()
                for values in (doc_ids[nodes], roots[nodes], link_counts)
            )
        )
    )


def _column_ids(shared: bytes) -> np.ndarray:
    """Return a row's column ids, each derived from the column's first entry in the matrix."""
    entries = decompress_records(shared, OCCURRENCE)
    return mix64(entries["first_doc"]) + entries["first_place"].astype(np.uint64)
