"""Tests for lookup table balance and stability, and for assigning documents to shards."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from monthwise.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def test_slot_counts_per_shard_differ_by_at_most_one():
    slot_counts = Counter(build_lookup_table(64))
    assert sorted(slot_counts) == list(range(64)) and set(slot_counts.values()) == {
        1024,
        1025,
    }


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table(set(range(50)) - {17})
    n_reassigned = sum(old != new for old, new in zip(before, after) if old != 17)
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(("shards", "slots"), [(0, 7), (3, 9), (8, 7), (2, 2**31 - 1)])
def test_rejects_invalid_shard_and_slot_counts(shards, slots):
    with pytest.raises(ValueError, match="prime"):
        build_lookup_table(shards, slots)


def test_writes_each_row_to_shard_mapped_to_its_slot(spark, output):
    texts = EDGE_CASE_TEXTS + ["more"] * 190
    docs = corpora.with_clashing_columns(
        documents(spark, texts, [None, None, 7, *range(197)])
    )
    sharded_df = assign_shards(docs.withColumn("shard", F.lit("old")), 4, slots=101)
    corpora.assert_clashing_columns_unchanged(
        rows := write_shards(sharded_df, output).collect()
    )
    lookup_table = build_lookup_table(4, 101)
    assert Counter(row.text for row in rows) == Counter(texts)
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert len({(row.doc_id, row.slot) for row in rows}) == 198
    assert len(list(Path(output).glob("shards/shard=*"))) == 4


def test_handles_empty_input(spark, output):
    assert (
        write_shards(assign_shards(documents(spark, []), 2, slots=5), output).collect()
        == []
    )
