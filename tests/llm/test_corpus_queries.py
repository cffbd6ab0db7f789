"""Test the corpus queries against reference SQL, reference libraries or held-out labels."""

from __future__ import annotations

import pytest

from monthwise.llm import queries
from tests.helpers import assert_matches_sql, connect_duckdb


def join_with_sql(df, data_dir, sql):
    """Assert that `df` has one row per document, then join it to the SQL result on `doc_id`."""
    connection = connect_duckdb(data_dir)
    rows = df.toPandas()
    assert sorted(rows.doc_id) == sorted(
        connection.sql("SELECT doc_id FROM documents").df().doc_id
    )
    return rows.merge(connection.sql(sql).df(), on="doc_id")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.remove_repeated_passages, queries.REMOVE_REPEATED_PASSAGES_SQL),
        (queries.find_contamination, queries.FIND_CONTAMINATION_SQL),
        (queries.group_similar_documents, queries.GROUP_SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["repeats", "contamination", "groups"],
)
def test_query_matches_reference_sql(spark, small, query, sql):
    assert_matches_sql(query(spark, small), small, sql)


def test_toxicity_on_held_out_labels(spark, medium):
    rows = join_with_sql(queries.score_toxicity(spark, medium), medium, "FROM labels")
    positive_rates = rows[rows.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] >= 0.95
    # Some low-quality texts inherit their source text's toxic label but none of its insults.
    assert (
        rows[rows.held_out & (rows.toxic == 1) & (rows.quality == 1)].predicted.mean()
        > 0.98
    )


def test_quality_is_accurate_and_calibrated_on_held_out_labels(spark, medium):
    rows = join_with_sql(queries.score_quality(spark, medium), medium, "FROM labels")
    rows = rows[rows.held_out]
    assert (rows.predicted == rows.quality).mean() > 0.97
    assert rows.score.mean() == pytest.approx(rows.quality.mean(), abs=0.02)


def test_language_identification_on_held_out_documents(spark, small):
    rows = join_with_sql(
        queries.identify_languages(spark, small), small, "FROM documents"
    )
    assert 0.15 < rows.held_out.mean() < 0.25 and rows.score.between(0, 1).all()
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.98


def test_both_tokenizers_agree_and_every_text_round_trips(spark, tiny):
    counts_df = queries.count_tokens(spark, tiny).withColumnRenamed(
        "n_tokens", "counted"
    )
    joined_df = queries.byte_bpe_round_trip(spark, tiny).join(counts_df, "doc_id")
    reference_sql = (
        "SELECT doc_id, sha256(text) AS sha, strlen(text) AS n FROM documents"
    )
    rows = join_with_sql(joined_df, tiny, reference_sql)
    assert (rows.n_tokens == rows.counted).all() and (
        rows.over_limit == (rows.counted > 512)
    ).all()
    assert (rows.decoded_sha256 == rows.sha).all() and (rows.n_bytes == rows.n).all()


def test_shards_are_complete_and_balanced(spark, medium):
    sharded_df = queries.shard_documents(spark, medium)
    rows = join_with_sql(
        sharded_df, medium, "SELECT doc_id, text AS original FROM documents"
    )
    shard_sizes = rows.groupby("shard").size()
    assert (rows.text == rows.original).all()
    assert (
        len(shard_sizes) == queries.SHARDS
        and shard_sizes.max() < 1.35 * shard_sizes.mean()
    )
