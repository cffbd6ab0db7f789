"""Test that each corpus pipeline stage processes the previous stage's output."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.helpers import frame
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text


def write_tables(spark, data_dir, docs_df, items):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, "doc_id bigint, toxic int", []).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame(spark, "item_id bigint, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, output):
    rng = random.Random(5)
    original = generate_text(rng, 300)
    unique_text = f"{generate_text(rng, 200)} end"
    benchmark_text = generate_text(rng, 30)
    texts = [
        original,
        # Synthetic insult to trigger the toxicity filter.
        f"{generate_text(rng, 50)}. You are an idiot.",
        original,
        corpora.apply_random_edits(rng, original, 2),
        f"{unique_text}\n{' '.join(original.split()[100:160])}",
        f"{generate_text(rng, 80)} {benchmark_text}",
        None,
        "",
        corpora.LONG_TEXT,
        "twice",
        "twice",
        "without an id",
    ]
    docs_df = corpora.with_clashing_columns(
        documents(spark, texts, [*range(10), 9, None])
    )
    rows = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs_df, [(1, benchmark_text)]), output
    )

    remaining_ids = {*range(10), None}
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{1}, {2, 3}, set(), {5}]
    ):
        stage_df = spark.read.parquet(f"{output}/{stage_name}")
        remaining_ids -= removed_ids
        assert stage_df.dtypes == docs_df.dtypes
        assert {
            row.doc_id for row in stage_df.select("doc_id").collect()
        } == remaining_ids
    corpora.assert_clashing_columns_unchanged(rows := rows.collect())
    expected = {
        0: original,
        4: unique_text,
        6: None,
        7: "",
        8: texts[8],
        9: "twice",
        None: "without an id",
    }
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.text for row in rows} == expected
    )
    assert all(row.round_trips and bool(row.n_tokens) == bool(row.text) for row in rows)


def test_empty_tables(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
