"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage.
The data directory provides the `documents`, `labels` and `benchmark` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.core.execution import new_work_dir
from monthwise.llm import byte_bpe
from monthwise.llm.corpus import read, read_documents
from monthwise.llm.decontamination import drop_contaminated
from monthwise.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from monthwise.llm.queries import RANK_FILE, read_training_labels
from monthwise.llm.substring_dedup import drop_repeats
from monthwise.llm.toxicity import ToxicityModel
from monthwise.llm.vocabulary import vocabulary_path
from monthwise.sources.sinks import write_and_read_back


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit the toxicity model on the documents' vocabulary and drop the documents it flags."""
    return ToxicityModel.fit(docs, read_training_labels(spark, data_dir)).drop_toxic(
        docs
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(ngram=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeat occurrences of any 20-word passage and drop documents that become empty."""
    return drop_repeats(docs, window=20)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the ids decode back to the text)."""
    return byte_bpe.encode(docs, vocabulary_path(RANK_FILE), verify=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the final stage's output.

    Each stage's output is written as Parquet under the stage name in `output_dir` (by default a
    new directory under `spark.checkpoint.dir`) and read back by the next stage.
    """
    docs = read_documents(spark, data_dir)
    work_dir = output_dir or new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_read_back(stage(spark, docs, data_dir), work_dir, name)
    return docs
