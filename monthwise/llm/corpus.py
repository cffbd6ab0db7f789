"""Helpers to read, deduplicate, filter and sample documents, and to add result columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.core.execution import settle
from monthwise.core.frames import repartition_small_scan
from monthwise.core.skew import join_lookup, checkpoint_and_measure
from monthwise.functions.columns import ColumnOrName, as_column, scratch_name
from monthwise.sources.tables import table_path

# Extra rows that keep the probability of an undersized sample below 1e-40 for any sample size.
_OVERSAMPLE_MARGIN = 200


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use the available cores."""
    return repartition_small_scan(read(spark, data_dir, "documents"))


def utf8_bytes(text: ColumnOrName = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text).cast("binary"), F.lit(b""))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. The assignment is deterministic."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same names."""
    temp_col = scratch_name("result")
    df = docs.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` appears in `excluded`. Rows with a null id are kept."""
    ids = (
        excluded.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
        .dropna()
        .distinct()
    )
    return join_lookup(
        docs, checkpoint_and_measure(ids, settle), ["doc_id"], "left_anti"
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with unique ids, and an upper bound on their total text size in bytes."""

    docs: DataFrame
    text_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Corpus:
        """Drop null ids and deduplicate by `doc_id`, keeping the text that sorts highest."""
        docs = df.filter(F.col("doc_id").isNotNull())
        id_stats = docs.groupBy("doc_id").agg(
            F.count("*").alias("rows"), F.max(F.octet_length("text")).alias("bytes")
        )
        max_rows_per_id, text_bytes = id_stats.agg(
            F.max("rows"), F.sum("bytes")
        ).first()
        if (max_rows_per_id or 0) > 1:
            rank_col = scratch_name("place")
            text_order = F.desc_nulls_last("text")
            rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(text_order))
            docs = (
                docs.withColumn(rank_col, rank)
                .filter(F.col(rank_col) == 1)
                .drop(rank_col)
            )
        return cls(docs, text_bytes or 0)


def sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return `doc_id` and `label` for at most `size` labelled documents, with a broadcast hint.

    Sampling is based on a hash of the id. Labels other than 0 and 1 are ignored, and conflicting
    labels resolve to the maximum.
    """
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    deduped = (
        int_labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label"))
    )
    matched = deduped.toDF("doc_id", "label").join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    labelled = checkpoint_and_measure(matched, settle)
    id_hash = F.xxhash64("doc_id")
    # The final limit runs in a single task, so prefilter to roughly the 2 * size smallest hashes.
    fraction = (2 * size + _OVERSAMPLE_MARGIN) / max(labelled.rows, 1)
    candidates = labelled.frame.filter(id_hash / 2.0**64 + 0.5 <= fraction)
    return F.broadcast(settle(candidates.orderBy(id_hash, "doc_id").limit(size)))
