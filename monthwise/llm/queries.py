"""Predefined corpus queries over a data directory with `documents`, `labels` and `benchmark`.

Each query applies one operator to all documents and returns one row per document. Large outputs,
such as texts and token ids, are reported as SHA-256 digests so that runs are cheap to compare.

Queries that can be expressed in plain SQL are followed by a constant with the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.core.execution import new_work_dir
from monthwise.llm import byte_bpe
from monthwise.llm.corpus import in_fold, read, read_documents, utf8_bytes
from monthwise.llm.decontamination import compute_contamination
from monthwise.llm.jaccard_join import SimilarityConfig, jaccard_join
from monthwise.llm.language_id import LanguageProfiles
from monthwise.llm.positional_index import PositionalIndex
from monthwise.llm.quality import QualityModel
from monthwise.llm.sharding import assign_shards, write_shards
from monthwise.llm.substring_dedup import remove_repeats
from monthwise.llm.token_counts import TokenCountCache
from monthwise.llm.toxicity import THRESHOLD, ToxicityModel
from monthwise.llm.vocabulary import vocabulary_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SHARDS = 64


def _is_holdout() -> Column:
    return in_fold(4, 2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 25% held out for evaluation."""
    return read(spark, data_dir, "labels").filter(~_is_holdout())


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and clause count."""
    docs = read_documents(spark, data_dir)
    scored = ToxicityModel.fit(docs, read_training_labels(spark, data_dir)).score(docs)
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages; return word counts and a digest of the remaining text."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), whitespace_pattern, " ")
    )
    return remove_repeats(read_documents(spark, data_dir), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REMOVE_REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT doc_id, word, place, place + 19 <= n_words
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    index = PositionalIndex.build(
        read_documents(spark, data_dir), new_work_dir(spark, "index")
    )
    return compute_contamination(index, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


FIND_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[place : place + size - 1], ' ')
                   FOR place IN range(1, len(words) - size + 2)]) AS passage
    FROM split JOIN sizes ON doc_id IS NOT NULL OR size = least(len(words), 13)
), hits AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.place, found.place + found.size)) AS place
    FROM windows AS found JOIN windows AS item USING (passage)
    WHERE found.doc_id IS NOT NULL AND item.doc_id IS NULL
), counted AS (
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
           count(DISTINCT hits.item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
               AS items_sha256
    FROM split LEFT JOIN hits USING (doc_id)
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
"""


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks_path = vocabulary_path(RANK_FILE)
    encoded = byte_bpe.encode(read_documents(spark, data_dir), ranks_path)
    return byte_bpe.decode(encoded, ranks_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents partitioned by shard and return them with `slot` and `shard`."""
    sharded_docs = assign_shards(read_documents(spark, data_dir), SHARDS)
    return write_shards(sharded_docs, new_work_dir(spark, "sharding"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 80% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    predictions = LanguageProfiles.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, combined and per co-trained view."""
    docs = read_documents(spark, data_dir)
    scored = QualityModel.fit(docs, read_training_labels(spark, data_dir)).score(docs)
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "content_score",
        "metadata_score",
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a fresh cache, and flag those over 512 tokens."""
    cache_dir = new_work_dir(spark, "token-counts")
    cache = TokenCountCache(spark, cache_dir, vocabulary_path(TOKENIZER_FILE))
    docs = read_documents(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(utf8_bytes())
    )
    return cache.count(docs).docs.select(
        "doc_id",
        F.col("n_bytes").cast("bigint"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 85% on 4-word shingles."""
    similarity = SimilarityConfig(ngram=4, percent=85)
    return jaccard_join(read_documents(spark, data_dir), similarity, count_links=False)


GROUP_SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS overlap
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * overlap >= 85 * (one.n_shingles + other.n_shingles - overlap)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
