"""Learn a lexicon of insulting words and stems from documents labelled toxic or clean.

A cue is a word, or a word prefix followed by `*`. Spark counts the toxic and clean near-duplicate
clusters that contain each cue. Counting individual examples would make every rare word in a heavily
duplicated toxic text look like an insult. Cues significantly associated with toxicity then form a
decision list: in descending order of purity, each is weighted on the clusters not yet covered.

A word used repeatedly in toxic texts may also be mentioned in clean ones. Repetition is therefore
a separate cue, which gives the word a fraction of its weight: too little for a single clause to get
a text rejected.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from monthwise.core.execution import settle
from monthwise.core.skew import checkpoint_and_measure
from monthwise.llm.arrays import mix64
from monthwise.llm.components import local_components
from monthwise.llm.corpus import Corpus, sample_labels, utf8_bytes
from monthwise.llm.tasks import iter_batch_columns, rebatch_by_bytes, make_text_udf
from monthwise.llm.words import TokenizedTexts, ngram_hashes
from monthwise.models.batches import Batches, Columns, map_batches

WORD = r"\w+(?:'\w+)*"
STEM_MARK = "*"
STEM_LENGTHS = range(4, 9)
REPEATED_USES = 3

MAX_EXAMPLES = 40_000

_REPEAT_MARK = "+"
_COUNT_BATCH_BYTES = 2**22
# Pseudocount added to each cue's clean count.
_SMOOTHING = 1.0
# Examples are near-duplicates if their bigram MinHashes match on a full LSH band and on enough
# hashes overall. With thousands of texts, chance band collisions would otherwise link them all.
_BANDS, _HASHES_PER_BAND = 12, 3
_MIN_MATCHING_HASHES = 15


def normalise_text(text: bytes) -> str:
    """Decode and lowercase the text, and replace curly apostrophes with ASCII ones."""
    return text.decode(errors="replace").lower().replace("’", "'")


def extract_cues(words: set[str]) -> set[str]:
    """Return the words together with their stems."""
    stems = {
        word[:size] for size in STEM_LENGTHS for word in words if len(word) >= size
    }
    return words | {stem + STEM_MARK for stem in stems}


def _extract_text_cues(text: bytes) -> set[str]:
    words = re.findall(WORD, normalise_text(text))
    counts = Counter(words)
    for size in STEM_LENGTHS:
        words = [word for word in words if len(word) >= size]
        counts.update([word[:size] + STEM_MARK for word in words])
    return {
        *counts,
        *(
            cue + _REPEAT_MARK
            for cue, count in counts.items()
            if count >= REPEATED_USES
        ),
    }


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    seed_weights: dict[str, float],
    max_examples: int = MAX_EXAMPLES,
) -> dict[str, float]:
    """Return the seed and learned cues, each with the probability that it indicates toxicity.

    Reads at most `max_examples` labelled documents. Exact duplicates count once, as do
    near-duplicates with the same label. Rows that share an id are treated as one document, using
    the lexicographically greatest text.
    """
    sample_df = sample_labels(docs, labels, "toxic", max_examples)
    labelled_df = Corpus.of(
        docs.select("doc_id", utf8_bytes().alias("text")).join(sample_df, "doc_id")
    ).docs
    agg_exprs = F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    examples = checkpoint_and_measure(
        labelled_df.groupBy("text").agg(*agg_exprs), settle, toxic=F.sum("label")
    )
    if (examples.metrics["toxic"] or 0) in (0, examples.rows):
        return dict(seed_weights)

    clusters = _find_duplicate_clusters(examples.frame)
    counts_df = _count_cues(examples.frame, clusters)
    is_seed = F.col("cue").isin(list(seed_weights))
    is_repeated = F.col("cue").endswith(_REPEAT_MARK)
    tested_cues = checkpoint_and_measure(
        counts_df.filter((F.col("toxic") > 1) | is_seed),
        settle,
        again=F.count_if(is_repeated),
    )
    weights = dict(seed_weights)
    for cue, toxic, clean in (
        tested_cues.frame.filter(is_seed).drop("holders").collect()
    ):
        weights[cue] = (toxic + seed_weights[cue]) / (toxic + clean + 1)

    # Stream one partition at a time so the candidates need not all fit in driver memory.
    candidates = _select_candidate_cues(tested_cues.frame, clusters).toLocalIterator()
    test_counts = {
        False: tested_cues.rows - tested_cues.metrics["again"],
        True: tested_cues.metrics["again"],
    }
    decision_list = _learn_decision_list(candidates, clusters, test_counts)
    weights |= {
        cue: weight for cue, weight in decision_list.items() if not _is_repeated(cue)
    }
    for cue in filter(_is_repeated, decision_list):
        base_cue = cue.removesuffix(_REPEAT_MARK)
        weights[base_cue] = max(
            weights.get(base_cue, 0.0), decision_list[cue] / REPEATED_USES
        )
    return weights


def _is_repeated(cue: str) -> bool:
    return cue.endswith(_REPEAT_MARK)


@dataclass(frozen=True)
class _DuplicateClusters:
    """Mapping from document id to cluster id. Ids start at 0, with toxic clusters first."""

    numbers: dict[int, int]
    n_toxic: int
    n_clean: int

    @property
    def rate(self) -> float:
        return self.n_toxic / (self.n_toxic + self.n_clean)


def _minhash_signatures(texts: list[bytes]) -> list[bytes]:
    """Compute each text's MinHash signature from its word bigrams, or from its only word."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    non_empty = words.counts > 0
    first_idx = words.offsets[:-1][non_empty]
    last_idx = words.offsets[1:][non_empty] - 1
    bigrams = ngram_hashes(hashes, 2)
    # Replace the bigram at each text's last word, which would cross into the next text.
    bigrams[last_idx] = np.where(
        first_idx < last_idx, bigrams[first_idx], hashes[last_idx]
    )
    seeds = mix64(np.arange(_BANDS * _HASHES_PER_BAND)) | np.uint64(1)
    minhashes = np.zeros((len(texts), len(seeds)), np.uint32)
    for i, seed in enumerate(seeds):
        minhashes[non_empty, i] = mix64(
            np.minimum.reduceat(bigrams * seed, first_idx)
        ).astype(np.uint32)
    return [row.tobytes() for row in minhashes]


def _cluster_signatures(signatures: list[bytes]) -> np.ndarray:
    """Return the near-duplicate cluster id of each signature."""
    minhashes = np.frombuffer(b"".join(signatures), np.uint32).reshape(
        len(signatures), -1
    )
    edges = []
    for band in np.hsplit(minhashes, _BANDS):
        _, first_idx, bucket_ids = np.unique(
            band, axis=0, return_index=True, return_inverse=True
        )
        representatives = first_idx[bucket_ids.ravel()]
        matches = np.flatnonzero(
            (minhashes == minhashes[representatives]).sum(axis=1)
            >= _MIN_MATCHING_HASHES
        )
        edges.append((matches, representatives[matches]))
    return np.unique(
        local_components(len(minhashes), *np.hstack(edges)), return_inverse=True
    )[1]


def _find_duplicate_clusters(examples_df: DataFrame) -> _DuplicateClusters:
    """Cluster near-duplicates within each label. Collects only signatures, never texts."""
    signature = make_text_udf(lambda: _minhash_signatures, "binary")("text").alias(
        "signature"
    )
    rows = sorted(examples_df.select(signature, "doc_id", "label").collect())
    cluster_by_doc, cluster_counts = {}, []
    for label in (1, 0):
        label_rows = [row for row in rows if row.label == label]
        cluster_ids = _cluster_signatures([row.signature for row in label_rows])
        cluster_by_doc.update(
            zip(
                (row.doc_id for row in label_rows),
                (cluster_ids + sum(cluster_counts)).tolist(),
            )
        )
        cluster_counts.append(int(cluster_ids.max()) + 1)
    return _DuplicateClusters(cluster_by_doc, *cluster_counts)


def _count_cues(examples_df: DataFrame, clusters: _DuplicateClusters) -> DataFrame:
    """Count the `toxic` and `clean` clusters per cue, listing toxic cluster ids in `holders`.

    A cluster can span partitions, so tasks emit cluster ids to be deduplicated before counting.
    Clean singletons, usually the vast majority, are counted directly.
    """
    cluster_sizes = Counter(clusters.numbers.values())
    n_toxic = clusters.n_toxic
    tracked_clusters = {
        doc_id: cluster
        for doc_id, cluster in clusters.numbers.items()
        if cluster < n_toxic or cluster_sizes[cluster] > 1
    }

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for texts, doc_ids in rebatch_by_bytes(
            iter_batch_columns(batches), _COUNT_BATCH_BYTES
        ):
            singleton_counts, clusters_by_cue = Counter(), defaultdict(set)
            for text, cluster in zip(texts, map(tracked_clusters.get, doc_ids)):
                if cluster is None:
                    singleton_counts.update(_extract_text_cues(text))
                else:
                    for cue in _extract_text_cues(text):
                        clusters_by_cue[cue].add(cluster)
            cues = list(singleton_counts.keys() | clusters_by_cue.keys())
            cluster_lists = [
                list(clusters_by_cue.pop(cue)) if cue in clusters_by_cue else None
                for cue in cues
            ]
            yield {
                "cue": cues,
                "alone": [singleton_counts.get(cue, 0) for cue in cues],
                "named": cluster_lists,
            }

    schema = "cue string, alone bigint, named array<int>"
    partial_df = map_batches(
        examples_df.select("text", "doc_id"), count_partition, schema
    )
    distinct_clusters = F.array_distinct(F.flatten(F.collect_list("named")))
    totals_df = partial_df.groupBy("cue").agg(
        F.sum("alone").alias("alone"), distinct_clusters.alias("named")
    )
    toxic_clusters = F.filter("named", lambda cluster: cluster < n_toxic)
    clean_count = F.col("alone") + F.array_size("named") - F.array_size(toxic_clusters)
    counts_df = totals_df.select(
        "cue", F.array_size(toxic_clusters), clean_count, toxic_clusters
    )
    return counts_df.toDF("cue", "toxic", "clean", "holders")


def _log_likelihood_ratio_column(base_rate: float) -> Column:
    """Return `_log_likelihood_ratio` as a column expression, for cues with `toxic > clean`."""
    total = F.col("toxic") + F.col("clean")
    classes = (F.col("toxic"), base_rate), (F.col("clean"), 1 - base_rate)
    return sum(
        F.zeroifnull(count * F.log(count / total / prior)) for count, prior in classes
    )


def _log_likelihood_ratio(toxic: int, clean: int, base_rate: float) -> float:
    """Return a cue's log-likelihood ratio against the toxic base rate, or 0 if `toxic <= clean`."""
    if toxic <= clean:
        return 0.0
    classes = (toxic, base_rate), (clean, 1 - base_rate)
    return sum(
        count * math.log(count / (toxic + clean) / prior)
        for count, prior in classes
        if count
    )


def _select_candidate_cues(
    counts_df: DataFrame, clusters: _DuplicateClusters
) -> DataFrame:
    """Return the majority-toxic cues in descending order of purity.

    A stem is dropped as redundant if a longer cue covers the same toxic clusters.
    """
    cue, toxic, clean = map(F.col, ("cue", "toxic", "clean"))
    toxic_cues_df = counts_df.filter(toxic > clean)
    is_repeated = cue.endswith(_REPEAT_MARK)
    word = F.btrim(cue, F.lit(STEM_MARK + _REPEAT_MARK))
    suffix = F.when(is_repeated, STEM_MARK + _REPEAT_MARK).otherwise(STEM_MARK)
    stems = [
        F.when(F.length(word) >= size, F.concat(word.substr(1, size), suffix))
        for size in STEM_LENGTHS
    ]
    stems_df = toxic_cues_df.select(
        "cue", F.explode(F.array(*stems)).alias("stem"), "toxic"
    )
    redundant_df = (
        stems_df.filter(F.col("stem") != cue)
        .select("stem", "toxic")
        .toDF("cue", "toxic")
    )
    candidates_df = toxic_cues_df.join(
        redundant_df.distinct(), ["cue", "toxic"], "left_anti"
    )
    scored_df = candidates_df.withColumn("purity", toxic / (toxic + clean + _SMOOTHING))
    return scored_df.orderBy(
        F.desc("purity"),
        is_repeated,
        _log_likelihood_ratio_column(clusters.rate).desc(),
        "cue",
    )


def _learn_decision_list(
    candidates: Iterable[Row],
    clusters: _DuplicateClusters,
    test_counts: dict[bool, int],
) -> dict[str, float]:
    """Select and weight the cues that are significant over all clusters or the uncovered ones.

    To correct for multiple testing, the threshold grows with `test_counts`, the number of single
    (False) or repeated (True) cues tested. It is halved for cues that share a prefix with an
    already selected cue, since few cues do.
    """
    weights, selected_prefixes = {}, set()
    uncovered = np.ones(clusters.n_toxic, bool)
    n_uncovered = clusters.n_toxic
    for cue, toxic, clean, cluster_ids, purity in candidates:
        prefix = cue[: STEM_LENGTHS[0]]
        base_threshold = math.log(test_counts[_is_repeated(cue)])
        threshold = (
            base_threshold / 2 if prefix in selected_prefixes else base_threshold
        )
        newly_covered = int(uncovered[cluster_ids].sum())
        residual_rate = n_uncovered / (n_uncovered + clusters.n_clean)
        if (
            max(
                _log_likelihood_ratio(toxic, clean, clusters.rate),
                _log_likelihood_ratio(newly_covered, clean, residual_rate),
            )
            > threshold
        ):
            selected_prefixes.add(prefix)
            weights[cue] = (newly_covered + purity) / (newly_covered + clean + 1)
            uncovered[cluster_ids] = False
            n_uncovered -= newly_covered
    return weights
