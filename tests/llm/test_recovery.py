"""Tests that query results are unchanged when shuffle output is lost, as on executor failure."""

from __future__ import annotations

import random
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError

from monthwise.llm import queries
from tests.helpers import collect_sorted_rows, session_settings

# Spark aborts a stage on its fourth failure, and a join stage reads two shuffles.
FAILURES_PER_SHUFFLE = 1
# Dropping output after a shuffle's last read has no effect, so a short query may miss every failure.
MAX_ATTEMPTS = 12


@contextmanager
def losing_shuffle_output(spark, seed):
    """Unregister one map task's output from each completed shuffle after a random delay.

    Yields a set that accumulates the IDs of shuffles whose lost output was recomputed.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()
    rng = random.Random(seed)
    stop_event = threading.Event()
    failure_counts = Counter()
    recomputed_ids = set()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def inject_failures(preexisting_ids):
        while not stop_event.wait(0.03):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - recomputed_ids:
                # A shuffle may be cleaned up between two of these calls.
                with suppress(Py4JJavaError):
                    if tracker.findMissingPartitions(shuffle_id).get().nonEmpty():
                        continue
                    if failure_counts[shuffle_id] == FAILURES_PER_SHUFFLE:
                        recomputed_ids.add(shuffle_id)
                    elif rng.random() < 0.3:
                        tracker.unregisterMapOutput(shuffle_id, 0, server_id)
                        failure_counts[shuffle_id] += 1

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures, get_shuffle_ids())
        try:
            yield recomputed_ids
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.score_toxicity,
        queries.remove_repeated_passages,
        queries.find_contamination,
        queries.identify_languages,
        queries.count_tokens,
        queries.group_similar_documents,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tiny, query):
    expected = collect_sorted_rows(query(spark, tiny))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for attempt in range(MAX_ATTEMPTS):
        with session_settings(spark, no_coalesce_conf), losing_shuffle_output(
            spark, attempt
        ) as recomputed_ids:
            assert collect_sorted_rows(query(spark, tiny)) == expected
        if recomputed_ids:
            break
    assert recomputed_ids, "no lost output was computed again"
