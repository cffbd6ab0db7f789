"""Test phrase and proximity search in the positional index against a brute-force scan."""

from __future__ import annotations

import random
import re

import pytest

from monthwise.llm.decontamination import compute_contamination, drop_contaminated
from monthwise.llm.positional_index import PositionalIndex
from tests.helpers import frame, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_scan(text, items, window, slop):
    """Return a text's word count, matched word count and matched benchmark item IDs."""
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    word_positions = {}
    for pos, word in enumerate(words):
        word_positions.setdefault(word, []).append(pos)
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        for phrase in (
            item_words[i : i + window]
            for i in range(max(len(item_words) - window + 1, 1))
        ):
            for start in word_positions.get(phrase[0], []) if phrase else []:
                candidates = enumerate(words[start : start + len(phrase) + slop], start)
                term_positions = [
                    next((pos for pos, word in candidates if word == term), None)
                    for term in phrase
                ]
                if term_positions[-1] is not None:
                    hit_positions.update(range(start, term_positions[-1] + 1))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(matched_id) for matched_id in matched_ids if matched_id is not None),
    )


@pytest.mark.parametrize(("window", "slop"), [(13, 0), (3, 0), (6, 2)])
def test_contamination_matches_reference_scan(spark, output, window, slop):
    rng = random.Random(window)
    texts = (
        corpora.generate_texts_with_duplicates(window, 6, 10)
        + EDGE_CASE_TEXTS
        + [corpora.generate_text(rng, 300, 3)]
    )
    excerpts = [", ".join(text.upper().split()[3:25]) for text in texts[:9]]
    cross_doc_text = f"{texts[10][-40:]} {texts[11][:40]}"
    edge_cases = [
        None,
        "",
        "?!",
        "one",
        "again " * 15,
        "é İ ß",
        "w1 w2 w1",
        corpora.LONG_TEXT[-200:],
    ]
    items = [
        *enumerate([*excerpts, cross_doc_text, *edge_cases]),
        (None, texts[12]),
        (3, texts[13]),
        (3, texts[13]),
    ]

    PositionalIndex.build(documents(spark, texts), output, segment_bytes=4000)
    index = PositionalIndex.load(spark, output)
    rows = sorted(
        compute_contamination(
            index, frame(spark, ITEMS_SCHEMA, items), window, slop
        ).collect()
    )
    assert [row[1:4] for row in rows] == [
        reference_contamination_scan(text, items, window, slop) for text in texts
    ]
    assert all(row.contaminated == (0 < row.n_words <= 20 * row.n_hit) for row in rows)


def test_search_finds_all_matches_with_multiple_query_blocks(spark, output):
    index = PositionalIndex.build(
        documents(spark, ["a b c a b", "b a", "b"], partitions=1), output
    )
    items_df = frame(spark, ITEMS_SCHEMA, [(1, "A, b"), (2, "b a"), (3, "c a b")])
    matches_df = index.search(items_df, window=13, block_bytes=40)
    expected = [(0, "1", 0, 2), (0, "1", 3, 5), (0, "3", 2, 5), (1, "2", 0, 2)]
    assert (
        collect_sorted_rows(matches_df, "doc_id", "item_id", "start", "end") == expected
    )


def test_five_percent_contamination_threshold_with_null_and_duplicate_ids(spark):
    texts = [
        "hit" + " x" * 19,
        "hit" + " x" * 20,
        "hit",
        "hit",
        "clean",
        "fine",
        "fine",
        None,
    ]
    docs_df = corpora.with_clashing_columns(
        documents(spark, texts, [0, 1, None, 2, 2, 3, 3, 4])
    )
    rows = drop_contaminated(
        docs_df, frame(spark, ITEMS_SCHEMA, [(1, "hit")])
    ).collect()
    corpora.assert_clashing_columns_unchanged(rows)
    assert sorted((row.doc_id for row in rows), key=str) == [1, 3, 3, 4, None]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, ["a", None]), frame(spark, ITEMS_SCHEMA, [])
        ).count()
        == 2
    )
