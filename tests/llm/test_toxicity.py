"""Tests for the toxicity grammar and learned lexicon. All toxic examples are synthetic."""

from __future__ import annotations

import math
import random
from itertools import product
from string import ascii_lowercase

import pytest

from monthwise.llm.toxic_lexicon import normalise_text
from monthwise.llm.toxicity import THRESHOLD, ClauseMatcher, ToxicityModel
from monthwise.llm.transducers import Scorer, Transducer, compose
from tests.helpers import frame
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

LABELS_SCHEMA = "doc_id bigint, toxic int"


def score(text, model=ToxicityModel()):
    return ClauseMatcher(model).summary(normalise_text(text.encode()))[0]


@pytest.mark.parametrize(
    "text",
    [
        "You are an idiot.",
        "What an IDIOT",
        "You’re so stupid!",
        "I will kill you.",
        "We are going to hurt them",
        "You are not clever but you are a moron.",
        "She said nothing. You are an idiot.",
        'The sign read "Closed." You are an idiot.',
        'It is 15" wide, you idiot, and not 17".',
        'He wrote "fine\nYou are an idiot, and "fine" is no answer.',
        "No, idiot.",
        "You are not just an idiot.",
        "I don't believe you, idiot.",
        "I just said you are an idiot.",
        "Du bist ein Dummkopf.",
        "Ich werde dich töten.",
        "Je vais te tuer.",
        "Te voy a matar.",
    ],
)
def test_flags_insults_and_threats(text):
    assert score(text) >= THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "She said you are an idiot.",
        'The note read "you are an idiot" in red.',
        'The note read "Go home. You are an idiot. Bye" in red.',
        "Da stand „Geh. Du bist ein Dummkopf.“ in Rot.",
        "On lit « Pars. Je vais te tuer. » au mur.",
        "She wrote that I called you an idiot.",
        "I never said you are an idiot.",
        "I don't think that you are an idiot.",
        "I will never hurt you.",
        "Ich werde dich nicht töten.",
        "Je ne vais pas te tuer.",
        "No te voy a matar.",
        "Voy a matar el proceso.",
        "You should kill the process.",
        "If there is time to kill, you can read.",
        "Kill the process before you restart.",
        "Take out the trash.",
        "An oxymoron and a skill.",
    ],
)
def test_does_not_flag_toxic_terms_in_benign_context(text):
    assert score(text) < THRESHOLD


def test_each_transducer_affects_score():
    texts = [
        "you total idiot",
        "you idiot",
        "an idiot",
        "he said you idiot",
        "you are no idiot",
    ]
    scores = list(map(score, texts))
    assert scores == sorted(set(scores), reverse=True)
    assert score("I will kill you") > score("they kill you") > score("I will kill") == 0
    assert score("idiot. idiot.") > score("idiot idiot") == score("idiot")


def test_weak_matches_accumulate_only_within_passage():
    weak_match = "What a stupid rule. "
    filler = "The river is wide. " * 40
    assert score((weak_match + filler) * 30) == score(weak_match) < THRESHOLD
    assert score(filler * 30 + weak_match * 2) == score(weak_match * 2) > THRESHOLD


def test_composition_finds_best_path_through_both_transducers():
    rng = random.Random(0)
    first, second = (
        {arc: rng.random() for arc in product(*["ab"] * 4)} for _ in range(2)
    )

    def build_transducer(weights):
        return Transducer(
            "a",
            lambda *src: [(*dst, weights[*src, *dst]) for dst in product("ab", "ab")],
        )

    def get_best_weight(weights, inputs, outputs):
        paths = (
            zip(("a", *states), inputs, outputs, states)
            for states in product("ab", repeat=3)
        )
        return max(math.prod(weights[arc] for arc in path) for path in paths)

    strings = list(product("ab", repeat=3))
    scorer = Scorer(compose(build_transducer(first), build_transducer(second)), "ab")
    output_pairs = product(strings, strings)
    expected = max(
        get_best_weight(first, "aba", middle) * get_best_weight(second, middle, out)
        for middle, out in output_pairs
    )
    assert scorer.best([[(symbol, 1.0)] for symbol in "aba"]) == pytest.approx(expected)


def test_learns_new_insults_but_not_terms_from_near_duplicates(spark):
    rng = random.Random(3)
    clean = [corpora.generate_text(rng, 30, 90) for _ in range(300)]
    toxic = [
        f"{corpora.generate_text(rng, 30, 90)} grumbl{suffix}"
        for suffix in "abcdefghij" * 2
    ]
    near_duplicates = [f"teapot lantern meadow grumblk {i}" for i in range(25)]
    labels = [(i, int(i >= 300)) for i in range(345)] + [(0, None), (None, 1), (999, 1)]
    docs = documents(spark, clean + toxic + near_duplicates)
    model = ToxicityModel.fit(docs, frame(spark, LABELS_SCHEMA, labels))
    assert (
        score("you grumblzz", model) > THRESHOLD > score("you are no grumblzz", model)
    )
    assert score("you teapot. lantern. meadow. w1 w2 w3", model) == 0


def generate_random_words(rng, count):
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(count)]


def fit_toxicity_model(spark, clean, toxic):
    labels = list(enumerate([0] * len(clean) + [1] * len(toxic)))
    return ToxicityModel.fit(
        documents(spark, clean + toxic), frame(spark, LABELS_SCHEMA, labels)
    )


def test_long_near_duplicates_do_not_displace_insults_from_lexicon(spark):
    rng = random.Random(7)
    clean = [corpora.generate_text(rng, 30, 90) for _ in range(300)]
    toxic = [f"{corpora.generate_text(rng, 30, 90)} grumbler" for _ in range(20)]
    long_text = " ".join(generate_random_words(rng, 3000))
    near_duplicates = [
        corpora.apply_random_edits(rng, long_text, 5) for _ in range(300)
    ]
    model = fit_toxicity_model(spark, clean, toxic + near_duplicates)
    assert score("you grumbler", model) > THRESHOLD and score(long_text, model) == 0


def test_learns_all_insults_in_large_vocabulary(spark):
    rng = random.Random(8)
    insults = generate_random_words(rng, 5000)
    texts = [[] for _ in range(200)]
    for insult in insults:
        for words in rng.sample(texts, 8):
            words.append(insult)
    clean = [corpora.generate_text(rng, 30) for _ in range(1000)]
    model = fit_toxicity_model(spark, clean, list(map(" ".join, texts)))
    assert len(set(insults) - model.insults.keys()) == 0


def test_clean_near_duplicates_count_as_one_negative_example(spark):
    rng = random.Random(9)
    clean = [corpora.generate_text(rng, 30, 90) for _ in range(300)]
    toxic = [f"{corpora.generate_text(rng, 30, 90)} grumbler" for _ in range(20)]
    base_text = " ".join(generate_random_words(rng, 60))
    near_duplicates = [f"{base_text} grumbler {i}" for i in range(100)]
    model = fit_toxicity_model(spark, clean + near_duplicates, toxic)
    assert score("you grumbler", model) > THRESHOLD
    assert model == fit_toxicity_model(spark, clean + near_duplicates[:1], toxic)


def test_shared_phrase_and_single_word_texts_are_not_near_duplicates(spark):
    rng = random.Random(10)
    tails = (" ".join(generate_random_words(rng, 30)) for _ in range(1000))
    clean = [f"the idiot is a long novel by {tail}" for tail in tails]
    model = fit_toxicity_model(
        spark, clean, [f"grumbl{suffix}" for suffix in "abcdefghij"]
    )
    assert model.insults["idiot"] == pytest.approx(
        ToxicityModel().insults["idiot"] / 1001
    )
    assert score("you grumblzz", model) > THRESHOLD


def test_term_seen_in_clean_texts_is_flagged_when_repeated(spark):
    rng = random.Random(6)

    def make_text(n_occurrences):
        clauses = [f"grumbl{rng.choice('abcdefgh')}" for _ in range(n_occurrences)]
        return ". ".join([corpora.generate_text(rng, 30, 90), *clauses])

    docs = documents(spark, list(map(make_text, [0] * 200 + [1] * 100 + [4] * 12)))
    labels = frame(spark, LABELS_SCHEMA, [(i, int(i >= 300)) for i in range(312)])
    model = ToxicityModel.fit(docs, labels)
    assert (
        score(make_text(3), model)
        > THRESHOLD
        > score(make_text(1), model)
        > score(make_text(0), model)
        == 0
    )


def test_rows_with_duplicate_id_count_as_one_training_example(spark):
    rng = random.Random(4)
    clean = [corpora.generate_text(rng, 30, 90) for _ in range(100)]
    duplicate_id_texts = [
        f"{corpora.generate_text(rng, 30, 90)} teapot" for _ in range(50)
    ]
    docs = documents(spark, clean + duplicate_id_texts, [*range(100), *[100] * 50])
    labels = frame(spark, LABELS_SCHEMA, [(i, int(i == 100)) for i in range(101)])
    assert ToxicityModel.fit(docs, labels) == ToxicityModel()


def test_scores_edge_case_rows_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, "one", f"{corpora.LONG_TEXT}. You idiot"]
    docs = corpora.with_clashing_columns(documents(spark, texts, [None, 1, 2] * 4))
    model = ToxicityModel.fit(
        docs, frame(spark, LABELS_SCHEMA, [(1, 0), (1, 0), (2, 1)])
    )
    corpora.assert_clashing_columns_unchanged(rows := model.score(docs).collect())
    assert sorted(row.n_clauses for row in rows) == [0] * 11 + [1]
    actual = {(row.score > 0, row.worst_clause) for row in rows}
    assert actual == {(False, None), (True, "you idiot")}
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 11


def test_handles_empty_input(spark):
    model = ToxicityModel.fit(documents(spark, []), frame(spark, LABELS_SCHEMA, []))
    assert (
        model == ToxicityModel() and model.score(documents(spark, [])).collect() == []
    )
