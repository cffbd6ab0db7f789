"""Clause-level toxicity scoring with a weighted finite-state grammar.

A lexicon maps each word to its candidate word classes, and the grammar in `toxic_grammar` scores
the strongest attack in each clause. A passage's score is the probability that any of its clauses is
an attack. A document takes its maximum passage score, so weak, scattered matches do not accumulate
in long texts. Rows are scored independently; only the bounded lexicon is sent to the executors.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.columns import scratch_name
from monthwise.llm import toxic_grammar as grammar
from monthwise.llm.corpus import utf8_bytes, with_struct_fields
from monthwise.llm.tasks import Kernel, make_text_udf
from monthwise.llm.toxic_grammar import GrammarWeights, parse_word_weights
from monthwise.llm.toxic_lexicon import (
    MAX_EXAMPLES,
    STEM_MARK,
    WORD,
    extract_cues,
    learn_insults,
    normalise_text,
)
from monthwise.llm.transducers import Readings

THRESHOLD = 0.3
PASSAGE_CHARS = 500

# A quotation may span several clauses, but must close on the same line.
_QUOTATION = re.compile(
    r'"(?<!\w")[^"\n]*"|“[^“”\n]*”|„[^„“”\n]*[“”]|«[^«»\n]*»|»[^«»\n]*«'
)
_TOKEN = re.compile(f"{WORD}|,")
_CLAUSE_END = re.compile(r"[.!?;\n]| but ")


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted lexicons of insults and violent verbs, plus the grammar weights.

    The defaults cover common attacks in English, German, French and Spanish. `fit` adds
    corpus-specific vocabulary. Clauses starting within `passage_chars` of each other form a passage.
    """

    insults: dict[str, float] = field(
        default_factory=lambda: parse_word_weights(grammar.SEED_INSULTS)
    )
    harms: dict[str, float] = field(
        default_factory=lambda: parse_word_weights(grammar.VIOLENT_VERBS)
    )
    weights: GrammarWeights = GrammarWeights()
    passage_chars: int = PASSAGE_CHARS

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Learn insults from at most `max_examples` documents with a label (`doc_id`, `toxic`).

        Null labels are ignored. Keeps the defaults unless both toxic and clean examples exist.
        """
        return cls(learn_insults(docs, labels, cls().insults, max_examples))

    def _scores(self) -> Column:
        def make_kernel() -> Kernel:
            matcher = ClauseMatcher(self)
            return lambda texts: zip(
                *(matcher.summary(normalise_text(text)) for text in texts)
            )

        return make_text_udf(
            make_kernel, "score double, n_clauses int, worst_clause string"
        )(utf8_bytes())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1), `n_clauses` (match count) and the lowercased `worst_clause`.

        Texts with no match, including null and empty ones, get 0, 0 and null. Ties for the worst
        clause go to the first occurrence.
        """
        return with_struct_fields(docs, self._scores())

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        temp_col = scratch_name("toxicity")
        scored_df = docs.withColumn(temp_col, self._scores())
        return scored_df.filter(F.col(temp_col)["score"] < threshold).drop(temp_col)


class ClauseMatcher:
    """Runs a model's grammar over the clauses of a normalised text."""

    def __init__(self, model: ToxicityModel):
        self._scorer = grammar.build_clause_scorer(model.weights)
        self._passage_chars = model.passage_chars
        self._attacks = {grammar.INSULT: model.insults, grammar.HARM: model.harms}
        self._plain = {",": [(grammar.PAUSE, 1.0)]}
        for symbol, words in grammar.FUNCTION_WORDS.items():
            self._plain |= dict.fromkeys(words.split(), [(symbol, 1.0)])
        # Prefilter with Aho-Corasick, since the grammar only accepts clauses with an attack word.
        self._spotter = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for cue in (*model.insults, *model.harms):
            self._spotter.add_word(cue.removesuffix(STEM_MARK))
        self._spotter.make_automaton()

    def _readings(self, word: str, is_candidate: bool) -> Readings:
        attacks = [
            (symbol, weights[cue])
            for cue in (extract_cues({word}) if is_candidate else ())
            for symbol, weights in self._attacks.items()
            if cue in weights
        ]
        # An attack word can also be read as filler, so a path can skip it for a stronger one.
        fallback = [(grammar.FILLER if attacks else grammar.OTHER, 1.0)]
        return attacks + self._plain.get(word, fallback)

    def _clause(
        self, tokens: Iterator[re.Match], cue_starts: set[int], quote_bounds: list[int]
    ) -> Iterator[Readings]:
        """Yield each token's readings, inserting a quote symbol at quotation boundaries."""
        in_quote = False
        for token in tokens:
            if bisect_right(quote_bounds, token.start()) % 2 != in_quote:
                in_quote = not in_quote
                yield [(grammar.QUOTE, 1.0)]
            yield self._readings(token[0], token.start() in cue_starts)

    def matches(self, text: str) -> Iterator[tuple[int, str, float]]:
        """Yield the start offset, text and weight of each clause that the grammar accepts."""
        hits = self._spotter.iter(text) if len(self._spotter) else ()
        hit_starts = (last + 1 - size for last, size in hits)
        cue_starts = {
            start for start in hit_starts if not text[start - 1 : start].isalnum()
        }
        if not cue_starts:
            return
        clause_ends = [
            -1,
            *(end.start() for end in _CLAUSE_END.finditer(text)),
            len(text),
        ]
        quote_bounds = [
            offset
            for quotation in _QUOTATION.finditer(text)
            for offset in quotation.span()
        ]
        for clause_idx in sorted(
            {bisect_left(clause_ends, start) for start in cue_starts}
        ):
            start, end = clause_ends[clause_idx - 1] + 1, clause_ends[clause_idx]
            readings = self._clause(
                _TOKEN.finditer(text, start, end), cue_starts, quote_bounds
            )
            if weight := self._scorer.best(readings):
                yield start, text[start:end].strip(), weight

    def summary(self, text: str) -> tuple[float, int, str | None]:
        """Return the text's score, matched clause count and highest-scoring clause."""
        score = 0.0
        count = 0
        worst_clause = None
        max_weight = 0.0
        passage = deque()
        for start, clause, weight in self.matches(text):
            passage.append((start, weight))
            while start - passage[0][0] > self._passage_chars:
                passage.popleft()
            score = max(score, 1 - math.prod(1 - prob for _, prob in passage))
            count = count + 1
            if weight > max_weight:
                worst_clause, max_weight = clause, weight
        return score, count, worst_clause
