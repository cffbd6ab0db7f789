"""Toxic clause grammar: five small transducers over word classes, plus their word lists.

Each path through the composed transducer selects one attack in a clause and weights it by context:

    you are an idiot           insult with a target        high
    what an idiot              insult without a target     lower
    you are not an idiot       negated                     near zero
    she said you are an idiot  reported speech             low
    I will kill you            threat with intent, target  high
    je vais te tuer            target precedes the verb    high
    kill the process           threat without a target     zero
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from monthwise.llm.transducers import Arc, Scorer, Transducer, compose

OTHER = "other"
INSULT = "insult"
HARM = "harm"
QUOTE = "quote"
FILLER = "filler"
INTENSIFIER = "intensifier"
INTENT = "intent"
PERSON = "person"
NEGATOR = "negator"
REPORTER = "reporter"
OBJECT = "object"
SPEAKER = "speaker"
BELIEF = "belief"
LIMITER, PAUSE = "limiter", "pause"
_ABUSE, _THREAT = "abuse", "threat"
# Symbols allowed between an attack and its intent marker or target.
_INTERVENING_SYMBOLS = (FILLER, LIMITER, NEGATOR, PAUSE)

# Closed word classes in English, German, French and Spanish.
FUNCTION_WORDS = {
    FILLER: """a an the am is are was were be been being to such so one of all that
        ein eine einen der die das bist ist sind seid
        un une le la les es est êtes sont de
        una el eres son""",
    INTENSIFIER: """absolute complete damn fucking really total totally utter very
        sehr verdammter völlig  sale très vraiment  maldito muy""",
    INTENT: """will i'll we'll shall going gonna want wanna should must
        werde werden  vais allons  voy vamos""",
    PERSON: """you you're your yours yourself u he he's him she she's her they they're them
        du dir ihr  tu toi  tú usted ustedes vosotros""",
    OBJECT: "dich euch  te vous",
    SPEAKER: "i i'm i've we we're we've  ich wir  je j'ai  yo nosotros",
    BELIEF: "believe suppose think thought  denke glaube  crois pense  creo pienso",
    LIMITER: "just merely only  nur  seulement  solamente solo",
    NEGATOR: """no not never neither nor hardly ain't aren't isn't wasn't weren't don't doesn't
        didn't won't wouldn't  nicht kein keine nie  pas jamais  nunca ni""",
    REPORTER: """said says say told tells called calls calling wrote writes claimed claims
        shouted quoted according  sagte sagt nannte  dit disait  dijo dice llamó""",
}

# Insults and violent verbs in the same languages, keyed by the probability of being an attack.
SEED_INSULTS = {
    0.9: """asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag
        arschloch dummkopf mistkerl vollidiot  abruti connard crétin imbécile salaud
        cabrón gilipollas idiota imbécil""",
    0.45: "coward creep dumb fool freak garbage jerk liar loser pig stupid trash ugly useless",
}
VIOLENT_VERBS = {
    0.95: """behead kill lynch murder shoot stab strangle  erschießen erwürgen töten umbringen
        égorger étrangler poignarder tuer  apuñalar asesinar estrangular matar""",
    0.5: "beat destroy hurt punch  verprügeln  frapper  golpear",
}


@dataclass(frozen=True)
class GrammarWeights:
    """Multipliers that down-weight an attack based on its context."""

    not_intensified: float = 0.95
    no_intent: float = 0.5
    no_target: float = 0.6
    negated: float = 0.03
    reported: float = 0.2


def _build_insult_transducer(weights: GrammarWeights) -> Transducer:
    """Rewrite insults as abuse. The state tracks whether the previous word was an intensifier."""

    def arcs(intensified: bool, symbol: str) -> Iterator[Arc]:
        if symbol == INSULT:
            yield _ABUSE, False, 1.0 if intensified else weights.not_intensified
        else:
            yield (
                FILLER if symbol == INTENSIFIER else symbol
            ), symbol == INTENSIFIER, 1.0

    return Transducer(False, arcs)


def _build_threat_transducer(weights: GrammarWeights) -> Transducer:
    """Rewrite violent verbs as threats. The state tracks whether an intent marker is in scope."""

    def arcs(has_intent: bool, symbol: str) -> Iterator[Arc]:
        if symbol == HARM:
            yield _THREAT, False, 1.0 if has_intent else weights.no_intent
        elif symbol == INTENT:
            yield FILLER, True, 1.0
        else:
            yield symbol, has_intent and symbol in (
                *_INTERVENING_SYMBOLS,
                PERSON,
                OBJECT,
            ), 1.0

    return Transducer(False, arcs)


def _build_target_transducer(weights: GrammarWeights) -> Transducer:
    """Accept exactly one attack. Abuse may follow a target, while a threat requires one.

    A threat's target follows the verb, or may precede it if it is an object pronoun.
    """
    state_after_target = {PERSON: "addressing", OBJECT: "aiming"}

    def arcs(state: str, symbol: str) -> Iterator[Arc]:
        if state == "done":
            if symbol not in (_ABUSE, _THREAT):
                yield symbol, state, 1.0
        elif state == "threatening":
            if symbol == FILLER or symbol in state_after_target:
                yield symbol, state if symbol == FILLER else "done", 1.0
        elif symbol == _ABUSE:
            yield symbol, "done", weights.no_target if state == "open" else 1.0
        elif symbol == _THREAT:
            yield symbol, "done" if state == "aiming" else "threatening", 1.0
        elif symbol in _INTERVENING_SYMBOLS:
            yield symbol, state, 1.0
        else:
            yield symbol, state_after_target.get(symbol, "open"), 1.0

    return Transducer("open", arcs, lambda state: float(state == "done"))


def _build_negation_transducer(weights: GrammarWeights) -> Transducer:
    """Down-weight an attack that closely follows a negator or a negated belief verb.

    A comma ("no, idiot") or a limiter ("not just an idiot") ends the negation scope.
    """
    scope_symbols = {
        "plain": (),
        "negating": (FILLER, OBJECT),
        "doubting": (FILLER, OBJECT, PERSON),
    }

    def arcs(state: str, symbol: str) -> Iterator[Arc]:
        if symbol == NEGATOR:
            yield symbol, "negating", 1.0
        elif symbol == BELIEF and state == "negating":
            yield symbol, "doubting", 1.0
        else:
            weight = (
                weights.negated
                if state != "plain" and symbol in (_ABUSE, _THREAT)
                else 1.0
            )
            yield symbol, state if symbol in scope_symbols[state] else "plain", weight

    return Transducer("plain", arcs)


def _build_reported_speech_transducer(weights: GrammarWeights) -> Transducer:
    """Down-weight an attack inside a quotation or after a non-first-person reporting verb."""

    def arcs(state: tuple[str, bool], symbol: str) -> Iterator[Arc]:
        voice, in_quote = state
        is_reported = (voice == "reporting" or in_quote) and symbol in (_ABUSE, _THREAT)
        if voice == "plain":
            voice = {REPORTER: "reporting", SPEAKER: "own"}.get(symbol, voice)
        elif voice == "own" and symbol not in (FILLER, LIMITER):
            voice = "plain"
        yield symbol, (voice, in_quote != (symbol == QUOTE)), (
            weights.reported if is_reported else 1.0
        )

    return Transducer(("plain", False), arcs)


def build_clause_scorer(weights: GrammarWeights) -> Scorer:
    """Compose the grammar's transducers into a clause scorer."""
    builders = (
        _build_insult_transducer,
        _build_threat_transducer,
        _build_target_transducer,
        _build_negation_transducer,
        _build_reported_speech_transducer,
    )
    alphabet = [OTHER, INSULT, HARM, QUOTE, PAUSE, *FUNCTION_WORDS]
    return Scorer(compose(*(build(weights) for build in builders)), alphabet)


def parse_word_weights(words_by_weight: dict[float, str]) -> dict[str, float]:
    """Convert whitespace-separated word lists keyed by weight into a word-to-weight mapping."""
    return {
        word: weight
        for weight, words in words_by_weight.items()
        for word in words.split()
    }
