"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or language in descending frequency.
Each document is assigned the language whose profile has the smallest out-of-place distance.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import settle
from monthwise.core.frames import top_n_per_large_group
from monthwise.core.skew import checkpoint_and_measure
from monthwise.llm.arrays import distinct, find_in_sorted
from monthwise.llm.corpus import utf8_bytes, with_struct_fields
from monthwise.llm.tasks import KeyCounter, Kernel, count_keys, make_text_udf

UNDETERMINED = "und"
# Profiles are broadcast; this allows 2,000 languages at the default size.
MAX_PROFILE_ROWS = 2_000_000

_LONGEST_NGRAM = 4
_CHUNK_CHARS = 2**17
_SPACE = ord(" ")
_SURROGATES = range(0xD800, 0xE000)


class LetterEncoder:
    """Encodes letters and combining marks as 16-bit units, and all other characters as spaces.

    Letters beyond 16 bits map into the surrogate range and may collide. Characters are classified
    lazily and cached.
    """

    def __init__(self) -> None:
        self._units = np.zeros(0x110000, np.uint16)

    def units(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        units = self._units.take(code_points)
        if units.all():
            return units
        for code_point in distinct(code_points[units == 0]).tolist():
            unit = (
                code_point
                if code_point < 2**16
                else _SURROGATES[code_point % len(_SURROGATES)]
            )
            self._units[code_point] = (
                unit if unicodedata.category(chr(code_point))[0] in "LM" else _SPACE
            )
        return self._units.take(code_points)

    def ngrams(self, text: str) -> Iterator[np.ndarray]:
        """Yield the 1- to 4-grams of the lowercased, space-padded words, one chunk at a time.

        Each n-gram's units are packed into a single integer, so shorter n-grams sort first.
        """
        padded = f" {text.lower()}{' ' * _LONGEST_NGRAM}"
        for start in range(0, len(padded) - _LONGEST_NGRAM, _CHUNK_CHARS):
            units = self.units(
                padded[start : start + _CHUNK_CHARS + _LONGEST_NGRAM - 1]
            )
            is_letter = units != _SPACE
            count = len(units) - _LONGEST_NGRAM + 1
            packed = units[:count].astype(np.uint64)
            chunk_ngrams = [packed[is_letter[:count]]]
            in_one_word = is_letter[:count] | is_letter[1 : count + 1]
            for offset in range(1, _LONGEST_NGRAM):
                packed = packed << 16 | units[offset : offset + count]
                chunk_ngrams.append(packed[in_one_word])
                in_one_word = in_one_word & is_letter[offset : offset + count]
            yield np.concatenate(chunk_ngrams)


@dataclass(frozen=True)
class LanguageProfiles:
    """Zero-based rank of each known n-gram per language, or `size` if absent from that profile.

    The last row of `ranks` represents all out-of-vocabulary n-grams.
    """

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def fit(
        cls, docs: DataFrame, language_col: str = "lang", size: int = 1000
    ) -> LanguageProfiles:
        """Build profiles from documents with a non-null language. Ties go to the smaller n-gram."""

        def extract_ngrams(texts: list[bytes]) -> Iterator[np.ndarray]:
            return LetterEncoder().ngrams(b" ".join(texts).decode(errors="replace"))

        labelled = docs.filter(F.col(language_col).isNotNull())
        counts = count_keys(labelled, utf8_bytes(), F.col(language_col), extract_ngrams)
        order_by = [F.desc("count"), F.col("key") < 0, "key"]
        top_ngrams = checkpoint_and_measure(
            top_n_per_large_group(counts, ["group"], order_by, size), settle
        )
        if top_ngrams.rows > MAX_PROFILE_ROWS:
            raise ValueError(
                f"column {language_col} has too many values to be a language"
            )
        table = top_ngrams.frame.toArrow()
        languages, language_idx = np.unique(
            table["group"].to_numpy(), return_inverse=True
        )
        vocabulary, ngram_idx = np.unique(
            table["key"].to_numpy().view(np.uint64), return_inverse=True
        )
        ranks = np.full(
            (len(vocabulary) + 1, len(languages)), size, np.min_scalar_type(size)
        )
        ranks[ngram_idx, language_idx] = table["place"].to_numpy() - 1
        return cls(languages.tolist(), vocabulary, ranks, size)

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return a document profile's out-of-place distance to each language, scaled to [0, 1]."""
        ranks = self.ranks[find_in_sorted(self.ngrams, profile)]
        rank_diffs = np.minimum(
            np.abs(ranks - np.arange(len(profile))[:, None]), self.size
        )
        return (
            np.where(ranks == self.size, self.size, rank_diffs).mean(axis=0) / self.size
        )

    def identify(self, docs: DataFrame, profile_size: int = 300) -> DataFrame:
        """Add `lang_pred` and `score` (1 minus the distance) without a shuffle.

        Null texts and texts without letters get `und` and 0, as do all texts if the model has no
        languages. Ties between languages are broken alphabetically.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        def make_kernel() -> Kernel:
            model = LanguageProfiles(**broadcast_model.value)
            encoder = LetterEncoder()

            def predict_language(text: str) -> tuple[str, float]:
                if not model.languages or not any(map(str.isalpha, text)):
                    return UNDETERMINED, 0.0
                distances = model.distances(
                    build_document_profile(text, encoder, profile_size)
                )
                return model.languages[distances.argmin()], 1 - distances.min()

            return lambda texts: zip(
                *(predict_language(text.decode(errors="replace")) for text in texts)
            )

        return with_struct_fields(
            docs,
            make_text_udf(make_kernel, "lang_pred string, score double")(utf8_bytes()),
        )


def build_document_profile(text: str, encoder: LetterEncoder, size: int) -> np.ndarray:
    """Return the `size` most frequent n-grams of the full text. Ties go to the smaller n-gram."""
    counter = KeyCounter()
    for ngrams in encoder.ngrams(text):
        counter.add(ngrams)
    ngrams, counts = counter.totals()
    sort_keys = np.sort(np.arange(len(ngrams)) - counts * len(ngrams))
    return ngrams[sort_keys[:size] % len(ngrams)]
