"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz, 2004).

The lexicon contains corpus terms with mid-range inverse document frequency: very common words are
uninformative, and very rare ones are mostly typos and serial numbers. A signature hashes a
document's distinct lexicon terms in sorted order, so it is invariant to word order, case,
punctuation and words outside the lexicon.

Changing one lexicon term changes the signature, so extra signatures are computed over random
lexicon subsets. These shrink geometrically: near-duplicates match on the large ones, and partially
overlapping texts still match on some small ones, which lets `estimate_jaccard` score similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import settle
from monthwise.core.skew import SizedCheckpoint, join_lookup, checkpoint_and_measure
from monthwise.functions.columns import ColumnOrName, as_column, quoted, scratch_name
from monthwise.llm.arrays import (
    distinct,
    find_in_sorted,
    mix64,
    sizes_to_offsets,
    list_sizes,
)
from monthwise.llm.corpus import utf8_bytes, with_struct_fields
from monthwise.llm.tasks import count_keys, make_text_udf
from monthwise.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts

# Natural-log IDF bounds: terms in at most 14% of documents, and in at least 1 in 22,000.
IDF_BAND = (2.0, 10.0)
SUBSETS = 96
SUBSETS_PER_HALVING = 8
# Documents with fewer lexicon terms fall back to all their terms to avoid false positives.
MIN_TERMS = 5


def _hash_terms(texts: list[bytes]) -> list[np.ndarray]:
    """Return each text's distinct term hashes in ascending order."""
    words = TokenizedTexts(texts, LOWER_ALPHANUMERIC, lower=True)
    return list(map(distinct, words.per_text(words.hashes())))


def _compute_fingerprints(
    texts: list[bytes], lexicons: Iterable[np.ndarray]
) -> list[str]:
    doc_terms = []
    for hashes, lexicon in zip(_hash_terms(texts), lexicons):
        in_band = hashes[find_in_sorted(lexicon, hashes) >= 0]
        doc_terms.append(in_band if len(in_band) >= MIN_TERMS else hashes)
    terms = np.concatenate(doc_terms)
    offsets = sizes_to_offsets(list_sizes(doc_terms))
    sampling_keys = terms.astype(np.uint32)

    # Summing term hashes is order-independent, just like hashing the sorted terms.
    sums = np.zeros((SUBSETS, len(texts)), np.uint64)
    seeds = mix64(np.arange(SUBSETS)) | np.uint64(1)
    for subset, seed in enumerate(seeds.astype(np.uint32)):
        fraction = 2 ** (-(subset + 1) / SUBSETS_PER_HALVING)
        sampled_indices = np.flatnonzero(sampling_keys * seed < int(fraction * 2**32))
        prefix_sums = np.zeros(len(sampled_indices) + 1, np.uint64)
        terms.take(sampled_indices).cumsum(out=prefix_sums[1:])
        sums[subset] = np.diff(prefix_sums[sampled_indices.searchsorted(offsets)])
    signatures = (mix64(sums.T + seeds) >> 32).astype(">u4")

    return [
        f"{xxhash.xxh3_64_hexdigest(hashes)} {subset_sigs[non_empty].tobytes().hex(' ', 4)}".rstrip()
        for hashes, subset_sigs, non_empty in zip(doc_terms, signatures, sums.T != 0)
    ]


@dataclass(frozen=True)
class IMatch:
    """An I-Match lexicon: a table of term hashes, also broadcast as an array if small enough."""

    terms: SizedCheckpoint
    shared: Broadcast | None

    @classmethod
    def fit(cls, docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> IMatch:
        """Build a lexicon from document frequencies over all rows, excluding single-document terms.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
        """
        global_group, n_docs = F.lit(None), docs.count()
        doc_freqs = count_keys(
            docs,
            utf8_bytes(),
            global_group,
            lambda texts: [np.concatenate(_hash_terms(texts))],
        )
        max_doc_freq, min_doc_freq = (n_docs * math.exp(-idf) for idf in idf_band)
        in_band = doc_freqs.filter(
            F.col("count").between(max(min_doc_freq, 2), max_doc_freq)
        )
        terms = checkpoint_and_measure(
            in_band.select(F.col("key").alias("term")), settle
        )
        if not terms.fits_broadcast:
            return cls(terms, None)
        sorted_terms = np.sort(terms.frame.toArrow()["term"].to_numpy().view(np.uint64))
        return cls(terms, docs.sparkSession.sparkContext.broadcast(sorted_terms))

    def fingerprint(self, docs: DataFrame, **texts: ColumnOrName) -> DataFrame:
        """Add a fingerprint for each text column, named by its keyword (default: `fingerprint`).

        A fingerprint lists hexadecimal signatures: one for the full lexicon, then one per subset
        containing a term from the text. Texts without terms, including null, share a fingerprint.
        """
        columns = {
            name: utf8_bytes(text)
            for name, text in (texts or {"fingerprint": "text"}).items()
        }
        if (lexicon := self.shared) is None:
            for name, text in columns.items():
                docs = self._by_join(docs, name, text)
            return docs

        def kernel(*batches: list[bytes]) -> Iterator[list[str]]:
            unique_texts = list({*chain(*batches)})
            fingerprints = dict(
                zip(
                    unique_texts,
                    _compute_fingerprints(unique_texts, repeat(lexicon.value)),
                )
            )
            return ([fingerprints[text] for text in batch] for batch in batches)

        schema = ", ".join(f"{quoted(name)} string" for name in columns)
        return with_struct_fields(
            docs, make_text_udf(lambda: kernel, schema)(*columns.values())
        )

    def _by_join(self, docs: DataFrame, output_col: str, text: Column) -> DataFrame:
        """Add fingerprints by joining each text's terms to a lexicon too large to broadcast."""

        def hash_terms_signed(texts: list[bytes]) -> list[np.ndarray]:
            return [hashes.view(np.int64) for hashes in _hash_terms(texts)]

        def kernel(texts: list[bytes], term_lists: list[list[int] | None]) -> list[str]:
            lexicons = (
                np.sort(np.array(hashes or [], np.int64).view(np.uint64))
                for hashes in term_lists
            )
            return _compute_fingerprints(texts, lexicons)

        join_key = scratch_name("digest")
        terms_col = scratch_name("lexicon")
        keyed = docs.withColumn(join_key, F.unhex(F.md5(text)))
        hashed = keyed.select(
            join_key,
            make_text_udf(lambda: hash_terms_signed, "array<bigint>")(text).alias(
                terms_col
            ),
        )
        terms = hashed.select(join_key, F.explode(terms_col).alias("term"))
        in_band = join_lookup(terms, self.terms, ["term"], "left_semi")
        doc_terms = checkpoint_and_measure(
            in_band.groupBy(join_key).agg(F.collect_set("term").alias(terms_col)),
            settle,
        )
        fingerprint = make_text_udf(lambda: kernel, "string")(text, terms_col)
        return (
            join_lookup(keyed, doc_terms, [join_key])
            .withColumn(output_col, fingerprint)
            .drop(join_key, terms_col)
        )


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1, of two fingerprints' lexicon terms.

    Sets with similarity J match on about -log2(1 - J) * SUBSETS_PER_HALVING subsets. Returns 1 for
    identical fingerprints, and null if either is null.
    """
    n_matches = F.array_size(F.array_intersect(F.split(left, " "), F.split(right, " ")))
    estimate = 1 - F.pow(F.lit(0.5), n_matches / SUBSETS_PER_HALVING)
    return F.when(as_column(left) == as_column(right), 1.0).otherwise(estimate)
