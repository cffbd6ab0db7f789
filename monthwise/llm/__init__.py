"""Prepare language model training data from a document corpus.

Operators take a DataFrame with a string column `text`. Cross-document operators also require an
integer column `doc_id`. These conventions apply unless a docstring says otherwise:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- An operator that adds columns preserves all input columns and rows, including duplicates.
  An added column replaces one of the same name; no other column is read or changed.
- An empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
