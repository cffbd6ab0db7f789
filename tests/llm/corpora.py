"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

from tests.helpers import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

LONG_TEXT = " ".join(f"long{i * 7919 % 100_003}" for i in range(70_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "one two\tthree",
    "nul\x00byte no\xa0break  wide É é İ ß 中文 🙂 it's <|endoftext|> 12,5  \n\n end ",
    "x" * 300,
    "again " * 90,
    LONG_TEXT,
]

# Names that the operators use internally for temporary columns.
CLASHING_COLUMNS = "shared start end key count label row place digest block route term _key _salt".split()


def documents(spark, texts, ids=None, partitions=3):
    """Create a documents DataFrame, with IDs starting at 0 unless `ids` is given."""
    rows = [
        (
            doc_id,
            text,
            "en" if i % 5 else None,
            None,
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]
    return frame(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)


def with_clashing_columns(docs_df):
    """Add columns that an operator must preserve, each with its own name as its value."""
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"])
    )


def assert_clashing_columns_unchanged(rows):
    """Assert that the columns added by `with_clashing_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in [*CLASHING_COLUMNS, "a.b"]
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or duplicate words in the text."""
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[f"e{rng.randrange(30)}"], [], [words[i]] * 2])
    return " ".join(words)


def generate_texts_with_duplicates(
    seed: int, originals: int = 12, largest_group: int = 60
) -> list[str]:
    """Generate texts with exact and near duplicates, edit chains, excerpts and boilerplate."""
    rng = random.Random(seed)
    texts, boilerplate = [], generate_text(rng, 14)
    for i in range(originals):
        original = latest = generate_text(rng, rng.randrange(40, 160))
        texts.append(original)
        for _ in range(rng.randrange(4) if i else largest_group):
            texts.append(apply_random_edits(rng, original, rng.randrange(5)))
        for _ in range(rng.randrange(6)):
            texts.append(latest := apply_random_edits(rng, latest, 1))
        excerpt = " ".join(original.split()[5 : 5 + rng.randrange(15, 35)])
        texts.append(f"{generate_text(rng, 30)}\n{excerpt}  {generate_text(rng, 9)}")
        texts += [
            f"{generate_text(rng, 12)} {boilerplate}\n{generate_text(rng, 12)}"
            for _ in range(3)
        ]
    rng.shuffle(texts)
    return texts
