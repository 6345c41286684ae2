"""Small synthetic corpora for tests."""

import random

from cataloom.plans.reshape import create_literal_table

# Null, empty and blank texts, every kind of whitespace, and characters of every UTF-8 byte length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    " Two\x0bWORDS\x0c",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}here \x1c nor\x85here",
    "École İ \N{KELVIN SIGN} straße \U0001f600\U0001f600 日本語 \x00 end",
]

# Names that collide with the operators' internal columns (including case variants) or need quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "_key",
    "_KEY_",
    "_digest",
    "_rank",
    "_word",
    "_bits",
    "_score",
    "_shard",
    "_pieces",
    "fingerprint",
    "count",
    "document",
    "draw",
    "copies",
    "words",
    "start",
    "block",
    "a.b",
    "c d",
]


def make_corpus(spark, texts, partitions=3):
    """Build a ``doc_id, text`` DataFrame from texts (given sequential IDs) or row tuples."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_literal_table(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_random_text(seed, word_count, vocabulary=5000):
    """Generate random text. Different seeds share no long passage unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(word_count))


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
