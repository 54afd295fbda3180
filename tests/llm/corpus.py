"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "spans",
    "size",
    "copies",
    "rank",
    "removed",
    "measures",
    "a.b",
    "_salt",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nTwo  words \n",
    "it's  they'll 12345 ...!\r\n\r\n  x  y  z\x1c \x00 é é\x85 \n",
    "Ünï çödé 日本語のテキスト привет мир 🙂🙃 é",
    "a" * 3000,
    "ab " * 700,
]

_SYLLABLES = "ka lo mi ne su ra ti vo pe du sha ben or il um".split()


def generate_words(seed, n):
    """Generate ``n`` random synthetic words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(seed, n_words, per_line=9):
    """Generate synthetic text with ``per_line`` words per line."""
    words = generate_words(seed, n_words)
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )


def documents(spark, texts, ids=None, sources=None):
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en" if text else None, source, text and len(text) or None)
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return frame(spark, rows, DOCS_SCHEMA)


def with_conflicting_columns(docs):
    """Add columns that collide with intermediate column names, each set to its own name."""
    return docs.selectExpr(
        "*", *[f"'{name}' as `{name}`" for name in CONFLICTING_COLUMNS]
    )


def collected(table):
    """Collect rows sorted by ``doc_id``, asserting that any conflicting columns are unchanged."""
    rows = table.collect()
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if "a.b" in table.columns
    )
    return sorted(rows, key=lambda row: (row.doc_id is not None, row.doc_id))
