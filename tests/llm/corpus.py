"""Small, fully synthetic documents for tests."""

import random

SYLLABLES = ("ka", "lo", "mi", "ren", "sto", "vu", "ñe", "dar", "pi", "ßu", "the", "on")

# Null and duplicate IDs, duplicate rows, and null, empty, whitespace-only or non-ASCII text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r "),
    (9004, "One"),
    (9005, "İSTANBUL ſtraße 😀 no\u00a0break \x00 \x01 end\x0b"),
    (None, "a row without an id"),
    (None, None),
    (9006, "the same row twice"),
    (9006, "the same row twice"),
    (9007, "one id with a first text"),
    (9007, "and quite another second text"),
]


def generate_prose(seed, n_words) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=n_words)
    sentence_starts = [True, *("." in sep for sep in separators)]
    return "".join(
        (word.capitalize() if starts_sentence else word) + sep
        for word, sep, starts_sentence in zip(words, separators, sentence_starts)
    ).strip()


def documents(spark, rows, clashing=(), partitions=3):
    """Create a DataFrame from (ID, text) rows, adding ``clashing`` columns to test name collisions."""
    docs_df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").coalesce(
        partitions
    )
    return docs_df.selectExpr("*", *(f"'extra' AS `{name}`" for name in clashing))


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def ascii_lower(text) -> str:
    return (text or "").encode().lower().decode()


def generate_low_quality_text(seed, n_words) -> str:
    """Generate text with one of four defects: symbol noise, all caps, menu layout or repeated words."""
    words = generate_prose(seed, n_words).split()
    return [
        " ".join(word + "#$%&"[i % 4] * 3 for i, word in enumerate(words)),
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:5] for _ in range(n_words // 5)),
    ][seed % 4]


def generate_labeled_corpus(n_rows) -> tuple[list[tuple], list[tuple]]:
    """Generate (ID, text) rows and (ID, quality) labels. Every seventh document is low quality."""
    labels = [(i, int(i % 7 != 0)) for i in range(n_rows)]
    return [
        (i, (generate_prose if quality else generate_low_quality_text)(i, 80 + i % 90))
        for i, quality in labels
    ], labels


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id BIGINT, quality INT").coalesce(2)
