"""Small synthetic corpora, and edge-case rows that every operator must handle."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Extra columns whose names collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """
    row found score kept fingerprint first count bucket block bit chunk start spans candidates
    id_hash text_hash matches ids offset host path rule verdict fixed slots label words redacted a.b
""".split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion".split(),
    "de": "sch ein ung keit ver ach lich ö ü zu ge be pf tz".split(),
    "fr": "eau oi que ré è é ment elle aux ç vi ou ier".split(),
}


def prose(seed, num_words, lang="en"):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0] for word in words
    )


def documents(spark, rows, clashing=False):
    """Create a two-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    records = [
        (i, text, *(lang or [None]), "src", len(text or "")) for i, text, *lang in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(records, DOCUMENTS).coalesce(2), clashing
    )


def with_conflicting_columns(df, clashing=True):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if clashing)
    )


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


LONG_TEXT = prose("long", 150_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, "one"),
    (5, "12 345 ... !!!"),
    (6, "İstanbul ẞ ǅ 😀\u00a0a\u2003 b\x00c \x1c e\u0301 \ufeff漢字。"),
    (7, LONG_TEXT),
    (8, prose(8, 60)),
    (8, prose(8, 60)),
    (8, prose(9, 60)),
    (None, prose(10, 60)),
    (None, None),
    (-(2**63), prose(11, 30)),
    (2**63 - 1, prose(12, 30)),
]
