"""Tests that the trigram index has no false negatives and spans and redactions match a full scan.

All credentials in this file are dummy values.
"""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycart.llm import tables
from tallycart.llm.queries import run_secret_scan
from tallycart.llm.secret_scan import (
    REDACTED,
    RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from tallycart.llm.trigram_index import (
    MATCH_ALL,
    build_postings,
    find_candidates,
    build_trigram_query,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, to_sorted_tuples

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "secret",
        " = ",
        ":",
        '"',
        "'",
        " ",
        " ",
        "\n",
    ),
    *(
        "short",
        "longer.value",
        "AKIA",
        "AKIA" + "Z7" * 8,
        "0af" * 7,
        "9c9",
        "😀",
        "İ",
        "\ufeff",
    ),
    *(
        "token=",
        "passwd: '",
        " ghp_" + "x" * 36,
        " xoxb-0000000000-made-up",
        " AIza" + "y" * 35,
    ),
    *(" sk_live_" + "z" * 16, " Bearer " + "q" * 20, "ftp://user:made-up@host"),
    " eyJaaaaaaaa.eyJbbbbbbbb.cccccccc",
    "-----BEGIN TEST PRIVATE KEY-----\nmadeup\n-----END TEST PRIVATE KEY-----",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, "".join(random.Random(n).choices(FRAGMENTS, k=n % 25)))
        for n in range(-150, 150)
    ),
    *((200 + n, "x" * (1020 + n) + "token=made-up") for n in range(6)),
    (None, "secret: made-up"),
    (300, f"{LONG_TEXT}token=made-up"),
    (301, "token=made-up " * 20_000),
]


def to_python_regex(pattern):
    """Restrict word characters and case-insensitive matching to ASCII, as Spark does."""
    return pattern.replace(r"\w", "0-9A-Za-z_").replace("(?i)", "(?ai)")


def reference_spans(text, rules=RULES, whole=()):
    matches = [
        (
            match.start(0 if rule in whole else rule.group),
            rule_index,
            match.end(rule.group),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(to_python_regex(rule.pattern), text or "")
        if len(match[rule.group]) >= rule.min_chars
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def reference_redaction(text):
    secret_positions = {
        pos for _, start, end in reference_spans(text) for pos in range(start, end)
    }
    replacements = {
        pos: REDACTED * (pos - 1 not in secret_positions) for pos in secret_positions
    }
    return text and "".join(
        replacements.get(pos, char) for pos, char in enumerate(text)
    )


def satisfies(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(subquery, text) for subquery in query.parts
    )


@pytest.mark.parametrize(
    "pattern",
    [
        RULES[0].pattern,
        "ab(cd|e)?f+gh{2}ij",
        "(abc|d*)efg",
        "x[ab][cd][ef][gh][ij]y",
        "(abc){,2}d",
    ],
)
@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern, alphabet=st.characters(codec="ascii")))
    assert satisfies(build_trigram_query(pattern), text)


def test_only_patterns_without_required_trigrams_use_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z]+|token").trigrams() == {
        "aki",
        "kia",
        "tok",
        "oke",
        "ken",
    }
    for pattern in ("ab|cdef", r"\p{L}key", "[a[bc]]de", "(abc)?", "[^a]bc"):
        assert build_trigram_query(pattern) == MATCH_ALL


def test_candidates_contain_all_query_trigrams(spark):
    docs = documents(
        spark, [(0, "a TOKEN"), (1, "token"[:4]), (2, "ken oke tok"), (65, "token")]
    )
    candidates = find_candidates(build_postings(docs), [build_trigram_query("token")])
    assert to_sorted_tuples(candidates.collect()) == [(0, [0b101]), (1, [0b10])]


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, -1])
def test_spans_match_full_scan(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    actual = scan_secrets(documents(spark, ROWS, clashing=True)).collect()
    expected = [(doc_id, reference_spans(text)) for doc_id, text in ROWS]
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert to_sorted_tuples(
        (i, [*map(tuple, spans)]) for i, spans in actual
    ) == to_sorted_tuples(expected)


def test_redaction_replaces_only_secrets(spark):
    docs = documents(spark, ROWS, clashing=True)
    expected = documents(
        spark, [(i, reference_redaction(text)) for i, text in ROWS], clashing=True
    )
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes
    assert to_sorted_tuples(redacted.collect()) == to_sorted_tuples(expected.collect())


def test_handles_empty_input_and_rules_without_trigrams(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
    actual = scan_secrets(
        documents(spark, [(1, "pin 1234")]), [SecretRule("pin", "[0-9]{4}")]
    )
    assert [tuple(span) for span in actual.first().spans] == [("pin", 4, 8)]


def test_sample_report_matches_reference_without_python_udfs(spark, sample_dir, capsys):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for row in tables.read_table(spark, sample_dir, "documents").collect():
        base_spans = reference_spans(row.text, RULES[:3], whole=RULES[:3])
        counts = [
            sum(span[0] == rule.kind for span in base_spans) for rule in RULES[:3]
        ]
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        spans = format_spans(reference_spans(row.text, whole=RULES[:3]))
        expected.append((row.doc_id, *counts, digest, spans))
    report = run_secret_scan(spark, sample_dir)
    assert any(row[-1] for row in expected) and to_sorted_tuples(
        report.collect()
    ) == to_sorted_tuples(expected)
    report.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    docs = documents(spark, [(1, f'😀 Token = "{"0af" * 8}" secret=short')])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert run_secret_scan(spark, str(tmp_path)).collect() == [
        (1, 1, 0, 1, digest, spans)
    ]
