"""PII detection tests. All addresses and numbers are synthetic or are examples from the relevant standards."""

import random
import re

import pytest

from skyledger.llm.personal_data import (
    CORE_KINDS,
    build_anchor_automaton,
    find_personal_data,
    redact_personal_data,
    scan_text,
)
from tests.llm.corpora import sort_rows, make_corpus_df, make_edge_case_rows, make_text

ANCHORS = build_anchor_automaton()
FRAGMENTS = [
    *"0123456789..  --@@++()a_%é٣",
    "255",
    "256",
    "4111 1111",
    "11111111",
    "0000",
    "x.org",
    "1.2.",
    "İ",
    "+1 ",
]


def find_pii_with_regex(text):
    def extract_digits(match):
        return [int(character) for character in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + pos % 2), 10))
                for pos, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_parsers_match_regex_reference():
    rng, kinds_seen = random.Random(0), set()
    for _ in range(20_000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30)))
        expected = find_pii_with_regex(text)
        assert [
            finding
            for finding in scan_text(text, ANCHORS)
            if finding.kind in CORE_KINDS
        ] == expected, text
        kinds_seen |= {kind for kind, _, _ in expected}
    assert kinds_seen == set(CORE_KINDS)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("write to ann [at] example.org!", "mailbox", "ann [at] example.org"),
        ("ftp://ann:pa$$@localhost/x", "login", "ann:pa$$"),
        ("é from 2001:db8::8a2e:7334, twice", "ipv6", "2001:db8::8a2e:7334"),
        ("Phone number: (030) 555-0199.", "tel", "(030) 555-0199"),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 THANKS",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("my SSN is 078-05-1120", "ssn", "078-05-1120"),
        ("Account no. AB-0012345 is closed", "account", "AB-0012345"),
        ("paid with 4111111111111112.", "number", "4111111111111112"),
        ("lives at 221 North Example Street now", "street", "221 North Example Street"),
    ],
)
def test_detects_extended_pii_kinds_by_keyword_and_format(text, kind, value):
    assert [
        (actual_kind, text[start:end])
        for actual_kind, start, end in scan_text(text, ANCHORS)
    ] == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "IBAN GB83 WEST 1234 5698 7654 32",
        "ssn 666-12-3456",
        "at 12:30:45 std::vector grew",
        "hotel 5550199123, account of 1999",
        "pi is 3.1415926535897932",
        "3 cars on the road, see https://example.org/a@b",
        "a" * 200_000 + "@" * 50_000 + "9" * 50_000 + ":" * 50_000,
    ],
    ids=lambda text: text[:20],
)
def test_no_false_positives_on_pii_like_text(text):
    assert scan_text(text, ANCHORS) == []


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    long_text = make_text(30_000)
    rows = [
        *make_edge_case_rows(),
        (None, "😀 ann@example.org, 10.0.0.1"),
        (1, f"{long_text} +1 (555) 010-0199"),
    ]
    docs_df = make_corpus_df(spark, rows)
    actual = find_personal_data(docs_df).select("doc_id", "findings").collect()
    assert sort_rows(
        (row.doc_id, sort_rows(row.findings)) for row in actual
    ) == sort_rows(
        (doc_id, sort_rows(find_pii_with_regex(text or ""))) for doc_id, text in rows
    )
    redacted_df = redact_personal_data(docs_df)
    expected = [
        *make_edge_case_rows(),
        (None, "😀 [PERSONAL], [PERSONAL]"),
        (1, f"{long_text} [PERSONAL]"),
    ]
    assert redacted_df.columns == docs_df.columns
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
