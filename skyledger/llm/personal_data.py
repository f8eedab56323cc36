"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, digits, URL schemes and keywords such as `iban`. Each
anchor triggers its registered parsers, which expand in both directions and validate the resulting span. Parsers never
rescan consumed input, so runtime is linear even on text crafted to cause regex backtracking.
"""

import ipaddress
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.spans import Finding, scan_text_column, redact
from skyledger.llm.texts import mask_non_ascii, decode_utf8_lossy

DIGITS = frozenset(string.digits)
ALPHANUMERIC = frozenset(string.ascii_letters) | DIGITS
EMAIL_LOCAL_CHARS = ALPHANUMERIC | frozenset("._%+-")
HOST_LABEL_CHARS = ALPHANUMERIC | frozenset("-")
USER_INFO_CHARS = ALPHANUMERIC | frozenset("._~%!$&*+=:-")
PHONE_CHARS = DIGITS | frozenset(" ().-")
IPV6_CHARS = frozenset(string.hexdigits + ":")
IBAN_CHARS = frozenset(string.ascii_uppercase) | DIGITS
KEYWORD_SEPARATORS = frozenset(" \t:#=.\"'")
# Optional words between a keyword and its value, in the order they may appear.
KEYWORD_FILLERS = ("number", "no", "nr", "id", "is")


class ParseResult(NamedTuple):
    """A parsed span and whether it passed validation. The parser resumes from `end` either way."""

    start: int
    end: int
    valid: bool


# A parser takes the text, the anchor's start and end, and the offset up to which it has already consumed the text.
Parser = Callable[[str, int, int, int], ParseResult | None]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `findings`: the `kind, start, end` (in code points) of all personal data, in KINDS order, then by start.

    Findings of the same kind never overlap; different kinds may. Each row is scanned in full, independently of other
    rows and columns, so duplicate rows get identical findings. Null or empty text has no findings.
    """
    return docs.withColumn("findings", scan_text_column(F.col("text"), scan_column))


def redact_personal_data(docs: DataFrame, placeholder: str = "[PERSONAL]") -> DataFrame:
    """Replace personal data in `text` with `placeholder`. Null text stays null."""
    return docs.withColumn("text", redact(F.col("text"), scan_column, placeholder))


def scan_column(texts: pa.Array) -> Iterator[list[Finding]]:
    automaton = build_anchor_automaton()
    return (scan_text(decode_utf8_lossy(raw.as_py()), automaton) for raw in texts)


def build_anchor_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind, (_, anchors) in KINDS.items():
        for anchor in anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton: ahocorasick.Automaton) -> list[Finding]:
    """Return the findings in a text, dropping non-core findings that are fully covered by those of earlier kinds."""
    consumed = defaultdict(int)
    findings_by_kind = defaultdict(list)
    for last_pos, (anchor_length, kinds) in automaton.iter(
        mask_non_ascii(text).lower()
    ):
        start = last_pos + 1 - anchor_length
        for kind in kinds:
            if start >= consumed[kind] and (
                result := KINDS[kind][0](text, start, last_pos + 1, consumed[kind])
            ):
                consumed[kind] = result.end
                if result.valid:
                    findings_by_kind[kind].append(
                        Finding(kind, result.start, result.end)
                    )
    findings = []
    covered = bytearray(len(text) if findings_by_kind else 0)
    for kind, start, end in (
        finding for kind in KINDS for finding in findings_by_kind.get(kind, ())
    ):
        if kind in CORE_KINDS or 0 in covered[start:end]:
            findings.append(Finding(kind, start, end))
            covered[start:end] = b"\x01" * (end - start)
    return findings


def _scan_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed: frozenset[str], separators: str, most: int = -1
) -> tuple[list[str], int]:
    """Return runs of allowed characters delimited by single separators, and the end offset of the last run."""
    groups, end = [], pos
    while (
        len(groups) != most and (group_end := _scan_forward(text, pos, allowed)) > pos
    ):
        groups.append(text[pos:group_end])
        end, pos = group_end, group_end + 1
        if group_end == len(text) or text[group_end] not in separators:
            break
    return groups, end


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return (
        not text[max(start - 1, 0) : start].isalnum()
        and not text[end : end + 1].isalnum()
    )


def _find_value_after_keyword(text: str, start: int, end: int) -> int | None:
    """Return the start offset of the value after a keyword, or None if the keyword is not a whole word."""
    if not _has_word_boundaries(text, start, end):
        return None
    pos = _scan_forward(text, end, KEYWORD_SEPARATORS)
    for filler in KEYWORD_FILLERS:
        if text[pos : pos + len(filler)].lower() == filler and _has_word_boundaries(
            text, pos, pos + len(filler)
        ):
            pos = _scan_forward(text, pos + len(filler), KEYWORD_SEPARATORS)
    return pos


def _scan_phone_digits(text: str, pos: int) -> tuple[int, int]:
    """Return the offset just past a phone number's last digit, and its digit count."""
    end = _scan_backward(
        text, _scan_forward(text, pos, PHONE_CHARS), PHONE_CHARS - DIGITS, pos
    )
    return end, sum(character in DIGITS for character in text[pos:end])


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    span_start = _scan_backward(text, start, EMAIL_LOCAL_CHARS, floor)
    labels, span_end = _scan_groups(text, end, HOST_LABEL_CHARS, ".")
    return (
        ParseResult(span_start, span_end, True)
        if span_start < start and len(labels) > 1
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    octets, span_end = _scan_groups(text, start, DIGITS, ".", most=4)
    values = [octet.lstrip("0") or "0" for octet in octets]
    return ParseResult(
        start,
        span_end,
        len(octets) == 4
        and all(len(value) <= 3 and int(value) <= 255 for value in values),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    groups, span_end = _scan_groups(text, start, DIGITS, " -")
    digits = "".join(groups)
    return ParseResult(start, span_end, 13 <= len(digits) <= 19 and passes_luhn(digits))


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_end, n_digits = _scan_phone_digits(text, start + 1)
    return ParseResult(start, span_end, 9 <= n_digits <= 15)


def _parse_phone_after_keyword(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    if (span_start := _find_value_after_keyword(text, start, end)) is None:
        return None
    span_end, n_digits = _scan_phone_digits(text, span_start)
    return ParseResult(span_start, span_end, 7 <= n_digits <= 15)


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    span_end = _scan_forward(text, end, USER_INFO_CHARS)
    return (
        ParseResult(end, span_end, True)
        if span_end > end and text[span_end : span_end + 1] == "@"
        else None
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _scan_backward(text, start, IPV6_CHARS, floor)
    span_end = _scan_forward(text, end, IPV6_CHARS)
    candidate = text[span_start:span_end]
    if sum(map(bool, candidate.split(":"))) < 3 or not _has_word_boundaries(
        text, span_start, span_end
    ):
        return ParseResult(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return ParseResult(span_start, span_end, False)
    return ParseResult(span_start, span_end, True)


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    if (span_start := _find_value_after_keyword(text, start, end)) is None:
        return None
    groups, _ = _scan_groups(text, span_start, IBAN_CHARS, " ", most=9)
    while groups:
        code = "".join(groups)
        if 15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in code[4:] + code[:4]
                    )
                )
                % 97
                == 1
            ):
                return ParseResult(span_start, span_start + len(" ".join(groups)), True)
        groups.pop()
    return None


def _parse_ssn(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    if (span_start := _find_value_after_keyword(text, start, end)) is None:
        return None
    groups, span_end = _scan_groups(text, span_start, DIGITS, " -", most=3)
    digits = "".join(groups)
    in_valid_range = (
        "001" <= digits[:3] <= "899"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )
    return ParseResult(span_start, span_end, len(digits) == 9 and in_valid_range)


def _parse_account(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    if (span_start := _find_value_after_keyword(text, start, end)) is None:
        return None
    groups, span_end = _scan_groups(text, span_start, ALPHANUMERIC, "-", most=6)
    code = "".join(groups)
    return (
        ParseResult(span_start, span_end, True)
        if len(code) <= 34 and sum(map(str.isdigit, code)) >= 6
        else None
    )


def _parse_long_number(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card-length run of digits, which may be a mistyped card or an account number without a check digit."""
    span_end = _scan_forward(text, start, DIGITS)
    is_fraction = start >= 2 and text[start - 1] in ".," and text[start - 2] in DIGITS
    return ParseResult(
        start,
        span_end,
        15 <= span_end - start <= 19
        and _has_word_boundaries(text, start, span_end)
        and not is_fraction,
    )


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    """Parse a house number followed by one to three capitalised or numbered words and a street suffix."""
    if text[end : end + 1].isalnum():
        return None
    pos = start
    for n_name_words in range(4):
        word_start = _scan_backward(text, pos, ALPHANUMERIC, floor)
        word = text[word_start:pos]
        if n_name_words and word.isdigit() and len(word) <= 5:
            return ParseResult(word_start, end, True)
        if (
            not word
            or word[0].islower()
            or word_start == floor
            or text[word_start - 1] != " "
        ):
            return None
        pos = word_start - 1
    return None


# Maps each kind to its parser and lowercase anchors. Core kinds are detected by format alone.
KINDS: dict[str, tuple[Parser, tuple[str, ...]]] = {
    "email": (_parse_email, ("@",)),
    "ip": (_parse_ipv4, tuple(string.digits)),
    "card": (_parse_card, tuple(string.digits)),
    "phone": (_parse_phone, tuple(f"+{digit}" for digit in string.digits)),
    "mailbox": (_parse_email, ("[at]", "(at)", " [at] ", " (at) ", "%40")),
    "login": (_parse_url_credentials, ("://",)),
    "ipv6": (_parse_ipv6, (":",)),
    "tel": (
        _parse_phone_after_keyword,
        ("tel", "phone", "telephone", "telefon", "mobile", "fax", "sms", "callto"),
    ),
    "iban": (_parse_iban, ("iban",)),
    "ssn": (_parse_ssn, ("ssn", "social security")),
    "account": (
        _parse_account,
        ("account", "acct", "konto", "compte", "cuenta", "passport", "routing"),
    ),
    "number": (_parse_long_number, tuple(string.digits)),
    "street": (
        _parse_street_address,
        (" street", " avenue", " road", " boulevard", " lane", " drive"),
    ),
}
CORE_KINDS = ("email", "ip", "card", "phone")
