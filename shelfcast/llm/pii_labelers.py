"""Candidate PII span extraction and labeling functions. Each labeler votes +1 (PII), -1 (not PII) or 0 (abstain)."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Gazetteers: common English, German, French and Spanish given names, and other lookup lists for classifying spans.
GIVEN_NAMES = """
    Alice Ana Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma
    Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John Jose Joseph Juan Julia Karen Klaus Laura
    Linda Lucia Luis Lukas Manuel Maria Marie Mary Michael Monika Nathalie Nicolas Olivia Patricia Paul Peter Petra
    Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra".split()
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road St Street".split()
PLACE_AND_ORG_WORDS = """
    airport award bank bridge college company county foundation gmbh hospital hotel inc institute island library ltd
    museum park school square station street university
""".split()
EMAIL_TLDS = (".com", ".de", ".edu", ".es", ".fr", ".gov", ".io", ".net", ".org", ".uk")
ROLE_MAILBOXES = (
    "admin@",
    "info@",
    "no-reply@",
    "noreply@",
    "sales@",
    "support@",
    "webmaster@",
)
CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
CALLING_CODES = ("+1", "+33", "+34", "+41", "+43", "+44", "+49", "+52")
PRIVATE_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")

# Context keywords: preceding words that indicate PII of each kind, and those that indicate a non-PII value.
PII_CONTEXT_WORDS = {
    "email": {"contact", "correo", "courriel", "email", "mail", "write"},
    "ip": {"address", "client", "host", "ip", "login"},
    "card": {
        "amex",
        "card",
        "carte",
        "credit",
        "karte",
        "mastercard",
        "tarjeta",
        "visa",
    },
    "phone": {
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    },
    "iban": {"account", "compte", "cuenta", "iban", "konto"},
    "national_id": {"security", "ssn", "taxpayer"},
    "secret": {"apikey", "bearer", "key", "password", "secret", "token"},
    "birth_date": {
        "birth",
        "birthday",
        "born",
        "dob",
        "geboren",
        "nacimiento",
        "naissance",
    },
    "address": {"address", "lives", "resides", "ship"},
    "name": {"contact", "dear", "name", "patient", "regards", "signed"},
}
NON_PII_CONTEXT_WORDS = {
    "build",
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "order",
    "published",
    "release",
    "sha",
    "version",
}

_CONTEXT_CHARS, _CONTEXT_WORDS = 60, 3
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IPV4_PATTERN = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"

# High-precision PII markers: email addresses, parenthesised area codes, IPv6 addresses and well-known API key prefixes.
_PII_MARKER_PATTERN = re.compile(
    r"@|[\[(]at[\])]|\(\d{3}\) ?\d{3}|(?::\w+){7}|^(?:AKIA|gh[pos]_|sk[-_]|xox[bp]-)"
)


@dataclass(frozen=True)
class Candidate:
    """A candidate span with code point offsets and context words. If ``certain``, it is PII regardless of the votes."""

    kind: str
    start: int
    end: int
    value: str
    before: list[str]
    after: list[str]
    embedded: bool
    certain: bool


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda value: True,
    "ip": lambda value: ":" in value
    or all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")),
    "card": _is_card,
    "phone": lambda value: 10 <= len(_extract_digits(value)) <= 15,
    "iban": _is_iban,
    "national_id": lambda value: not re.search("^(000|666|9)|-00-|0000$", value),
}

# Strict matches that pass validation are marked ``certain``. Loose matches are classified using the labeler votes.
STRICT_PATTERNS = {
    "email": "[A-Za-z0-9._%+-]+" + _EMAIL_DOMAIN_PATTERN,
    "ip": _IPV4_PATTERN,
    "card": r"[0-9](?:[ -]?[0-9]){11,}",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "email": r"\b[\w.+-]{1,40} ?[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+",
    "ip": r"\b(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}\b",
    "card": r"\b(?:\d{14,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3})\b",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b|\b0\d{1,4}(?:[ /.-]\d{2,8}){1,4}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b",
    "national_id": r"\b\d{3}-\d{2}-\d{4}\b",
    "secret": r"\b(?:(?:AKIA|gh[pos]_|sk[-_]|xox[bp]-)[\w-]{16,}|[0-9a-fA-F]{32,}\b)",
    "birth_date": r"\b(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b",
    "address": rf"\b\d{{1,5}}(?: [A-Z][a-z]+){{1,3}} (?:{'|'.join(STREET_TYPES)})\b",
    "name": rf"\b(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(GIVEN_NAMES)})(?: [A-Z][a-zß-öø-ÿ]+){{1,2}}",
}
KINDS = tuple(LOOSE_PATTERNS)


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the offsets of strict email matches, scanning left from each domain to keep linear time on long words."""
    scan_start = 0
    for domain in re.finditer(_EMAIL_DOMAIN_PATTERN, text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        scan_start = domain.end() if start < domain.start() else domain.start()


def _find_spans(pattern: str, text: str) -> Iterator[tuple[int, int]]:
    if pattern == STRICT_PATTERNS["email"]:
        return _find_email_spans(text)
    # The lookbehind does not change the matches. It only avoids retrying at every digit of a long number.
    lookbehind = "(?<![0-9])" if pattern == _IPV4_PATTERN else ""
    return (match.span() for match in re.finditer(lookbehind + pattern, text, re.ASCII))


def _build_candidate(
    text: str, kind: str, start: int, end: int, strict: bool
) -> Candidate:
    left = text[max(start - _CONTEXT_CHARS, 0) : start]
    right = text[end : end + _CONTEXT_CHARS]
    before, after = (
        re.findall(r"[^\W\d_]+", context.lower()) for context in (left, right)
    )
    is_embedded = left[-1:].isalnum() or right[:1].isalnum()
    is_certain = strict and _VALIDATORS[kind](text[start:end])
    return Candidate(
        kind,
        start,
        end,
        text[start:end],
        before[-_CONTEXT_WORDS:],
        after[:1],
        is_embedded,
        is_certain,
    )


def find_candidates(texts: pa.Array) -> dict[int, list[Candidate]]:
    """Return candidate spans by row index, omitting rows without any.

    Texts are prefiltered in Arrow, so only those with a match are processed in Python.
    """
    candidates: dict[int, list[Candidate]] = {}
    for strict, patterns in ((True, STRICT_PATTERNS), (False, LOOSE_PATTERNS)):
        for kind, pattern in patterns.items():
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, pattern)
            ).tolist():
                text = texts[row].as_py()
                candidates.setdefault(row, []).extend(
                    _build_candidate(text, kind, *span, strict)
                    for span in _find_spans(pattern, text)
                )
    return candidates


def _label_valid_format(span: Candidate) -> int:
    return (
        0
        if span.kind not in _VALIDATORS
        else 1 if _VALIDATORS[span.kind](span.value) else -1
    )


def _label_pii_marker(span: Candidate) -> int:
    return 1 if _PII_MARKER_PATTERN.search(span.value) else 0


def _label_placeholder(span: Candidate) -> int:
    return (
        -1
        if len(set(re.sub(r"\W", "", span.value))) <= 2
        or re.search("(?i)x{6}", span.value)
        else 0
    )


def _label_known_personal(span: Candidate) -> int:
    words = span.value.replace(".", "").split()
    gazetteer_matches = {
        "email": span.value.lower().endswith(EMAIL_TLDS),
        "card": len(span.value) >= 14 and span.value.startswith(CARD_ISSUER_PREFIXES),
        "phone": span.value.startswith(CALLING_CODES),
        "address": words[-1] in STREET_TYPES,
        "name": words[0] in GIVEN_NAMES + TITLES and not _label_known_public(span),
    }
    return 1 if gazetteer_matches.get(span.kind) else 0


def _label_known_public(span: Candidate) -> int:
    gazetteer_matches = {
        "email": span.value.lower().startswith(ROLE_MAILBOXES),
        "ip": span.value.startswith(PRIVATE_NETWORKS),
        "name": any(
            word in PLACE_AND_ORG_WORDS
            for word in span.value.lower().split() + span.after
        ),
    }
    return -1 if gazetteer_matches.get(span.kind) else 0


def _label_pii_context(span: Candidate) -> int:
    return 1 if PII_CONTEXT_WORDS[span.kind].intersection(span.before) else 0


def _label_non_pii_context(span: Candidate) -> int:
    return -1 if NON_PII_CONTEXT_WORDS.intersection(span.before) else 0


def _label_missing_context(span: Candidate) -> int:
    """Vote against dates, hashes and bare numbers with no PII context or marker, as they are common in ordinary text."""
    is_bare_number = (
        span.kind == "card"
        and not _is_card(span.value)
        or span.kind == "phone"
        and span.value[0] == "0"
    )
    needs_context = is_bare_number or span.kind in ("birth_date", "secret")
    return (
        -1
        if needs_context
        and not _label_pii_context(span)
        and not _label_pii_marker(span)
        else 0
    )


def _label_fragment(span: Candidate) -> int:
    return -1 if span.embedded else 0


LABELERS: dict[str, Callable[[Candidate], int]] = {
    "regex: valid form": _label_valid_format,
    "regex: telltale form": _label_pii_marker,
    "regex: placeholder": _label_placeholder,
    "gazetteer: personal": _label_known_personal,
    "gazetteer: public": _label_known_public,
    "context: announced": _label_pii_context,
    "context: announced as harmless": _label_non_pii_context,
    "context: unannounced": _label_missing_context,
    "context: part of a longer word": _label_fragment,
}
