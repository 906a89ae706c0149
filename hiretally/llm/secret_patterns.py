"""Regex patterns for secrets and other credential parts. Every search is linear in the text length."""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Container, Iterator
from typing import NamedTuple

from hiretally.llm.pii_patterns import Span

BASE_KINDS = ("assign", "access", "hex")
IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_BASE_PATTERNS = {
    "assign": re.compile(
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
_MIN_VALUE_LENGTH = 6

# Key names used for each credential part in config files and connection strings.
_SECRET_LABELS = (
    "pwd|pass|passwd|password|passphrase|secret|token|auth|credential|key|accountkey"
)
_IDENTIFIER_LABELS = "user|username|user[_ ]?id|uid|login|account|accountname|(?:client|app|key|tenant)_?id|sid"
_ENDPOINT_LABELS = "host|hostname|server|endpoint|data source"
# Placeholder values used instead of real secrets in examples and templates.
_PLACEHOLDER = re.compile(
    r"(?i)[$<{%\[].*|[x*.]+|none|null|true|false|changeme|redacted|your[_-].*"
)
# A scope ends at a blank line, a section header, a document separator, or the boundary between two objects.
_SCOPE_END = re.compile(r"\n[ \t\r]*+(?=\n|\[[\w .-]++\]|---)|\}[\s,]*+(?=\{)")


class Rule(NamedTuple):
    """Detection rule for one kind of credential part: group 1 of ``pattern``, validated by ``accepts``.

    A secret with ``confirmed_by`` is low-confidence and is only reported near a part of one of those kinds.
    """

    kind: str
    role: str
    pattern: re.Pattern
    confirmed_by: tuple[str, ...] = ()
    accepts: Callable[[str], bool] = bool


def _is_not_placeholder(value: str) -> bool:
    return not _PLACEHOLDER.fullmatch(value)


def _is_high_entropy(value: str) -> bool:
    """Check for mixed case, a digit, and at least 3.5 bits of Shannon entropy per character."""
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    return entropy >= 3.5 and all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


def _compile_key_value_pattern(labels: str, value: str) -> re.Pattern:
    return re.compile(
        rf"""(?ai)(?<![a-z0-9])(?:{labels})["']? *+[:=] *+["']?({value})"""
    )


_VENDOR_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza"
_TOKEN = rf"\b((?:{_VENDOR_PREFIXES})[A-Za-z0-9_-]{{20,}})"
_PRIVATE_KEY = r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++(?:-----END [A-Z ]{0,32}-----)?)"
_VALUE = r"""[^\s"',;&]{3,}"""
_BASE64 = "[A-Za-z0-9+/_-]"
_IDENTIFIER_KINDS = ("access_id", "url_user", "user")
_ENDPOINT_KINDS = ("url", "host", "address")

# Rules are in priority order: when matches overlap, the earlier rule takes precedence.
RULES = (
    Rule("private_key", SECRET, re.compile(_PRIVATE_KEY)),
    Rule("vendor_token", SECRET, re.compile(_TOKEN)),
    Rule(
        "access_id",
        IDENTIFIER,
        re.compile(r"(A[KS]IA[A-Z0-9]{16,}|\bAC[0-9a-f]{32}\b)"),
    ),
    Rule("url_user", IDENTIFIER, re.compile(r"://([^\s:/@]++):[^\s/@]++@")),
    Rule(
        "url_password",
        SECRET,
        re.compile(r"://[^\s:/@]*+:([^\s/@]++)@"),
        ("url",),
        _is_not_placeholder,
    ),
    Rule("url", ENDPOINT, re.compile(r"://(?:[^\s/@]*+@)?([\w.-]*\w(?::[0-9]{1,5})?)")),
    Rule(
        "password",
        SECRET,
        _compile_key_value_pattern(_SECRET_LABELS, _VALUE),
        _IDENTIFIER_KINDS + _ENDPOINT_KINDS,
        _is_not_placeholder,
    ),
    Rule(
        "user",
        IDENTIFIER,
        _compile_key_value_pattern(_IDENTIFIER_LABELS, r"[\w.@+-]*\w"),
    ),
    Rule(
        "host",
        ENDPOINT,
        _compile_key_value_pattern(
            _ENDPOINT_LABELS, r"[\w.-]++(?!://)(?::[0-9]{1,5})?"
        ),
    ),
    Rule(
        "address",
        ENDPOINT,
        re.compile(r"(?<![\w.-])([\w-]++(?:\.[\w-]++)++:[0-9]{2,5})\b"),
    ),
    Rule("hex_key", SECRET, re.compile(r"\b([0-9a-f]{24,}+)\b"), _IDENTIFIER_KINDS),
    Rule(
        "random_key",
        SECRET,
        re.compile(rf"(?<!{_BASE64})({_BASE64}{{20,}}+={{0,2}})"),
        _IDENTIFIER_KINDS,
        _is_high_entropy,
    ),
)
KINDS = (*BASE_KINDS, *(rule.kind for rule in RULES))

# Any text containing a base span or one of the secrets above matches this, so other texts can be skipped.
PREFILTER_PATTERN = (
    rf"""(?i:{_SECRET_LABELS})["']? *[:=]|{_BASE64}{{20}}|://|PRIVATE KEY"""
)
# Per-kind prefilters: a kind can only match if its cue does. Arrow checks a cue much faster than ``re`` rules out the kind.
KINDS_BY_CUE = {
    rf"""(?i:{_SECRET_LABELS})["']? *[:=]""": ("assign", "password"),
    rf"""(?i:{_IDENTIFIER_LABELS})["']? *[:=]""": ("user",),
    rf"""(?i:{_ENDPOINT_LABELS})["']? *[:=]""": ("host",),
    "A[KS]IA|AC[0-9a-f]{32}": ("access", "access_id"),
    "[0-9a-f]{24}": ("hex", "hex_key"),
    "PRIVATE KEY": ("private_key",),
    _VENDOR_PREFIXES: ("vendor_token",),
    "://": ("url_user", "url_password", "url"),
    ":[0-9]{2}": ("address",),
    f"{_BASE64}{{20}}": ("random_key",),
}


class CredentialPart(NamedTuple):
    """A candidate credential part; ``scope`` is the index of the text section that contains it."""

    kind: str
    start: int
    end: int
    scope: int


def find_base_spans(text: str, kinds: Container[str] = KINDS) -> Iterator[Span]:
    """Yield the spans of ``kinds`` that need no confirmation. Matches are leftmost and non-overlapping per kind.

    An assignment span covers both key and value. A match whose value is too short is dropped, not retried.
    """
    for kind, pattern in _BASE_PATTERNS.items():
        if kind not in kinds:
            continue
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[1]) >= _MIN_VALUE_LENGTH
        )


def parts(text: str, kinds: Container[str] = KINDS) -> list[CredentialPart]:
    """Return the non-overlapping parts of ``kinds`` matched by ``RULES``, or an empty list if none is a secret."""
    matches, matched_mask = [], bytearray(len(text))
    for rule in RULES:
        if rule.kind not in kinds:
            continue
        for match in rule.pattern.finditer(text):
            start, end = match.span(1)
            if matched_mask.find(1, start, end) < 0 and rule.accepts(match[1]):
                matched_mask[start:end] = b"\1" * (end - start)
                matches.append((rule, start, end))
    if all(rule.role != SECRET for rule, _, _ in matches):
        return []
    scope_ends = [match.end() for match in _SCOPE_END.finditer(text)]
    return [
        CredentialPart(rule.kind, start, end, bisect_right(scope_ends, start))
        for rule, start, end in matches
    ]
