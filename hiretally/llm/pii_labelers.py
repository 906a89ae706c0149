"""Candidate PII span extraction and the noisy labeling functions that vote on each candidate.

A labeling function takes a span's kind, value and preceding text. It returns 1 for PII, -1 for
non-PII and 0 to abstain. Their accuracies can only be estimated where their votes overlap.
"""

import re
import zlib
from collections.abc import Callable, Iterator

from hiretally.llm.pii_patterns import BASE_KINDS, Span, extract_digits, passes_luhn
from hiretally.llm.stop_words import STOP_WORDS

KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "address", "name")

# Gazetteers: common English, German, French and Spanish names, and words that are not person names.
GIVEN_NAMES = frozenset(
    """alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david elizabeth emily
    emma francisco george hans isabel james javier jean jennifer john jose joseph juan julia karl laura linda
    louis lucia lukas manuel maria marie mary michael nathalie patricia paul peter pierre richard robert sabine
    sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown davis doe dubois durand fernandez fischer garcia gonzalez hoffmann jackson
    johnson jones lefebvre lopez martin martinez meyer miller moore moreau müller perez petit rodriguez sanchez
    schmidt schneider schulz smith taylor thompson wagner weber williams wilson""".split()
)
NON_NAME_WORDS = STOP_WORDS | frozenset(
    """airport avenue bank city college commons company contact corporation county dear east foundation general
    group hello hospital hotel inc institute island license ltd museum new north public river road school south
    square state states station street united university west""".split()
)
MAIL_PROVIDERS = ("gmail", "gmx", "hotmail", "icloud", "outlook", "proton", "yahoo")
TOP_LEVEL_DOMAINS = ("com", "de", "edu", "es", "fr", "gov", "net", "org", "uk")
CALLING_CODES = ("+1", "+33", "+34", "+41", "+43", "+44", "+49", "+52")
SECRET_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
STREET_TYPES = (
    "Avenue",
    "Ave",
    "Boulevard",
    "Drive",
    "Lane",
    "Road",
    "Rd",
    "Street",
    "St",
)

# Context words preceding a span: positive cues per kind, and negative cues that apply to all kinds.
CUES = {
    "email": "email mail contact write correo courriel",
    "ip": "ip host client login",
    "card": "card visa mastercard amex karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "national_id": "ssn social passport taxpayer",
    "iban": "iban account konto compte cuenta",
    "secret": "token key secret password bearer apikey",
    "address": "address lives live ship adresse dirección",
    "name": "mr mrs ms dr dear name named signed herr frau monsieur madame señor señora",
}
NEGATIVE_CUES = frozenset(
    "version isbn order invoice commit checksum sha md5 serial release build sku".split()
)
# Words that usually directly precede the name of a place or thing rather than a person.
PLACE_CUES = frozenset("at in near the".split())

_CUE_WORDS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
_CONTEXT_CHARS = 32
_CONTEXT_WORDS = 3
_LETTERS = re.compile(r"[^\W\d_]+")
# Match two capitalised words (including forms like McDonald, O'Brien or Jean-Luc) or exactly two all-caps words.
_NAME_TAIL_PATTERN = r"(?:['’][A-Z])?[a-zß-ÿ]++(?:-?[A-ZÀ-Þ][a-zß-ÿ]++)?+"
_NAME_PATTERNS = (
    re.compile(
        rf"([A-ZÀ-Þ](?<!\w.)(?<!\w['’-].){_NAME_TAIL_PATTERN})(?= (?!\1\b)([A-ZÀ-Þ]{_NAME_TAIL_PATTERN})\b)"
    ),
    re.compile(
        r"([A-ZÀ-Þ]{2}(?<!\w..)(?<![A-ZÀ-Þ] ..)[A-ZÀ-Þ]*+) ([A-ZÀ-Þ]{2,}+)\b(?! [A-ZÀ-Þ]{2})"
    ),
)
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
)
_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:(?:\) ?|[ .-])?[0-9])++(?P<glued>\w)?")
_PATTERNS_WITH_DIGITS = {
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "secret": re.compile(
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?![0-9-]*+(?![\w-]))[A-Za-z0-9_-]{20,}+"
    ),
    "address": re.compile(
        rf"\b[0-9]{{1,5}} (?:[A-Z][a-z]++ ){{1,3}}(?:{'|'.join(STREET_TYPES)})\b"
    ),
}
_TYPICAL_FORMATS = {
    "email": re.compile(r".+(?:\.|dot[\])] ?)[A-Za-z]{2,}"),
    "ip": re.compile(r".+"),
    "card": re.compile(r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "phone": re.compile(r"\+.+|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"),
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "address": re.compile(r".+"),
}
_NON_PII_FORMAT = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}.*|[0-9]{2}[.-][0-9]{2}[.-][0-9]{4}|[0-9]+\.[0-9]+|[0-9]{4}-[0-9]{4}"
)
_TOKEN = re.compile(r"\w+|\S")
_SHAPES = (
    (re.compile("[A-ZÀ-Þ]+"), "A"),
    (re.compile("[a-zß-ÿ]+"), "a"),
    (re.compile("[0-9]"), "9"),
)
_ASSIGNMENT = re.compile(r"""\w["']? ?[:=] ?["']\Z""")
_NATIONAL_ID = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")


def find_candidate_spans(text: str, has_digit: bool) -> Iterator[Span]:
    """Yield candidate PII spans beyond the base patterns. Most are false positives, and they may overlap."""
    yield from (
        Span("name", match.start(), match.end(2))
        for pattern in _NAME_PATTERNS
        for match in pattern.finditer(text)
    )
    if "[at]" in text or "(at)" in text:
        yield from (
            Span("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    if not has_digit:
        return
    for kind, pattern in _PATTERNS_WITH_DIGITS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for match in _NUMBER.finditer(text):
        if (
            not match["glued"]
            and 7 <= (num_digits := len(extract_digits(match[0]))) <= 19
        ):
            kind = (
                "national_id"
                if _NATIONAL_ID.fullmatch(match[0])
                else "phone" if num_digits <= 12 else "card"
            )
            yield Span(kind, *match.span())


def _label_by_format(kind: str, value: str, before: str) -> int:
    if kind in _TYPICAL_FORMATS and _TYPICAL_FORMATS[kind].fullmatch(value):
        return 1
    return -1 if _NON_PII_FORMAT.fullmatch(value) else 0


def _label_by_checksum(kind: str, value: str, before: str) -> int:
    if kind == "card":
        return 1 if passes_luhn(extract_digits(value)) else -1
    if kind == "iban":
        iban = value.replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else -1
        )
    return 0


def _label_by_gazetteer(kind: str, value: str, before: str) -> int:
    if kind in ("secret", "phone"):
        return int(value.startswith(SECRET_PREFIXES + CALLING_CODES))
    words = _LETTERS.findall(value.lower())
    if kind == "name":
        return (
            -1 if NON_NAME_WORDS.intersection(words) else int(words[0] in GIVEN_NAMES)
        )
    if kind == "email":
        is_known = (word in GIVEN_NAMES or word in MAIL_PROVIDERS for word in words)
        return int(value.lower().endswith(TOP_LEVEL_DOMAINS) or any(is_known))
    return 0


def _label_by_surname(kind: str, value: str, before: str) -> int:
    return int(
        kind in ("name", "email")
        and not SURNAMES.isdisjoint(_LETTERS.findall(value.lower())[1:])
    )


def _last_words(before: str, count: int = _CONTEXT_WORDS) -> list[str]:
    return _LETTERS.findall(before.lower())[-count:]


def _label_by_cue(kind: str, value: str, before: str) -> int:
    return int(
        not _CUE_WORDS[kind].isdisjoint(
            _last_words(before, 2) if kind == "name" else _last_words(before)
        )
    )


def _label_by_negative_cue(kind: str, value: str, before: str) -> int:
    return -int(not NEGATIVE_CUES.isdisjoint(_last_words(before)))


def _label_by_place_cue(kind: str, value: str, before: str) -> int:
    return -int(kind == "name" and not PLACE_CUES.isdisjoint(_last_words(before, 1)))


def _label_by_assignment(kind: str, value: str, before: str) -> int:
    return int(kind == "secret" and _ASSIGNMENT.search(before) is not None)


LABELERS: dict[str, Callable[[str, str, str], int]] = {
    "regex_form": _label_by_format,
    "regex_checksum": _label_by_checksum,
    "gazetteer": _label_by_gazetteer,
    "gazetteer_surname": _label_by_surname,
    "context_cue": _label_by_cue,
    "context_counter_cue": _label_by_negative_cue,
    "context_place_cue": _label_by_place_cue,
    "context_assignment": _label_by_assignment,
}


def _before(text: str, span: Span) -> str:
    return text[max(span.start - _CONTEXT_CHARS, 0) : span.start]


def votes(text: str, span: Span) -> tuple[int, ...]:
    """Return the vote of each labeling function in ``LABELERS`` for a span."""
    value = text[span.start : span.end]
    before = _before(text, span)
    return tuple(labeler(span.kind, value, before) for labeler in LABELERS.values())


def features(text: str, span: Span, num_buckets: int) -> list[int]:
    """Hash a span's shape, words and context tokens into feature indices below ``num_buckets``.

    Labeler votes are excluded, so the classifier has to predict them from other features that
    generalize to spans on which every labeler abstains.
    """
    value = shape = text[span.start : span.end]
    for pattern, symbol in _SHAPES:
        shape = pattern.sub(symbol, shape)
    *_, far_left, left = "", "", *_TOKEN.findall(_before(text, span).lower())
    right, far_right, *_ = (
        *_TOKEN.findall(text[span.end : span.end + _CONTEXT_CHARS].lower()),
        "",
        "",
    )
    feature_names = [f"shape {shape}", f"length {len(value).bit_length()}"]
    feature_names += [
        f"left {left}",
        f"left {far_left} {left}",
        f"right {right}",
        f"right {right} {far_right}",
    ]
    if words := _LETTERS.findall(value.lower()):
        for position, word in (("first", words[0]), ("last", words[-1])):
            # Skip gazetteer names to avoid label leakage: the classifier would just memorize their votes.
            if word not in GIVEN_NAMES and word not in SURNAMES:
                feature_names += [
                    f"{position} {word}",
                    f"{position} {word[:3]}-",
                    f"{position} -{word[-3:]}",
                ]
    return [
        zlib.crc32(f"{span.kind} {name}".encode()) % num_buckets
        for name in ("", *feature_names)
    ]
