"""Candidate span extraction and weak labeling functions for PII detection.

Every pattern runs in linear time in the text length. A labeler votes 1 (PII), -1 (not PII) or
0 (abstain).
"""

import dataclasses
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Context window size, in characters on each side of a span.
_CONTEXT_CHARS = 40

# Gazetteers: short lists of well-known values, in lower case.
_GIVEN_NAMES = frozenset("""
    ahmed alice ana andrew anna barbara bob carlos carmen charles claire daniel david elena
    elizabeth emily emma fatima francisco george hans helen ivan james jane jean jennifer joão john
    josé joseph juan julia karen klaus laura linda lisa luis maria marie mary michael mohammed
    olga patricia paul pedro peter pierre priya richard robert sarah sofia sophie susan thomas wei
    william yuki
    """.split())
_NON_PERSON_WORDS = frozenset("""
    a airport avenue bank city college company county foundation general inc institute library
    license ltd museum national new public river road school states street the united university
    version
    """.split())
_ROLE_MAILBOXES = frozenset(
    "admin contact info no-reply noreply sales support webmaster".split()
)
_TOP_LEVEL_DOMAINS = frozenset("br com de edu es fr gov io net org uk".split())
_STREET_TYPES = frozenset(
    "ave avenue blvd boulevard court drive lane rd road st street".split()
)
_IBAN_COUNTRIES = frozenset(
    "at be br ch de dk es fi fr gb ie it lu nl no pl pt se".split()
)
_RESERVED_IP_PREFIXES = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")
_CARD_ISSUER_PREFIXES = (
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
_TOLL_FREE_PREFIXES = ("0800", "800", "877", "888", "1800", "1877", "1888")
_KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-")
_PLACEHOLDERS = ("changeme", "dummy", "placeholder", "redacted", "xxxx", "your_")


class Span(NamedTuple):
    """A text span with code point offsets. ``certain`` means the format alone confirms its kind."""

    kind: str
    start: int
    end: int
    certain: bool
    value: str
    before: str
    after: str


@dataclasses.dataclass(frozen=True)
class Labelers:
    """Labeling functions for one kind of PII.

    ``regex`` checks the span's format and ``gazetteer`` looks up its parts in lists of known
    values. The context labeler votes 1 if ``cue`` matches before the span, and -1 if ``needs_cue``
    is set and the cue is missing.
    """

    regex: Callable[[str], int]
    gazetteer: Callable[[str], int]
    cue: str
    needs_cue: bool = False


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _tokenize(value: str) -> list[str]:
    return re.findall(r"[\w-]+", value.lower()) or [""]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_products = (
        int(digit) << (index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(p, 10)) for p in luhn_products) % 10 == 0
    )


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _matches(
    positive_pattern: str, negative_pattern: str = "(?!)"
) -> Callable[[str], int]:
    return lambda value: (
        -1
        if re.fullmatch(negative_pattern, value)
        else int(bool(re.fullmatch(positive_pattern, value)))
    )


def _label_email(value: str) -> int:
    tokens = _tokenize(value)
    return -1 if tokens[0] in _ROLE_MAILBOXES else int(tokens[-1] in _TOP_LEVEL_DOMAINS)


def _label_secret_key(value: str) -> int:
    is_placeholder = any(word in value.lower() for word in _PLACEHOLDERS)
    return -1 if is_placeholder else int(value.startswith(_KEY_PREFIXES))


def _label_person_name(value: str) -> int:
    tokens = _tokenize(value)
    return (
        -1 if _NON_PERSON_WORDS.intersection(tokens) else int(tokens[0] in _GIVEN_NAMES)
    )


KINDS = {
    "email": Labelers(
        _matches(r".*[@\[(].*"), _label_email, r"\b(e-?mail|contact|write|reach)"
    ),
    "ip": Labelers(
        _matches(r"(\d{1,3}\.){3}\d{1,3}", r"(\d\.){3}\d"),
        lambda value: -value.startswith(_RESERVED_IP_PREFIXES),
        r"\b(ip|client|host|login)\b",
    ),
    "card": Labelers(
        _matches(r"\d{15,16}|\d{4}([ -]\d{4,6}){2,3}", r"(\d)\1+"),
        lambda value: 1 if value.startswith(_CARD_ISSUER_PREFIXES) else -1,
        r"\b(card|visa|mastercard|amex|karte|carte|tarjeta)",
    ),
    "phone": Labelers(
        _matches(
            r"\+.*|(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d+([ ./-]\d+)+",
            r"\d+( 000)+",
        ),
        lambda value: -_extract_digits(value).startswith(_TOLL_FREE_PREFIXES),
        r"\b(call|cell|fax|mobile?|phone|tel|tel[eé]fono?|t[eé]l[eé]phone)\b",
    ),
    "ssn": Labelers(
        _matches(r"\d{3}-\d\d-\d{4}", r"(000|666|9..).*|....00.*|.*0000"),
        lambda value: 0,
        r"\b(ssn|social security)\b",
    ),
    "iban": Labelers(
        lambda value: 1 if _is_iban(value) else -1,
        lambda value: -(value[:2].lower() not in _IBAN_COUNTRIES),
        r"\b(iban|account|konto|compte|cuenta)\b",
    ),
    "birthdate": Labelers(
        lambda value: -(not re.search(r"(19|20)\d\d", value)),
        lambda value: 0,
        r"\b(born|birth(day|date)?|dob|geboren|née? le|nacimiento)\b",
        needs_cue=True,
    ),
    "address": Labelers(
        lambda value: -value.startswith("0"),
        lambda value: 1 if _tokenize(value)[-1] in _STREET_TYPES else -1,
        r"\b(address|lives? at|resides? at|ship to)\b",
    ),
    "secret": Labelers(
        _matches(r"(?=.*[a-z])(?=.*[A-Z])(?=(\D*+\d){4}).{24,}", r"[$<{%*].*|(.)\1+"),
        _label_secret_key,
        r"(passw(or)?d|pwd|secret|token|key|bearer)\W{1,5}$",
    ),
    "name": Labelers(
        lambda value: -(len(set(_tokenize(value))) < len(_tokenize(value))),
        _label_person_name,
        r"\b(mrs?|ms|dr|prof|herr|frau|mme|sra?|dear|name( is)?|signed)\W{1,3}$",
    ),
}
LABELERS = ("regex", "gazetteer", "context")

# Patterns whose matches are certain once they pass validation. The email domain is optional only
# so that a long run of letters with no domain is scanned once rather than once per letter.
_CERTAIN_PATTERNS = (
    (
        "email",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card_number),
    (
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
)
_CAPITALISED_WORD = "[A-ZÀ-Þ][a-zß-ÿ]{1,30}"
_TITLE = r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|Dear)\b"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_DOMAIN_LABEL = r"[\w-]{1,63}"
_NATIONAL_PHONE_NUMBER = r"(?:\(\d{2,4}\) ?|\d{2,4}[ ./-])\d{3,4}[ .-]?\d{4}"
# Permissive patterns that capture a candidate span in group 1. Earlier patterns take precedence
# when matches overlap.
_CANDIDATE_PATTERNS = tuple(
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?<![\w.+-])([\w.+-]{{1,64}}+{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL}){{1,4}})",
        ),
        ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b"),
        ("ssn", r"(?<![\w-])([0-9]{3}[ -][0-9]{2}[ -][0-9]{4})(?![\w-])"),
        ("birthdate", r"(?<![\w.])(\d\d?[./]\d\d?[./]\d{4}|\d{4}-\d\d-\d\d)\b"),
        ("phone", rf"(?<![\w+.-])(?<!\d )({_NATIONAL_PHONE_NUMBER})\b(?![ .-]\d)"),
        ("address", rf"\b([0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{2,3}})\b"),
        ("secret", r"""(?:=|:(?<=(?i:word|sswd|cret|oken):)) ?["']?([^\s"',;]{6,}+)"""),
        ("secret", r"(?<![\w-])(?=[\w-]{20})((?=[\w-]*?[0-9])[\w-]++|[A-Z]{20}\b)"),
        (
            "name",
            rf"\b(?!{_TITLE})({_CAPITALISED_WORD}(?: (?!{_TITLE}){_CAPITALISED_WORD}){{1,2}})\b",
        ),
    )
)
_NEGATIVE_CUE = re.compile(
    r"\b(version|isbn|order|invoice|serial|commit|sha\d*|md5)\W{1,4}$"
)


def find_spans(text: str) -> Iterator[Span]:
    """Yield all certain spans, then the candidate spans that do not overlap an earlier span.

    Certain spans are the leftmost matches of each kind, and may overlap those of another kind. A
    match that fails validation is dropped, and its substrings are not rescanned.
    """
    has_digit = any(digit in text for digit in "0123456789")
    should_scan = dict.fromkeys(KINDS, has_digit) | {"secret": True, "name": True}
    should_scan["email"] = any(marker in text for marker in ("@", "at]", "at)"))
    covered_mask = bytearray(len(text))

    def record_span(kind: str, start: int, end: int, certain: bool) -> Span:
        covered_mask[start:end] = b"\x01" * (end - start)
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        after = text[end : end + _CONTEXT_CHARS]
        return Span(
            kind, start, end, certain, text[start:end], before.lower(), after.lower()
        )

    for kind, pattern, is_valid in _CERTAIN_PATTERNS:
        for match in pattern.finditer(text) if should_scan[kind] else ():
            if is_valid(match[0]):
                yield record_span(kind, *match.span(), certain=True)
    for kind, pattern in _CANDIDATE_PATTERNS:
        for match in pattern.finditer(text) if should_scan[kind] else ():
            if covered_mask.find(1, *match.span(1)) < 0:
                yield record_span(kind, *match.span(1), certain=False)


def apply_labelers(span: Span) -> tuple[int, int, int]:
    """Return each labeler's vote on the span, in :data:`LABELERS` order."""
    labelers = KINDS[span.kind]
    if _NEGATIVE_CUE.search(span.before):
        context_vote = -1
    else:
        context_vote = (
            1 if re.search(labelers.cue, span.before) else -labelers.needs_cue
        )
    return labelers.regex(span.value), labelers.gazetteer(span.value), context_vote


def extract_span_features(span: Span) -> list[str]:
    """Return classifier features other than votes, such as word shape, length and context."""
    shape = span.value
    for char_class, symbol in ((r"[^\W\dA-Z_]+", "a"), ("[A-Z]+", "A"), (r"\d+", "9")):
        shape = re.sub(char_class, symbol, shape)
    tokens = _tokenize(span.value)
    preceding_tokens = _tokenize(span.before)
    return [
        f"shape {re.sub('[aA9]{4,}', 'x', shape)}",
        f"length {len(span.value).bit_length()}",
        f"prefix {span.value[:3]}",
        f"first {tokens[0]}",
        f"last {tokens[-1]}",
        f"before {preceding_tokens[-1]}",
        f"two before {' '.join(preceding_tokens[-2:])}",
        f"after {_tokenize(span.after)[0]}",
    ]
