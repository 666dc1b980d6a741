"""Regex-based detection of standard PII formats and candidate identifiers.

The patterns never rescan a run of characters that failed to match, so matching stays linear on
pathological input such as a million digits.
"""

import re
from collections.abc import Iterator

import regex


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


_EMAIL_PATTERN = regex.compile(
    r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_FORMATS = {
    "email": (_EMAIL_PATTERN, bool),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
PII_KINDS = tuple(_FORMATS)

# Every identifier contains a digit, an "@", or an obfuscated "(at)" or "[at]".
PREFILTER_PATTERN = r"[0-9@]|[(\[]at[)\]]"

_CANDIDATE_PATTERN = re.compile(
    r"""(?<![\w.+-])(?:
        (?P<address>[\w.+-]++(?:@|\x20?[(\[]at[)\]]\x20?)
                    [\w-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\w-]++)*+)
      | (?P<number>[+(]?[0-9]++(?:(?:[\x20./-]\(?|\)[\x20-]?)[0-9]++)*(?![\w-]))
      | (?P<code>(?=[^\W0-9]*+(?:-[^\W0-9]*+)*+[0-9])\w++(?:-\w++)*+)
    )""",
    re.VERBOSE,
)
_MIN_IDENTIFIER_CHARS = 6


def find_format_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, stop) for each format's leftmost matches that pass validation."""
    for kind, (pattern, is_valid) in _FORMATS.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of addresses, numbers and codes long enough to be personal identifiers."""
    for match in _CANDIDATE_PATTERN.finditer(text):
        if sum(map(str.isalnum, match[0])) >= _MIN_IDENTIFIER_CHARS:
            yield match.span()


def classify_identifier(value: str) -> str:
    """Classify an identifier as an ``address``, a ``code`` (contains letters) or a ``number``."""
    if re.search(r"@|[(\[]at[)\]]", value):
        return "address"
    return "code" if any(map(str.isalpha, value)) else "number"


def looks_like_secret(value: str) -> bool:
    """Return whether a value is a long mix of letters and digits, like a password or access key."""
    return (
        len(value) >= 16 and value.isalnum() and len(re.findall("[0-9]+", value)) >= 5
    )
