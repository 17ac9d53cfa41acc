"""Regex detection of PII that is identifiable by format alone. All searches run in linear time."""

import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# (PII kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]


class _PiiPattern(NamedTuple):
    """A prefilter regex (`clue`), a search regex (`candidates`) and a validator for its matches."""

    clue: str
    candidates: str
    is_valid: Callable[[str], bool]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]+", "", found)


def _is_valid_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_valid_card(found: str) -> bool:
    return 13 <= len(digits := _extract_digits(found)) <= 19 and passes_luhn(digits)


_PATTERNS = {
    # Also match words without a domain, so that a long word isn't rescanned from every character.
    "email": _PiiPattern(
        r"@[A-Za-z0-9-]+\.",
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?",
        lambda found: "@" in found,
    ),
    "ip": _PiiPattern(
        r"\.[0-9]+\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ip
    ),
    "card": _PiiPattern(
        "[0-9](?:[ -]?[0-9]){12}", "[0-9](?:[ -]?[0-9])++", _is_valid_card
    ),
    "phone": _PiiPattern(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(texts: list[str]) -> list[list[Span]]:
    """Return each text's valid matches, ordered by kind and start. Spans of a kind never overlap."""
    column = pa.array(texts, pa.large_string())
    spans = [[] for _ in texts]
    for kind, (prefilter, pattern, is_valid) in _PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, prefilter)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row])
            spans[row] += [
                (kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans
