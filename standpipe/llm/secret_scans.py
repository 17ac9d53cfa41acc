"""Detect and redact credentials in text.

Three patterns are reported without validation: values assigned to names such as `password`, access
key ids and long runs of hex digits. Any other match is reported only after it has been decoded and
its structure parsed, to avoid false positives on images, certificates and truncated examples.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from standpipe.llm.key_formats import (
    basic_credentials,
    from_base64,
    pgp_key,
    identify_private_key,
    signed_token,
)
from standpipe.llm.rows import pack_rows, unpack_rows

PATTERN_KINDS = ("assign", "access", "hex")

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "confirmed": pa.bool_(),
}
_SECRETS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_PEM_HEADER = r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PEM_BLOCK = rf"({_PEM_HEADER}(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]++-----)"
# Encoders wrap base64 into lines of 60 characters or more. The last line may be shorter.
_LINE_BREAK = r"[ \t]*\r?\n[ \t]*"
_BASE64_FULL_LINE = "[A-Za-z0-9+/]{60,}"
_BASE64_WRAPPED = (
    rf"(?<![A-Za-z0-9+/]){_BASE64_FULL_LINE}+(?:{_LINE_BREAK}{_BASE64_FULL_LINE}+)*+"
)
_BASE64_LAST_LINE = rf"(?:{_LINE_BREAK}[A-Za-z0-9+/]++)?"


class _Detector(NamedTuple):
    """A prefilter regex (`clue`), a full `pattern`, and an `identify` function for its group 1."""

    clue: str
    pattern: str
    identify: Callable[[str], str | None]


def _min_length_identifier(length: int, kind: str) -> Callable[[str], str | None]:
    return lambda candidate: kind if len(candidate) >= length else None


def _identify_pem_key(block: str) -> str | None:
    """Return the kind of key in a PEM block, which may be quoted or have escaped line breaks."""
    _, label, body, *_ = block.split("-----")
    lines = [line.strip(" \t\"',>#\\") for line in re.split(r"\\+[rn]|[\r\n]", body)]
    payload = "".join(
        line for line in lines if ":" not in line and not re.fullmatch("=....", line)
    )
    data = from_base64("".join(payload.split()))
    if "PGP" in label:
        return pgp_key(data)
    if "DEK-Info:" in body:
        return "encrypted_key" if len(data) >= 48 and len(data) % 8 == 0 else None
    return identify_private_key(data)


def _identify_base64_key(encoded: str) -> str | None:
    """Return the kind of a base64-encoded key or whole PEM block, as found in config files."""
    data = from_base64("".join(encoded.split()))
    pem_match = re.search(_PEM_BLOCK, data.decode("latin-1"))
    return _identify_pem_key(pem_match[1]) if pem_match else identify_private_key(data)


_SECRET_NAME_PATTERN = "(?i)(?:password|passwd|secret|token|api_?key)"
_DETECTORS = (
    _Detector(
        _SECRET_NAME_PATTERN,
        _SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        _min_length_identifier(6, "assign"),
    ),
    _Detector("AKIA", "(AKIA[A-Z0-9]+)", _min_length_identifier(20, "access")),
    _Detector("[0-9a-f]{24}", "([0-9a-f]{24,})", _min_length_identifier(24, "hex")),
    _Detector(_PEM_HEADER, _PEM_BLOCK, _identify_pem_key),
    _Detector(
        "[A-Za-z0-9+/_-]{64}", "([A-Za-z0-9+/_-]{64,}={0,2})", _identify_base64_key
    ),
    # The full lines may be followed by the key's last line or by an unrelated word, so try both.
    _Detector(
        _BASE64_FULL_LINE + _LINE_BREAK,
        f"({_BASE64_WRAPPED}{_BASE64_LAST_LINE}=?=?)",
        _identify_base64_key,
    ),
    _Detector(
        _BASE64_FULL_LINE + _LINE_BREAK, f"({_BASE64_WRAPPED})", _identify_base64_key
    ),
    _Detector(
        "[0-9A-Fa-f]{96}",
        "([0-9A-Fa-f]{96,})",
        lambda digits: identify_private_key(bytes.fromhex(digits)),
    ),
    _Detector(
        r"\be[wy][\w-]{14}",
        r"(?<![\w-])(e[wy][\w-]{14,}+\.[\w-]++\.[\w-]++)",
        signed_token,
    ),
    _Detector(
        "(?i)basic ", r"(?i)\bbasic +([A-Za-z0-9+/]{8,}={0,2})", basic_credentials
    ),
)


def find_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Add a `secrets` column of spans with `kind`, `start`, `end` and `confirmed` fields.

    A span is `confirmed` if its structure was validated. Positions are zero-based code point
    offsets, and `end` is exclusive. An assignment's span covers its value, or with `whole_matches`
    runs from its name to the end of its value. Spans of different kinds may overlap. They are
    sorted by start, with ties in the order of `PATTERN_KINDS` and confirmed spans last.

    Each row is scanned independently and in full, so ids and duplicate rows have no effect, and
    empty input gives empty output. Null or empty text has no secrets. Other columns pass through;
    an existing `secrets` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find_secret_spans(texts, whole_matches), _SECRETS_TYPE)

    secrets = arrow_udf(scan_batch, from_arrow_type(_SECRETS_TYPE))("text")
    return unpack_rows(pack_rows(docs, secrets=secrets), secrets=col("secrets"))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the spans that `find_secrets` detects with `mask`, merging overlapping spans."""

    def redact(texts: pa.Array) -> pa.Array:
        masked = texts.to_pylist()
        for row, spans in enumerate(_find_secret_spans(texts)):
            if spans:
                masked[row] = mask.join(_iter_unmasked_segments(masked[row], spans))
        return pa.array(masked, pa.string())

    return unpack_rows(
        pack_rows(docs, text=arrow_udf(redact, "string")("text")), text=col("text")
    )


def _iter_unmasked_segments(text: str, spans: list[tuple]) -> Iterator[str]:
    cursor = 0
    for _, start, end, _ in spans:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]


def _find_secret_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[tuple]]:
    """Return each text's secret spans. Arrow prefilters the batch, so Python scans only hits."""
    spans = [[] for _ in range(len(texts))]
    for detector in _DETECTORS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.clue)
        ).to_pylist():
            spans[row] += _run_detector(detector, texts[row].as_py(), whole_matches)
    return [list(_sort_and_drop_nested(row_spans)) for row_spans in spans]


def _sort_and_drop_nested(spans: list[tuple]) -> Iterator[tuple]:
    """Sort by start and drop confirmed spans nested in another, such as a key in its PEM block."""
    confirmed_end = 0
    for kind, start, end, confirmed in sorted(spans, key=lambda span: span[1]):
        if not confirmed or end > confirmed_end:
            yield kind, start, end, confirmed
            confirmed_end = end if confirmed else confirmed_end


def _run_detector(
    detector: _Detector, text: str, whole_matches: bool
) -> Iterator[tuple]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        try:
            kind = detector.identify(match[1])
        except ValueError:
            continue
        if kind in PATTERN_KINDS:
            yield kind, *match.span(0 if whole_matches else 1), False
        elif kind:
            yield kind, *match.span(1), True
