"""All keys, tokens and passwords in these tests are fake and grant no access."""

import base64
import json
import random
import re
import textwrap

import pytest

from standpipe.llm.secret_scans import find_secrets, redact_secrets
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_records,
)
from tests.support import assert_rows


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    length_bytes = (
        bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + body


def encode_wrapped_base64(data: bytes, width: int = 64) -> str:
    return "\n".join(textwrap.wrap(b64(data), width))


def encode_pem(label: str, data: bytes, headers: str = "") -> str:
    return f"-----BEGIN {label}-----\n{headers}{encode_wrapped_base64(data)}\n-----END {label}-----"


def jwt(header: object, signature_bytes: int) -> str:
    parts = json.dumps(header).encode(), b'{"sub": "nobody"}', b"\xfb" * signature_bytes
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_length_prefixed(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


FILLER = b"not a real key, " * 2
NUMBER = encode_der(2, FILLER)
ALGORITHM = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA = encode_der(0x30, encode_der(2, b"\0"), *[NUMBER] * 8)
PKCS8 = encode_der(
    0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, encode_der(4, FILLER))
)
EC = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, FILLER),
    encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
)
ENCRYPTED = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, b"\x2a\x03"), encode_der(0x30, NUMBER)),
    encode_der(4, FILLER),
)
OPENSSH = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(FILLER, FILLER)
)
RSA_PEM = encode_pem("RSA PRIVATE KEY", RSA)

VALID_SECRETS = [
    (RSA_PEM, "rsa_key"),
    (RSA_PEM.replace("\n", "\\n"), "rsa_key"),
    (b64(RSA_PEM.encode()), "rsa_key"),
    (b64(RSA), "rsa_key"),
    (encode_wrapped_base64(RSA), "rsa_key"),
    (encode_wrapped_base64(RSA, 62), "rsa_key"),
    (encode_wrapped_base64(OPENSSH, 70).replace("\n", "\r\n    "), "openssh_key"),
    (encode_wrapped_base64(RSA_PEM.encode(), 76), "rsa_key"),
    (PKCS8.hex().upper(), "pkcs8_key"),
    (encode_pem("PRIVATE KEY", PKCS8), "pkcs8_key"),
    (encode_pem("EC PRIVATE KEY", EC), "ec_key"),
    (encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED), "encrypted_key"),
    (
        encode_pem("RSA PRIVATE KEY", FILLER * 2, "DEK-Info: AES-128-CBC,00\n\n"),
        "encrypted_key",
    ),
    (encode_pem("OPENSSH PRIVATE KEY", OPENSSH), "openssh_key"),
    (
        encode_pem("PGP PRIVATE KEY BLOCK", b"\xc5\x21\x04" + FILLER, "Version: 1\n\n"),
        "pgp_key",
    ),
    (jwt({"alg": "HS256", "typ": "JWT"}, 32), "jwt"),
    (jwt({"alg": "RS256"}, 256), "jwt"),
]
INVALID_SECRETS = [
    encode_pem("RSA PRIVATE KEY", RSA[:-9]),
    encode_pem("RSA PRIVATE KEY", FILLER * 9),
    encode_pem("EC PRIVATE KEY", EC[:-7] + b"\x06\x09" + EC[-5:]),
    encode_pem("OPENSSH PRIVATE KEY", OPENSSH[:-3]),
    encode_pem("PGP PRIVATE KEY BLOCK", b"\xc6\x21\x04" + FILLER),
    encode_pem("PGP PRIVATE KEY BLOCK", b""),
    "-----BEGIN PRIVATE KEY-----\n<your key hére>\n-----END PRIVATE KEY-----",
    b64(encode_der(0x30, ALGORITHM, encode_der(3, FILLER * 2))),
    b64(b"\x89PNG" + FILLER * 50),
    encode_wrapped_base64(b"\x89PNG" + FILLER * 5000),
    encode_wrapped_base64(RSA[:-9]),
    "3" * 97,
    jwt({"alg": "HS256"}, 31),
    jwt({"alg": "none", "typ": "JWT"}, 32),
    jwt({"no algorithm": ["HS256"]}, 32),
    "basic information",
]


def spans_by_id(spark, texts) -> dict[int, list[tuple]]:
    scanned = collect_records(find_secrets(documents(spark, enumerate(texts))))
    return {
        row["doc_id"]: [tuple(span.values()) for span in row["secrets"]]
        for row in scanned
    }


@pytest.fixture(scope="module")
def confirmed(spark):
    texts = [f"é😀 {text} end" for text in [*dict(VALID_SECRETS), *INVALID_SECRETS]]
    return {
        doc_id: [span[:3] for span in spans if span[3]]
        for doc_id, spans in spans_by_id(spark, texts).items()
    }


@pytest.mark.parametrize("number", range(len(VALID_SECRETS)))
def test_well_formed_keys_and_tokens_are_confirmed_once(confirmed, number):
    text, kind = VALID_SECRETS[number]
    assert confirmed[number] == [(kind, 3, 3 + len(text))]


@pytest.mark.parametrize("number", range(len(INVALID_SECRETS)))
def test_invalid_secrets_are_not_confirmed(confirmed, number):
    assert confirmed[len(VALID_SECRETS) + number] == []


def test_wrapped_key_span_excludes_the_next_line_of_text(spark):
    keys = [encode_wrapped_base64(RSA, 62), encode_wrapped_base64(RSA)]
    actual = spans_by_id(spark, [f"{key}\nRegards" for key in keys])
    assert actual == {n: [("rsa_key", 0, len(key), True)] for n, key in enumerate(keys)}


def pattern_spans(text: str, whole_matches: bool = False) -> list[tuple]:
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    pattern_specs = [
        (
            "assign",
            keyword_pattern + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group), False)
        for kind, pattern, group, min_length in pattern_specs
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_patterns_match_brute_force(spark):
    rng = random.Random(6)
    fragments = ["token", "API_key' : '", "passwd=", "ſecret=", "=", " ", "😀"]
    fragments += ["AKIA", "X" * 8, "01" * 6]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    assert spans_by_id(spark, texts) == {
        n: pattern_spans(text) for n, text in enumerate(texts)
    }


def test_redaction_handles_edge_case_rows(spark):
    long_text = generate_text(1, 50_000)
    header = f"Authorization: Basic {b64(b'nobody:nothing')}"
    rows = [
        (1, None),
        (2, ""),
        (None, f"{long_text} token = '{'ab' * 20}'"),
        (3, header),
        (3, header),
    ]
    redacted = collect_records(redact_secrets(documents(spark, rows)))
    assert_conflicting_columns_preserved(redacted)
    expected_redacted = [
        (None, f"{long_text} token = '[SECRET]'"),
        *[(3, "Authorization: Basic [SECRET]")] * 2,
    ]
    assert_rows(
        [(row["doc_id"], row["text"]) for row in redacted],
        [*rows[:2], *expected_redacted],
    )
    scanned = collect_records(find_secrets(documents(spark, rows)))
    assert_conflicting_columns_preserved(scanned)
    assert [len(row["secrets"]) for row in scanned] == [0, 0, 2, 1, 1]


def test_empty_input(spark):
    assert collect_records(find_secrets(documents(spark, []))) == []
