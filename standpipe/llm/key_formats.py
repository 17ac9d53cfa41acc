"""Structural validation of keys and tokens, used to rule out false positives.

Each validator returns the credential type. On invalid input it returns None or raises ValueError.
"""

import base64
import json

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY_TAG = 5

# Valid signature sizes in bytes for each signing algorithm (RFC 7518, 8037 and 8812).
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding."""
    text = text.rstrip("=")
    return base64.b64decode(
        text + "=" * (-len(text) % 4), altchars=b"-_", validate=True
    )


def identify_private_key(data: bytes) -> str | None:
    """Return the type of an OpenSSH or DER-encoded private key."""
    if data.startswith(_OPENSSH_MAGIC):
        return _identify_openssh_key(data[len(_OPENSSH_MAGIC) :])
    return (
        _identify_der_key(memoryview(data)) if data[:1] == bytes([_SEQUENCE]) else None
    )


def _parse_der_elements(data: memoryview) -> list[tuple[int, memoryview]]:
    """Parse consecutive DER elements into (tag, content) pairs. They must span the entire buffer."""
    elements = []
    while data:
        tag, length = data[:2]
        start = 2
        if length >= 0x80:
            start += length - 0x80
            length = int.from_bytes(data[2:start])
        if start + length > len(data):
            raise ValueError("an element runs past its parent")
        elements.append((tag, data[start : start + length]))
        data = data[start + length :]
    return elements


def _identify_der_key(data: memoryview) -> str | None:
    ((_, body),) = _parse_der_elements(data)
    fields = _parse_der_elements(body)
    pending = list(fields)
    while pending:
        tag, content = pending.pop()
        if tag & _DER_CONSTRUCTED_BIT:
            pending += _parse_der_elements(content)

    tags = [tag for tag, _ in fields]

    def is_algorithm_identifier(index: int) -> bool:
        return fields[index][1][:1] == bytes([_OBJECT_ID])

    if tags == [_SEQUENCE, _OCTETS]:
        # A digest has the same outer structure, but only an encryption scheme has a parameter sequence.
        scheme_tags = [tag for tag, _ in _parse_der_elements(fields[0][1])]
        return "encrypted_key" if scheme_tags == [_OBJECT_ID, _SEQUENCE] else None
    if tags[:1] != [_INTEGER] or fields[0][1] not in (b"\0", b"\1"):
        return None
    if tags[1:3] == [_SEQUENCE, _OCTETS] and is_algorithm_identifier(1):
        return "pkcs8_key"
    if tags[1:2] == [_OCTETS] and fields[0][1] == b"\1" and len(fields[1][1]) >= 20:
        return "ec_key"
    return (
        {9: "rsa_key", 6: "dsa_key"}.get(len(tags)) if set(tags) == {_INTEGER} else None
    )


def _identify_openssh_key(data: bytes) -> str | None:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    # Layout: cipher, KDF, KDF options, key count (must be 1), public key, private key, optional auth tag.
    key_count_offset = skip_strings(0, 3)
    auth_tag_length = len(data) - skip_strings(key_count_offset + 4, 2)
    has_one_key = data[key_count_offset : key_count_offset + 4] == b"\0\0\0\1"
    return "openssh_key" if has_one_key and auth_tag_length in (0, 16) else None


def pgp_key(data: bytes) -> str | None:
    """Return "pgp_key" if the first packet is a complete OpenPGP secret key packet (RFC 9580)."""
    header, first_octet, second_octet = data[:3]
    if not header & 0x40:
        tag = header >> 2 & 0x0F
        start = 1 + 2 ** (header & 3)
        length = int.from_bytes(data[1:start])
    elif first_octet < 192:
        tag, start, length = header & 0x3F, 2, first_octet
    elif first_octet < 255:
        tag = header & 0x3F
        start = 3
        length = (first_octet - 192) * 256 + second_octet + 192
    else:
        tag = header & 0x3F
        start = 6
        length = int.from_bytes(data[2:6])
    is_complete = header & 0x80 and 0 < length <= len(data) - start
    return (
        "pgp_key"
        if is_complete and tag == _PGP_SECRET_KEY_TAG and 3 <= data[start] <= 6
        else None
    )


def signed_token(token: str) -> str | None:
    """Return "jwt" if the token's signature length is valid for the algorithm in its header."""
    header, _, signature = map(from_base64, token.split("."))
    try:
        header_fields = json.loads(header)
    except RecursionError:
        return None
    algorithm = (
        str(header_fields.get("alg")) if isinstance(header_fields, dict) else None
    )
    return "jwt" if len(signature) in _SIGNATURE_BYTES.get(algorithm, ()) else None


def basic_credentials(encoded: str) -> str | None:
    """Return "basic_auth" if the value decodes to an HTTP Basic `user:password` pair."""
    user, _, password = from_base64(encoded).decode().partition(":")
    return (
        "basic_auth" if user and password and (user + password).isprintable() else None
    )
