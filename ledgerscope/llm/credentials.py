"""Secrets in texts: passwords, access keys, tokens and private keys.

Plain patterns find assigned secrets, access key ids and long hexadecimal runs.
Longer base64 and hexadecimal strings are decoded, and reported as keys or
tokens only if what they hold has the structure of one.
"""

from __future__ import annotations

import base64
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscope.llm.rows import map_texts

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "jwt", "der", "ssh", "der_public", "ssh_public")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]*\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# An encoded key starts with a sequence tag or the name of its format. Its lines
# may be wrapped and indented.
CODED = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P][A-Za-z0-9+/]|b3BlbnNzaC1rZXktdjE|AAAA[A-Za-z0-9+/])")
CODED_LINE = re.compile(r"(?:\r?\n[ \t]*)?([A-Za-z0-9+/]+)")
CODED_HEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}(?![0-9A-Fa-f])")
LEAST_CODED = 40
OPENSSH = b"openssh-key-v1\0"


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of each secret by start, in characters, end exclusive.

    Decoded kinds: ``jwt``, a signed token whose header names its algorithm;
    ``der``, a private key in ASN.1 whose nested lengths add up; ``ssh``, a private
    key file whose length-prefixed fields do; ``der_public`` and ``ssh_public``,
    public keys of these forms. They may overlap the plain ones.
    """
    # Looking for a fixed string first spares most texts the slower patterns.
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if "eyJ" in text:
        found += [(m.start(), m.end(), "jwt") for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    end = 0
    for m in CODED.finditer(text):
        if m.start() >= end and (key := _coded_key(text, m.start())):
            end = key[1]
            found.append(key)
    for m in CODED_HEX.finditer(text) if "30" in text else ():
        if kind := der_key(_from_hex(m[0])):
            found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def is_signed_token(token: str) -> bool:
    """Whether the first of three base64url parts is a JSON header with ``alg``."""
    head = token.split(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def der_key(data: bytes) -> str | None:
    """``der`` or ``der_public`` if ``data`` is one ASN.1 sequence, filled exactly
    by its elements, with the layout of a private or public key."""
    outer = _element(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return None
    tags, sizes, at = [], [], outer[1]
    while at < len(data):
        inner = _element(data, at)
        if not inner or inner[2] > len(data):
            return None
        tags.append(inner[0])
        sizes.append(inner[2] - inner[1])
        at = inner[2]
    number, octets, bits, sequence = 0x02, 0x04, 0x03, 0x30
    # With an algorithm; elliptic curves; DSA; RSA with its primes.
    if tags[:3] == [number, sequence, octets] or tags[:2] == [number, octets] or tags in ([number] * 6, [number] * 9):
        return "der"
    # With an algorithm; RSA, whose exponent is short. Signatures are two long numbers.
    if tags == [sequence, bits] or tags == [number] * 2 and sizes[0] >= 64 and sizes[1] <= 4:
        return "der_public"
    return None


def secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``row_id``, ``doc_id`` and ``found``, an array of
    ``(start, end, kind)`` as in ``find_secrets``, empty for missing texts."""
    def found(texts):
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
        return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t)] for t in texts], pa.list_(span))

    return map_texts(docs, found, "found array<struct<start:long,end:long,kind:string>>")


def _coded_key(text: str, start: int) -> tuple[int, int, str] | None:
    """The span and kind of the base64 key that starts at a place.

    How long it is stands in the key itself, so that words on the lines after
    it are left out. It must end where its line or the encoded string does.
    """
    size_of, kind = (_der_size, "der") if text[start] == "M" else (_ssh_size, "ssh")
    want = 48
    while True:
        data, _ = _from_base64(text, start, want)
        size = size_of(data)
        if size is None or size > len(data) and len(data) < want:
            return None
        if size <= len(data):
            break
        want = max(size, 2 * want)
    data, end = _from_base64(text, start, size)
    if kind == "der":
        kind = der_key(data)
    elif not data.startswith(OPENSSH):
        kind = "ssh_public"
    if end - start < LEAST_CODED or re.match("[A-Za-z0-9+/]", text[end:end + 1]) or not kind:
        return None
    return start, end + len(re.match("={0,2}", text[end:end + 2])[0]), kind


def _from_base64(text: str, start: int, size: int) -> tuple[bytes, int]:
    """Up to ``size`` bytes encoded from a place on, and where they end."""
    left, end, parts = -(-size * 4 // 3), start, []
    while left and (line := CODED_LINE.match(text, end)):
        parts.append(line[1][:left])
        left -= len(parts[-1])
        end = line.start(1) + len(parts[-1])
    coded = "".join(parts)
    coded = coded[:len(coded) - (len(coded) % 4 == 1)]
    return base64.b64decode(coded + "=" * (-len(coded) % 4))[:size], end


def _der_size(data: bytes) -> int | None:
    outer = _element(data, 0)
    return outer and outer[2]


def _ssh_size(data: bytes) -> int | None:
    """How many bytes the private key file's body or public key at the start of
    ``data`` has, by the four-byte lengths of its fields, or at least has if
    ``data`` ends before it; None if there is no key."""
    private = data.startswith(OPENSSH)
    at, fields, count = len(OPENSSH) * private, 0, 3
    while fields < count:
        if at + 4 > len(data):
            return at + 4
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4
        if private and fields == 2 and count == 3:  # after this field: the number of keys, then as many keys and the secret part
            if at + size + 4 > len(data):
                return at + size + 4
            count += int.from_bytes(data[at + size:at + size + 4], "big") + 1
            size += 4
        elif not private and not fields:
            name = data[at:at + size]
            if not re.match(rb"(ssh|ecdsa|sk)-", name):
                return None
            count = 2 if name in (b"ssh-ed25519", b"ssh-ed448") else 5 if name == b"ssh-dss" else 4 if name.startswith(b"sk-ecdsa") else 3
        at, fields = at + size, fields + 1
    return at


def _from_hex(text: str) -> bytes:
    return bytes.fromhex(text[:len(text) // 2 * 2])


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the ASN.1 element at a position."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        start += size & 0x7F
        if not 0 < size & 0x7F <= 4 or start > len(data):
            return None
        size = int.from_bytes(data[at + 2:start], "big")
    return tag, start, start + size
