"""Salted pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PSEUDONYM_PREFIX = "ADV_"
PSEUDONYM_HEX_DIGITS = 12


def pseudonym(name_norm: Column, salt: str, hex_digits: int = PSEUDONYM_HEX_DIGITS) -> Column:
    """'ADV_' + the first hex digits of SHA-256(UTF-8 of name_norm + '|' + salt).

    Only the normalized name enters the hash, so spelling variants agree and
    namesakes share an identity. Twelve digits are 48 bits; the publish
    checks verify the key stays unique.
    """
    digest = F.sha2(F.concat(name_norm, F.lit("|"), F.lit(salt)), 256)
    return F.concat(F.lit(PSEUDONYM_PREFIX), F.substring(digest, 1, hex_digits))
