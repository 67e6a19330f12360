"""Decoding message bodies and cleaning text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column) -> Column:
    """Decode a binary body as UTF-8 text.

    Every invalid byte sequence becomes U+FFFD (maximal-subpart practice);
    all other characters are kept as they are. Null stays null and an
    empty body gives the empty string.
    """
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when the binary body is valid UTF-8, null for a null body."""
    return F.is_valid_utf8(value.cast("string"))


def clean_address(address: Column) -> Column:
    """Replace each comma with one space; nothing is trimmed or collapsed."""
    return F.translate(address, ",", " ")


def encode_utf8(text: Column) -> Column:
    """Text as UTF-8 bytes; null stays null."""
    return F.encode(text, "UTF-8")
