"""Column expressions for hashes and other ``0x``-prefixed hex strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_PREFIX = "0x"

_AS_TEXT, _AS_BYTES = b"\x00", b"\x01"


def address(name: str) -> Column:
    """Lowercase the address column ``name``. Address casing only encodes a checksum."""
    return F.lower(name).alias(name)


def with_prefix(text: Column | str) -> Column:
    """Prepend ``0x`` to ``text``, even if it already has the prefix."""
    return F.concat(F.lit(HEX_PREFIX), text)


def ensure_prefix(text: Column | str) -> Column:
    """Prepend ``0x`` to ``text`` unless it already has the prefix."""
    return F.concat(
        F.when(F.startswith(text, F.lit(HEX_PREFIX)), "").otherwise(HEX_PREFIX), text
    )


def repaired_hash(text: Column | str) -> Column:
    """Normalize a manually entered hash to L1 format: trimmed, lowercase and ``0x``-prefixed."""
    return ensure_prefix(F.lower(F.trim(text)))


def is_bundle(text: Column | str) -> Column:
    """Check whether ``text`` is a comma-separated list of hashes."""
    return F.contains(text, F.lit(","))


def is_placeholder(text: Column | str) -> Column:
    """Check whether ``text`` is empty or all zeros, meaning it references no transaction."""
    return F.replace(text, F.lit("0")) == ""


def parse_hash_list(text: Column | str) -> Column:
    """Parse a comma-separated list into distinct normalized hashes. Null yields an empty array."""
    tokens = F.split(F.coalesce(text, F.lit("")), ",")
    non_blank_tokens = F.filter(tokens, lambda token: F.trim(token) != "")
    return F.array_distinct(F.transform(non_blank_tokens, repaired_hash))


def pack_hex(text: Column) -> Column:
    """Encode any ``text`` as binary, at half the size for even-length lowercase ``0x`` hex."""
    raw_bytes = F.unhex(F.substr(text, F.lit(len(HEX_PREFIX) + 1)))
    return F.when(
        _to_prefixed_hex(raw_bytes) == text, F.concat(F.lit(_AS_BYTES), raw_bytes)
    ).otherwise(F.concat(F.lit(_AS_TEXT), text.cast("binary")))


def unpack_hex(packed: Column) -> Column:
    """Decode the output of ``pack_hex`` back to the exact original string."""
    format_tag = F.substring(packed, 1, 1)
    payload = F.substr(packed, F.lit(2))
    return F.when(format_tag == F.lit(_AS_BYTES), _to_prefixed_hex(payload)).otherwise(
        payload.cast("string")
    )


def decode_graffiti(extra_data: Column | str) -> Column:
    """Decode the builder tag in a block's ``extra_data`` to a string.

    Builders write arbitrary bytes, so invalid UTF-8 falls back to Latin-1, which accepts any byte
    sequence. Returns null unless the text after the prefix is valid, even-length hex.
    """
    hex_digits = F.substr(extra_data, F.lit(len(HEX_PREFIX) + 1))
    is_valid_hex = (F.length(hex_digits) % 2 == 0) & ~hex_digits.rlike("[^0-9a-fA-F]")
    raw_bytes = F.unhex(hex_digits)
    return F.when(
        is_valid_hex,
        F.coalesce(
            F.try_validate_utf8(raw_bytes.cast("string")),
            F.decode(raw_bytes, "ISO-8859-1"),
        ),
    )


def _to_prefixed_hex(raw_bytes: Column) -> Column:
    return with_prefix(F.lower(F.hex(raw_bytes)))
