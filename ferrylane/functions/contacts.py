"""Parse and normalize names, email addresses, phone numbers and postal addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    trim,
    when,
)

from ferrylane.functions import ColumnOrName
from ferrylane.functions.text import folded, matches, single_spaced, anchor_pattern

# Accepted formats: a lowercase email address, any email-like string, an E.164
# phone number, and "street, zip city".
EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[a-z]{2,}"
LOOSE_EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"
E164_PATTERN = r"\+[1-9]\d{7,14}"
ADDRESS_PATTERN = r"(.+?),\s*(\d{4,6})\s+(.+)"

ADDRESS_PARTS = ("street", "zip", "city")

_LAST_WORD_PATTERN = r" ([^ ]+)\z"


def valid_email(value: ColumnOrName) -> Column:
    """Return the trimmed, lowercased email address, or null if it is invalid."""
    email = folded(value)
    return when(matches(email, EMAIL_PATTERN), email)


def placeholder_email(reason: str, key: ColumnOrName) -> Column:
    """Build an undeliverable placeholder email address that is unique per key."""
    return concat(lit(f"{reason}+"), key, lit("@invalid.example"))


def strict_phone(value: ColumnOrName) -> Column:
    """Normalize a ``+``-prefixed or ten-digit North American number to E.164; otherwise null."""
    return _to_e164(value, {r"([1-9]\d{9})": "+1$1"})


def lenient_phone(value: ColumnOrName) -> Column:
    """Like `strict_phone`, but also accept a ``00`` or ``1`` prefix and any ten digits."""
    return _to_e164(value, {r"00(\d*)": "+$1", r"1?(\d{10})": "+1$1"})


def _to_e164(value: ColumnOrName, rewrite_rules: dict[str, str]) -> Column:
    """Normalize to E.164. With no leading ``+``, the first matching rule sets the country code."""
    digits = regexp_replace(value, r"\D+", "")
    number = when(trim(value).startswith("+"), concat(lit("+"), digits))
    for pattern, replacement in rewrite_rules.items():
        rewritten = regexp_replace(digits, anchor_pattern(pattern), replacement)
        number = number.when(matches(digits, pattern), rewritten)
    return regexp_substr(number, lit(anchor_pattern(E164_PATTERN)))


def parse_full_name(full_name: ColumnOrName) -> dict[str, Column]:
    """Split a name into ``first_name`` and ``last_name`` (the final word of a multi-word name)."""
    name = single_spaced(full_name)
    return {
        "first_name": regexp_replace(name, _LAST_WORD_PATTERN, ""),
        "last_name": nullif(regexp_extract(name, _LAST_WORD_PATTERN, 1), lit("")),
    }


def display_name(*parts: ColumnOrName) -> Column:
    """Join the non-null parts with spaces; plain concatenation would propagate nulls."""
    return concat_ws(" ", *parts)


def is_address(value: ColumnOrName) -> Column:
    """Check whether the text matches ``street, zip city``; null for null input."""
    return matches(trim(value), ADDRESS_PATTERN)


def parse_address(value: ColumnOrName) -> dict[str, Column]:
    """Parse an address into ``street``, ``zip`` and ``city``; all are null if parsing fails."""
    return {
        part: nullif(
            regexp_extract(trim(value), anchor_pattern(ADDRESS_PATTERN), group), lit("")
        )
        for group, part in enumerate(ADDRESS_PARTS, start=1)
    }
