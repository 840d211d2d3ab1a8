"""Mask customer PII so that a migration behaves the same as on the real data."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    format_string,
    initcap,
    left,
    lit,
    lpad,
    md5,
    right,
    sha2,
    split,
    transform,
    translate,
    when,
)

from ferrylane.functions.contacts import is_address, strict_phone, valid_email
from ferrylane.functions.text import folded
from ferrylane.sources.inline import create_local_df


def mask_customers(customers: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize name, email, phone and address using hashes keyed with the secret.

    Valid values stay valid, invalid values stay invalid, and matching emails and phones still
    match. Without the secret, a guessed original value cannot be confirmed.
    """
    # Pass the key as a row rather than a literal to keep it out of query plans and event logs.
    key_row = [(hashlib.sha256(secret.encode()).hexdigest(),)]
    key = create_local_df(customers.sparkSession, key_row, "key string").scalar()
    normalized = {
        "full_name": folded("full_name"),
        "email": folded("email"),
        "phone": coalesce(strict_phone("phone"), "phone"),
        "address": folded("address"),
    }
    hashes = {
        f"_{name}": _keyed_hash(key, name, value) for name, value in normalized.items()
    }

    local_part = left("_email", lit(32))
    email = concat(local_part, lit("@masked.example"))
    phone = concat(lit("+999"), _hash_to_digits("_phone", 12))
    street = concat(_word("_address", 1), lit(" Street"))
    address = format_string(
        "%s, %s %s", street, _hash_to_digits("_address", 5), _word("_address", 2)
    )
    masked = {
        "full_name": _mask_words("full_name", "_full_name"),
        "email": when(valid_email("email").isNotNull(), email).otherwise(local_part),
        "phone": when(strict_phone("phone").isNotNull(), phone).otherwise(
            _hash_to_digits("_phone", 9)
        ),
        "address": when(is_address("address"), address).otherwise(street),
    }
    return customers.withColumns(hashes).withColumns(masked).select(*customers.columns)


def _keyed_hash(key: Column, field_name: str, value: Column) -> Column:
    """Return a keyed hex digest, preserving nulls. Hash twice against length extension attacks."""
    inner_hash = sha2(concat(key, lit(f":{field_name}:"), value), 256)
    return sha2(concat(key, inner_hash), 256)


def _word(hash_col: str, index: Column | int) -> Column:
    hex_digits = left(md5(concat(hash_col, lit(index))), lit(7))
    return initcap(translate(hex_digits, "0123456789abcdef", "aeiouabdklmnrstv"))


def _hash_to_digits(hash_col: str, num_digits: int) -> Column:
    number = conv(right(hash_col, lit(15)), 16, 10)
    return right(lpad(number, 19, "0"), lit(num_digits))


def _mask_words(text_col: str, hash_col: str) -> Column:
    """Replace each word with a pseudonym, preserving whitespace."""

    def mask_token(token: Column, index: Column) -> Column:
        return when(token.rlike(r"\S"), _word(hash_col, index)).otherwise(token)

    return array_join(transform(split(text_col, r"(?<=\s)|(?=\s)"), mask_token), "")
