"""Validate and normalize free text. Trimming removes only spaces; whitespace is ASCII-only."""

import string
from collections.abc import Collection, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    regexp_replace,
    translate,
    trim,
    when,
)

from ferrylane.functions import ColumnOrName, as_column

LATIN_1_END = 0xFF


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern to the entire string; ``$`` would allow a trailing newline."""
    return rf"(?s)\A(?:{pattern})\z"


def matches(value: ColumnOrName, pattern: str) -> Column:
    """Check whether the text fully matches the pattern; null for null input."""
    return as_column(value).rlike(anchor_pattern(pattern))


def is_null_or_mismatch(value: ColumnOrName, pattern: str) -> Column:
    """Check whether the text is null or does not fully match the pattern."""
    return ~matches(value, pattern).eqNullSafe(True)


def folded(value: ColumnOrName) -> Column:
    """Trim and lowercase text for comparing emails, codes and categories."""
    return lower(trim(value))


def normalize_key(value: ColumnOrName) -> Column:
    """Return the trimmed, lowercased text, or null if it is blank."""
    return when(~is_blank(value), folded(value))


def is_blank(value: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(value), lit("")) == ""


def single_spaced(value: ColumnOrName) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return regexp_replace(trim(value), r"\s+", " ")


def count_tokens(value: ColumnOrName) -> Column:
    """Count whitespace-delimited tokens in the trimmed text; an empty string counts as one."""
    return regexp_count(trim(value), lit(r"\s+")) + 1


def word_count(value: ColumnOrName) -> Column:
    """Like `count_tokens`, but return 0 if the trimmed text is empty."""
    return when(trim(value) == "", 0).otherwise(count_tokens(value))


def shape(value: ColumnOrName) -> Column:
    """Return a value's format mask, mapping ASCII digits to ``9`` and ASCII letters to ``A``."""
    mask_chars = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return translate(value, string.digits + string.ascii_letters, mask_chars)


def chars_above(value: ColumnOrName, code_point: int = LATIN_1_END) -> Column:
    """Count the characters with a code point greater than ``code_point``."""
    return length(regexp_replace(value, rf"[\x00-\x{{{code_point:X}}}]+", ""))


def without_accents(value: ColumnOrName) -> Column:
    """Strip accents by applying NFD normalization and removing combining marks.

    Spark cannot decompose text, and its accent-insensitive collations also equate letters such as
    ``ø`` and ``o``, so Arrow handles the normalization. ASCII-only values never leave the JVM.
    """

    @arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    non_ascii_text = when(octet_length(value) > length(value), as_column(value))
    return coalesce(regexp_replace(normalize_nfd(non_ascii_text), r"\p{M}+", ""), value)


def parse_boolean(
    value: ColumnOrName, true_values: Collection[str], false_values: Collection[str]
) -> Column:
    """Parse a boolean using lowercase literals such as ``yes`` and ``no``; null if unrecognized."""
    return when(folded(value).isin(*true_values), True).when(
        folded(value).isin(*false_values), False
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions; null if there are none."""
    names = concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
    return nullif(names, lit(""))
