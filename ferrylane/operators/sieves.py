"""Semi and anti joins of a large table against a subset of its keys, without a full shuffle.

Even a few percent of a table's keys can be too many to broadcast, so they are hashed into a
bounded-size Bloom filter, which is broadcast instead. Only rows that pass the filter reach the
exact join. Results do not depend on the filter: a saturated one only yields more false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from ferrylane.operators.joins import JoinKeys, anti_join, semi_join
from ferrylane.sources.parquet import is_large

_WORDS = 2**19
# Lookups below this fraction of a large table's size in bytes use Spark's own broadcast join.
_SMALL_LOOKUP_RATIO = 1 / 8
# Types for which equal values always have equal hashes.
_HASHABLE_TYPES = ("int", "bigint", "string")


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Return all rows whose key is in the lookup (null-safe), plus possible false positives."""
    return _bloom_split(rows, lookup, on)[0]


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into possible matches (see `apply_bloom_filter`) and definite non-matches.

    Returns ``(rows, None)`` when a plain join is cheap or the key types cannot use the filter.
    """
    return (
        _bloom_split(rows, lookup, on)
        if is_large(lookup, _SMALL_LOOKUP_RATIO)
        else (rows, None)
    )


def _bloom_split(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys
) -> tuple[DataFrame, DataFrame | None]:
    if not is_large(rows):
        return rows, None
    keys = [on] if isinstance(on, str) else list(on)
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    if any(
        row_types[key] != lookup_types[key] or row_types[key] not in _HASHABLE_TYPES
        for key in keys
    ):
        return rows, None
    word_index, mask = _bloom_word_and_mask(keys)
    bloom_filter = broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def only_keys(rows: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Run a `semi_join` optimized for keeping a small fraction of the rows."""
    return semi_join(split_by_bloom_filter(rows, lookup, on)[0], lookup, on)


def without_keys(rows: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Run an `anti_join` optimized for removing a small fraction of the rows."""
    candidates, non_candidates = split_by_bloom_filter(rows, lookup, on)
    unmatched_df = anti_join(candidates, lookup, on)
    return (
        unmatched_df if non_candidates is None else non_candidates.union(unmatched_df)
    )


def few_left_out(rows: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Run an `anti_join` optimized for keeping few rows, shuffling only the keys of the others."""
    keys = [on] if isinstance(on, str) else list(on)
    if not is_large(rows):
        return anti_join(rows, lookup, keys)
    missing_keys = anti_join(rows.select(*keys), lookup, keys)
    aliased_keys = missing_keys.toDF(*(f"_missing_{key}" for key in keys))
    keys_match = [col(key).eqNullSafe(col(f"_missing_{key}")) for key in keys]
    return apply_bloom_filter(rows, missing_keys, keys).join(
        aliased_keys, keys_match, "left_semi"
    )


def _bloom_word_and_mask(keys: list[str]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of its three bits in that word."""
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (32, 40, 48)
    )
    return expr(f"{hash_expr} & {_WORDS - 1}"), expr(" | ".join(bit_exprs))
