"""Edit-distance similarity self-join that avoids comparing all pairs.

If a string is split into ``max_edits + 1`` segments, any match must contain one of them unchanged,
at nearly the same position (Li et al., "Pass-Join", 2011). Only strings that share a segment are
therefore compared. When a bucket is oversized, for example because of a common street name, the
shared segment is removed and the remainder is split again, until every bucket is small. There are
no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    struct,
    substr,
    when,
    xxhash64,
)

from ferrylane.operators.frames import union_all
from ferrylane.operators.joins import anti_join, join_one, semi_join
from ferrylane.sources.parquet import TableWriter, materialize

MAX_BUCKET_PAIRS = 4096
_NUM_SALTS = 256


def find_similar_pairs(
    records: DataFrame,
    key: str,
    blocking_columns: Sequence[str],
    fields: Sequence[str],
    max_edits: int,
    max_bucket_pairs: int = MAX_BUCKET_PAIRS,
    store: TableWriter = materialize,
) -> DataFrame:
    """Find pairs with equal ``blocking_columns`` and at most ``max_edits`` edits across ``fields``.

    Returns both records as structs ``a`` and ``b``, the lower key first, and a ``FIELD_distance``
    for each field. Blocking columns and fields must not be null. Intermediate results are
    materialized with ``store``.
    """
    match_columns = [*blocking_columns, *fields]
    stored_records = store(records).frame
    distinct_texts = stored_records.groupBy(*match_columns).agg(
        F.min(key).alias("id"),
        collect_set(_salt(key)).alias("salts"),
        (count("*") > 1).alias("repeated"),
    )
    distinct_texts = store(distinct_texts).frame

    block_hash = xxhash64(*blocking_columns).alias("block")
    text = concat_ws(" ", *fields).alias("rest")
    search_df = distinct_texts.select("id", block_hash, text)
    pairs = generate_candidate_pairs(search_df, max_edits, max_bucket_pairs, store)
    pairs = store(
        pairs.union(distinct_texts.filter("repeated").select("id", "id"))
    ).frame
    for side in ("left", "right"):
        details = distinct_texts.select(
            col("id").alias(f"{side}_id"), struct("*").alias(side)
        )
        pairs = join_one(pairs, details, f"{side}_id", "inner")
    distances = {
        f"{field}_distance": levenshtein(f"left.{field}", f"right.{field}", max_edits)
        for field in fields
    }
    # levenshtein returns -1 when the distance exceeds the threshold.
    within_threshold = (least(lit(0), *distances) == 0) & (
        sum(map(col, distances)) <= max_edits
    )
    matches = store(pairs.withColumns(distances).filter(within_threshold)).frame
    return _expand_duplicate_pairs(
        matches, stored_records, key, match_columns, list(distances)
    )


def _salt(key: str) -> Column:
    return pmod(xxhash64(key), lit(_NUM_SALTS))


def _expand_duplicate_pairs(
    matches: DataFrame,
    records: DataFrame,
    key: str,
    match_columns: list[str],
    distance_columns: list[str],
) -> DataFrame:
    """Expand deduplicated matches to all original record pairs, salting the join to limit skew."""
    left_records = records.select(*match_columns, struct("*").alias("one"))
    left_expanded = join_one(
        left_records,
        matches.select("left.*", "right", *distance_columns),
        match_columns,
        "inner",
    ).select(
        "one",
        *distance_columns,
        (col("id") == col("right.id")).alias("copies"),
        *(f"right.{column}" for column in match_columns),
        explode("right.salts").alias("salt"),
    )
    right_records = records.select(
        *match_columns, _salt(key).alias("salt"), struct("*").alias("other")
    )
    is_ascending = col(f"one.{key}") < col(f"other.{key}")
    pairs = join_one(left_expanded, right_records, [*match_columns, "salt"], "inner")
    return pairs.filter(is_ascending | ~col("copies")).select(
        when(is_ascending, col("one")).otherwise(col("other")).alias("a"),
        when(is_ascending, col("other")).otherwise(col("one")).alias("b"),
        *distance_columns,
    )


def generate_candidate_pairs(
    texts: DataFrame,
    max_edits: int,
    max_bucket_pairs: int = MAX_BUCKET_PAIRS,
    store: TableWriter = materialize,
) -> DataFrame:
    """Return distinct candidate id pairs, lower id first, as a superset of the true matches.

    ``texts`` has an ``id``, a ``block`` and the text as ``rest``. Each text is indexed once as an
    anchor, and also probes for anchors that are shorter by a ``surplus`` of up to ``max_edits``.
    """
    roles = [(False, 0), *((True, length_diff) for length_diff in range(max_edits + 1))]
    entries = texts.select("*", _explode_constants(roles, "probe", "surplus"))
    anchor_length = length("rest") - col("surplus")
    entries = entries.withColumn("bucket", xxhash64("block", anchor_length))

    candidate_dfs = []
    while True:
        entries = _split_buckets(entries, max_edits)
        pair_count = count_if("probe").cast("double") * count_if(~col("probe"))
        splittable_entries = entries.filter(anchor_length > max_edits)
        bucket_sizes = splittable_entries.groupBy("bucket").agg(
            pair_count.alias("pairs")
        )
        oversized_buckets = store(bucket_sizes.filter(col("pairs") > max_bucket_pairs))

        anchors = anti_join(
            entries.filter("NOT probe"), oversized_buckets.frame, "bucket"
        )
        anchors = anchors.select("bucket", col("id").alias("anchor"))
        candidate_dfs.append(
            join_one(entries.filter("probe"), anchors, "bucket", "inner")
        )
        if not oversized_buckets.rows:
            break
        entries = store(semi_join(entries, oversized_buckets.frame, "bucket")).frame

    ordered_ids = least("id", "anchor").alias("left_id"), greatest(
        "id", "anchor"
    ).alias("right_id")
    return (
        union_all(candidate_dfs).filter("id <> anchor").select(*ordered_ids).distinct()
    )


def _split_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to a sub-bucket for every segment it could contain unchanged.

    Some segment ``i`` is unchanged with at most ``i`` edits before it and the other edits after it,
    which bounds how far it can have shifted in the probe.
    """
    num_segments = max_edits + 1
    segment_shifts = [
        (segment, shift)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    ]
    segment = col("piece")
    shift = col("shift")
    length_diff = col("surplus")
    anchor_length = length("rest") - length_diff
    start = floor(anchor_length * segment / num_segments).cast("int") + shift
    end = floor(anchor_length * (segment + 1) / num_segments).cast("int") + shift
    is_valid_position = (
        (col("probe") | (shift == 0))
        & (F.abs(length_diff - shift) <= max_edits - segment)
        & (start >= 0)
        & end.between(start, length("rest"))
    )
    return (
        entries.select("*", _explode_constants(segment_shifts, "piece", "shift"))
        .filter(is_valid_position)
        .select(
            "id",
            "probe",
            "surplus",
            xxhash64("bucket", segment, substr("rest", start + 1, end - start)).alias(
                "bucket"
            ),
            concat(left("rest", start), substr("rest", end + 1)).alias("rest"),
        )
    )


def _explode_constants(constants: Sequence[tuple], *column_names: str) -> Column:
    """Return a generator expression that emits one row per constant tuple."""
    return inline(array(*(struct(*map(lit, row)) for row in constants))).alias(
        *column_names
    )
