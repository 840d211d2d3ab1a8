"""Connected components of records that are transitively linked by shared values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from ferrylane.operators.constraints import explode_candidate_keys, find_duplicate_keys
from ferrylane.operators.frames import ColumnMap
from ferrylane.operators.joins import join_one
from ferrylane.sources.parquet import materialize, scratch_tables


def find_connected_components(
    df: DataFrame, key: str, match_keys: ColumnMap
) -> DataFrame:
    """Return each key with its component's ``group_id`` (the minimum key) and ``group_size``.

    Two rows are connected if they share a non-null value for any of ``match_keys``. Each row is
    linked only to the minimum key with that value, so frequent values cause no pairwise explosion.
    """
    values_df = explode_candidate_keys(df, "link", match_keys, key)
    duplicates_df = find_duplicate_keys(
        values_df, ["link", "key_value"], low=F.min(key)
    )
    edges_df = join_one(values_df, duplicates_df, ["link", "key_value"], "inner")
    star_edges_df = contract_edges(
        edges_df.select(col(key).alias("high"), "low").filter("high <> low")
    )

    members_df = star_edges_df.select(
        col("high").alias(key), col("low").alias("group_id")
    )
    sizes_df = members_df.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    components_df = df.select(key).join(members_df, key, "left")
    components_df = components_df.withColumn("group_id", coalesce("group_id", key))
    return join_one(components_df, sizes_df, "group_id").select(
        key, "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def contract_edges(edges_df: DataFrame) -> DataFrame:
    """Rewire (high, low) edges until every node points directly to its component's minimum node.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The edge count never increases, and even for a
    long chain the number of iterations grows only logarithmically with its length.
    """
    with scratch_tables(edges_df.sparkSession) as write_scratch:
        result = write_scratch(edges_df, moved=count("*"))
        while result.metrics["moved"]:
            result = write_scratch(_rewire_edges(result.frame), moved=count_if("moved"))
        return materialize(result.frame.select("high", "low")).frame


def _rewire_edges(edges_df: DataFrame) -> DataFrame:
    parents_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    large_star_df = join_one(edges_df, parents_df, "low").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )
    needs_rewire = col("low") != col("lowest")
    small_star_df = join_one(
        large_star_df, _find_min_neighbours(large_star_df), "high", "inner"
    ).select(
        when(needs_rewire, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | needs_rewire).alias("moved"),
    )
    return small_star_df.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
