"""Apply code mappings and build lookup tables from free-text columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct, trim

from ferrylane.functions import ColumnOrName, as_column
from ferrylane.functions.text import folded, normalize_key, is_blank
from ferrylane.operators.joins import anti_join, join_one
from ferrylane.operators.numbering import with_row_number


def translate(
    df: DataFrame, code_col: ColumnOrName, mapping_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``new_code`` as ``output_col`` by exact match on ``old_code``, or null if unmapped."""
    lookup_df = mapping_df.select(
        col("old_code").alias("_code"), col("new_code").alias(output_col)
    )
    return join_one(
        df.withColumn("_code", as_column(code_col)), lookup_df, "_code"
    ).drop("_code")


def find_unmapped_codes(
    df: DataFrame, code_col: str, mapping_df: DataFrame
) -> DataFrame:
    """Return the codes missing from the mapping as ``old_code``, with their ``row_count``."""
    code_counts_df = df.groupBy(col(code_col).alias("old_code")).agg(
        count("*").alias("row_count")
    )
    return anti_join(code_counts_df, mapping_df, "old_code")


def select_canonical_names(df: DataFrame, column: str) -> DataFrame:
    """Return the most frequent trimmed spelling as the ``name`` for each normalized ``key``.

    Ties are broken by ascending sort order. Blank values are excluded.
    """
    name_counts_df = (
        df.filter(~is_blank(column)).groupBy(trim(column).alias("name")).count()
    )
    canonical_name = min_by("name", struct(-col("count"), "name")).alias("name")
    return name_counts_df.groupBy(folded("name").alias("key")).agg(canonical_name)


def assign_lookup_ids(names_df: DataFrame, above: int = 0) -> DataFrame:
    """Add a sequential ``id``, ordered by name, to the output of `select_canonical_names`."""
    return with_row_number(names_df, ["name"], "id").withColumn("id", col("id") + above)


def join_lookup_fields(
    df: DataFrame, column: str, lookup_df: DataFrame, **fields: str
) -> DataFrame:
    """Join on the normalized text column to add lookup fields, e.g. ``category_id="id"``."""
    output_cols = (col(field).alias(name) for name, field in fields.items())
    fields_df = lookup_df.select(col("key").alias("_key"), *output_cols)
    return join_one(
        df.withColumn("_key", normalize_key(column)), fields_df, "_key"
    ).drop("_key")
