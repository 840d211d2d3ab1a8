"""Read-only profiling of the legacy shop's data, run before defining validation rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    lit,
    lower,
    trim,
    try_divide,
    zeroifnull,
)

from ferrylane.functions.contacts import LOOSE_EMAIL_PATTERN, is_address
from ferrylane.functions.text import folded, matches, count_tokens
from ferrylane.migration.model import CUSTOMER, PRODUCT, SOURCE_TABLES, Entity
from ferrylane.operators.constraints import find_duplicate_keys
from ferrylane.operators.frames import union_with_label, summarize, union_all
from ferrylane.operators.joins import anti_join
from ferrylane.operators.profiling import problem_counts
from ferrylane.sources.raw import Snapshot


def volumes(source: Snapshot) -> DataFrame:
    """Return row and record counts, rows per record, and oldest and newest change per table."""
    table_stats = {}
    for name, table in SOURCE_TABLES.items():
        changed_at = table.changed_at or lit(None).cast("timestamp_ntz")
        record_count = (
            count_distinct(table.keys[0]) if len(table.keys) > 1 else count("*")
        )
        table_stats[name] = source[name].agg(
            count("*").alias("row_count"),
            record_count.alias("records"),
            F.min(changed_at).alias("oldest_change"),
            F.max(changed_at).alias("newest_change"),
        )
    ratio = try_divide(col("row_count").cast("decimal(19,0)"), "records").cast(
        "decimal(21,2)"
    )
    return union_with_label("table_name", table_stats).withColumn(
        "rows_per_record", ratio
    )


def compute_quality_metrics(source: Snapshot) -> DataFrame:
    """Return volume and data quality metrics as ``metric``, ``amount`` and ``example``."""
    all_rows = lit(True)
    order_metrics = {
        "lines": {"amount": count("*"), "example": F.min("order_no")},
        "orders": {"amount": count_distinct("order_no"), "example": F.min("order_no")},
    }
    return union_all(
        [
            *_customer_metrics(source["customers"]),
            problem_counts(source["products"], {"products": (all_rows, "sku")}),
            summarize(source["order_lines"], "metric", order_metrics),
            _orphan_metrics(source, CUSTOMER),
            _orphan_metrics(source, PRODUCT),
        ]
    )


def _customer_metrics(customers_df: DataFrame) -> list[DataFrame]:
    email = col("email")
    format_checks = {
        "customers": (lit(True), "cust_no"),
        "email_invalid": (~matches(email, LOOSE_EMAIL_PATTERN), email),
        "email_upper": (email != lower(email), email),
        "email_padded": (email != trim(email), email),
        "address_unparseable": (~is_address("address").eqNullSafe(True), "address"),
    }
    duplicates_df = find_duplicate_keys(
        customers_df.select(folded(email).alias("email")), ["email"]
    )
    extra_rows = zeroifnull(F.sum(col("holders") - 1))
    duplicate_metrics = {
        "duplicate_groups": {"amount": count("*"), "example": F.min(email)},
        "duplicate_extra": {"amount": extra_rows, "example": F.min(email)},
    }
    word_count_label = concat(lit("name_words_"), count_tokens("full_name")).alias(
        "metric"
    )
    names_by_word_count = customers_df.filter(isnotnull("full_name")).groupBy(
        word_count_label
    )
    return [
        problem_counts(customers_df, format_checks),
        summarize(duplicates_df, "metric", duplicate_metrics),
        names_by_word_count.agg(
            count("*").alias("amount"), F.min("full_name").alias("example")
        ),
    ]


def _orphan_metrics(source: Snapshot, parent: Entity) -> DataFrame:
    references_df = source["order_lines"].groupBy("order_no", parent.key).count()
    orphans_df = anti_join(references_df, source[parent.table], parent.key)
    counts = {"lines": zeroifnull(F.sum("count")), "orders": count_distinct("order_no")}
    metrics = {
        f"unknown_{parent.name}_{unit}": {
            "amount": amount,
            "example": F.min("order_no"),
        }
        for unit, amount in counts.items()
    }
    return summarize(orphans_df, "metric", metrics)
