"""Convert an all-string payment import into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim, upper

from ferrylane.errors import GateFailed
from ferrylane.functions.money import is_amount, parse_amount
from ferrylane.functions.temporal import (
    PAYMENT_DATE_FORMATS,
    matches_date_format,
    parse_date,
)
from ferrylane.functions.text import is_null_or_mismatch
from ferrylane.operators.checks import Check, expect_empty, gate
from ferrylane.operators.comparison import multiset_difference
from ferrylane.operators.rules import TypeConversion, ValidationRule
from ferrylane.plans.workspace import get_or_create_warehouse
from ferrylane.sources.tables import read_table
from ferrylane.sources.warehouse import Warehouse

MAX_REJECT_PERCENT = 1


def build_payment_conversion() -> TypeConversion:
    """Build the payment casts and validation rules. Each column violates at most one rule."""
    paid_on = parse_date("paid_on", PAYMENT_DATE_FORMATS)
    amount = parse_amount("amount")
    currency = upper(trim("currency"))
    date_format_ok = matches_date_format("paid_on", PAYMENT_DATE_FORMATS).eqNullSafe(
        True
    )
    amount_format_ok = is_amount("amount").eqNullSafe(True)
    rules = [
        ValidationRule(
            "date_format",
            "paid_on",
            ~date_format_ok,
            "expected YYYY-MM-DD or DD/MM/YYYY",
        ),
        ValidationRule(
            "date_invalid", "paid_on", date_format_ok & paid_on.isNull(), "no such day"
        ),
        ValidationRule("amount_format", "amount", ~amount_format_ok, "not a number"),
        ValidationRule(
            "amount_overflow", "amount", amount_format_ok & amount.isNull(), "too large"
        ),
        ValidationRule(
            "amount_not_positive", "amount", amount <= 0, "must be above zero"
        ),
        ValidationRule(
            "currency_format",
            "currency",
            is_null_or_mismatch(currency, "[A-Z]{3}"),
            "expected three letters",
        ),
    ]
    typed_columns = {"paid_on": paid_on, "amount": amount, "currency": currency}
    return TypeConversion("payment_id", typed_columns, rules)


def convert_payments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish typed payments and quarantine invalid rows, if at most 1 percent are rejected.

    Every source id must appear in exactly one of the two tables. If either check fails, nothing is
    published, the failure is recorded, and an empty DataFrame is returned.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    source = read_table(spark, data_dir, "legacy_payments")
    conversion = build_payment_conversion()
    tables = {
        "payment": conversion.converted(source),
        "payment_quarantine": conversion.quarantined(source),
    }
    key = conversion.key
    try:
        with warehouse.transaction() as draft:
            valid, quarantined = draft.replace_all(tables).values()
            source_count = source.count()
            max_rejects = source_count * MAX_REJECT_PERCENT // 100
            reject_count = source_count - valid.rows
            output_ids = valid.frame.select(key).union(
                quarantined.frame.select(key).distinct()
            )
            checks = [
                Check(
                    "rejected",
                    f"at most {max_rejects}",
                    reject_count,
                    reject_count <= max_rejects,
                ),
                *expect_empty(
                    misplaced_ids=multiset_difference(source.select(key), output_ids)
                ),
            ]
            gate(warehouse, "convert_payments", checks)
    except GateFailed:
        return tables["payment"].select(key, *conversion.typed).filter(lit(False))
    return warehouse.read("payment").select(key, *conversion.typed)


def payment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment value that failed conversion, with the reason, for the data owners."""
    quarantined = build_payment_conversion().quarantined(
        read_table(spark, data_dir, "legacy_payments")
    )
    return quarantined.select(
        "payment_id", "column_name", "raw_value", col("rule").alias("error")
    )
