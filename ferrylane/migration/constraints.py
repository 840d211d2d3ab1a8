"""Validate the target tables against the constraints a relational database would enforce.

These checks are non-blocking: the migration rules allow violating rows to load, and the report
surfaces them to the team before they affect the application.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from ferrylane.concurrency import run_concurrently, map_concurrently
from ferrylane.functions.text import matches
from ferrylane.migration.model import get_code_mappings
from ferrylane.migration.target import CHILD_KEYS, FOREIGN_KEYS, SCHEMAS, Target
from ferrylane.operators.constraints import ForeignKey, find_duplicate_keys
from ferrylane.operators.frames import union_with_label, union_all
from ferrylane.operators.sieves import only_keys
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.warehouse import Warehouse

VIOLATIONS = "target_violations"
CONSTRAINT_COUNTS = "target_constraints"

# Target model constraints: maximum string lengths in code points, nullable columns, unique keys
# (each reported under its last column) and check constraints.
MAX_LENGTHS = {
    "customer": {
        "email": 255,
        "first_name": 100,
        "last_name": 100,
        "phone": 20,
        "country_code": 2,
    },
    "address": {"street": 200, "zip": 10, "city": 100},
    "category": {"name": 100},
    "product": {"sku": 20, "title": 200},
    "orders": {"order_no": 20, "status": 20},
    "order_line": {},
}
NULLABLE_COLUMNS = ("last_name", "phone", "legacy_cust_no")
UNIQUE_KEYS = {
    "customer": [["email"], ["legacy_cust_no"]],
    "address": [["customer_id"]],
    "category": [["name"]],
    "product": [["sku"]],
    "orders": [["order_no"]],
    "order_line": [["order_id", "line_no"]],
}
CHECKS: dict[str, Callable[[Column], Column]] = {
    "phone": lambda phone: matches(phone, r"\+[1-9][0-9]{7,14}"),
    "status": lambda status: status.isin("new", "paid", "shipped", "cancelled"),
    **dict.fromkeys(
        ["price_cents", "qty", "unit_price_cents"], lambda amount: amount > 0
    ),
}


def validate_constraints(warehouse: Warehouse) -> DataFrame:
    """Return ``checked`` and ``violations`` counts and an ``ok`` flag per table, column and rule.

    Persists this summary and the ``row_key`` of every violating row. Nulls violate only
    ``not_null``.
    """
    results = {name: _find_violations(warehouse, name) for name in SCHEMAS}
    with warehouse.transaction() as txn:
        violations_df = union_with_label(
            "table_name", {name: df for name, (df, _) in results.items()}
        )
        stored_df, row_counts = run_concurrently(
            txn.spark,
            lambda: txn.replace(VIOLATIONS, violations_df).frame,
            lambda: map_concurrently(
                txn.spark, lambda name, _: warehouse.count(name), SCHEMAS
            ),
        )
        summary_rows = (
            stored_df.groupBy("table_name", "column_name", "rule").count().collect()
        )
        violation_counts = {
            tuple(constraint): count for *constraint, count in summary_rows
        }
        constraints = [
            (name, *rule) for name, (_, rules) in results.items() for rule in rules
        ]
        report_df = create_local_df(
            txn.spark,
            [
                (
                    *c,
                    row_counts[c[0]],
                    violation_counts.get(c, 0),
                    c not in violation_counts,
                )
                for c in constraints
            ],
            "table_name string, column_name string, rule string, checked bigint,"
            " violations bigint, ok boolean",
        )
        return txn.replace(CONSTRAINT_COUNTS, report_df.coalesce(1)).frame


def _find_violations(
    warehouse: Warehouse, table_name: str
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Return a table's violations and all (column, rule) pairs that apply to it.

    Unique and foreign keys are checked on key columns alone; only violating rows are then fetched.
    """
    target = Target(warehouse)
    table_df = target.table(table_name)
    violation_conditions = {
        (c, "not_null"): isnull(c)
        for c in table_df.columns
        if c not in ("id", *NULLABLE_COLUMNS)
    }
    violation_conditions |= {
        (c, "length"): length(c) > limit for c, limit in MAX_LENGTHS[table_name].items()
    }
    violation_conditions |= {
        (c, "check"): ~CHECKS[c](col(c)) for c in table_df.columns if c in CHECKS
    }
    key_violations = {
        (key[-1], "unique"): only_keys(
            table_df, find_duplicate_keys(table_df, key), key
        )
        for key in UNIQUE_KEYS[table_name]
    }

    parent_keys = {
        c: target.table(parent)[["id"]]
        for child, c, parent in FOREIGN_KEYS
        if child == table_name
    }
    if "country_code" in table_df.columns:
        parent_keys["country_code"] = get_code_mappings(
            warehouse.read("code_map"), "country"
        )[["new_code"]]
    for column, keys_df in parent_keys.items():
        orphan_keys_df = ForeignKey(column, keys_df, keys_df.columns[0]).unknown_keys(
            table_df
        )
        key_violations[column, "reference"] = only_keys(
            table_df, orphan_keys_df, column
        )

    def build_label_columns(column: str, rule: str) -> list[Column]:
        return [lit(column).alias("column_name"), lit(rule).alias("rule")]

    violation_structs = (
        when(condition, struct(*build_label_columns(*rule)))
        for rule, condition in violation_conditions.items()
    )
    row_key = col(CHILD_KEYS.get(table_name, "id")).alias("row_key")
    invalid_df = table_df.filter(reduce(or_, violation_conditions.values()))
    violation_dfs = [
        invalid_df.select(row_key, inline(array_compact(array(*violation_structs))))
    ]
    violation_dfs += [
        df.select(row_key, *build_label_columns(*rule))
        for rule, df in key_violations.items()
    ]
    return union_all(violation_dfs), sorted([*violation_conditions, *key_violations])
