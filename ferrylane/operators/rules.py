"""Row-level validation: evaluate a table's rules in one pass and report each row's violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    when,
)

from ferrylane.functions import ColumnOrName
from ferrylane.operators.frames import stack_entries

REJECT = "REJECT"
WARN = "WARN"


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """A validation rule for one column. A row violates it when ``broken`` is true.

    ``REJECT`` excludes the record from the target; ``WARN`` loads it without the invalid value.
    """

    name: str
    column: str
    broken: Column
    message: str
    severity: str = REJECT


def has_violation(rules: Sequence[ValidationRule]) -> Column:
    """Return whether the row violates any rule. The result is never null."""
    return reduce(or_, (rule.broken for rule in rules)).eqNullSafe(True)


def is_rejected(rules: Sequence[ValidationRule]) -> Column:
    """Return whether the row violates any ``REJECT`` rule. The result is never null."""
    return has_violation([rule for rule in rules if rule.severity == REJECT])


def first_violated_rule(rules: Sequence[ValidationRule]) -> Column:
    """Return the name of the first rule the row violates, or null if there is none."""
    return coalesce(*(when(rule.broken, rule.name) for rule in rules))


def findings(
    df: DataFrame, keys: Sequence[ColumnOrName], rules: Sequence[ValidationRule]
) -> DataFrame:
    """Return one row per violation: keys, rule, column_name, raw_value, severity and message."""
    details_by_rule = {
        rule.name: {
            "column_name": lit(rule.column),
            "raw_value": col(rule.column).cast("string"),
            "severity": lit(rule.severity),
            "message": lit(rule.message),
            "_broken": rule.broken,
        }
        for rule in rules
    }
    invalid_df = df.filter(has_violation(rules))
    return (
        invalid_df.select(*keys, stack_entries("rule", details_by_rule))
        .filter("_broken")
        .drop("_broken")
    )


@dataclass(frozen=True, eq=False)
class TypeConversion:
    """Casts for string columns, with the validation rules a row must pass to be converted."""

    key: str
    typed: Mapping[str, Column]
    rules: Sequence[ValidationRule]

    def converted(self, df: DataFrame) -> DataFrame:
        """Return the valid rows, cast to their target types."""
        return df.filter(~has_violation(self.rules)).withColumns(dict(self.typed))

    def quarantined(self, df: DataFrame) -> DataFrame:
        """Return the `findings` for rows that fail validation."""
        return findings(df, [self.key], self.rules)


def concat_rule_names() -> Column:
    """Aggregate the distinct rule names in `findings` into a sorted, comma-separated string."""
    return array_join(sort_array(collect_set("rule")), ",")
