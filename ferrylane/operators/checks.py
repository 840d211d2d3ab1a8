"""Data quality checks and gates. Each result is stored with its expected and actual value."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_timestamp

from ferrylane.concurrency import run_concurrently
from ferrylane.errors import GateFailed
from ferrylane.operators.frames import log
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.warehouse import TableReader, Warehouse

_CHECK_SCHEMA = (
    "run_id bigint, step string, check_name string, expected string, actual string, ok boolean,"
    " checked_at string"
)


@dataclass(frozen=True)
class Check:
    """The result of a single data quality check."""

    name: str
    expected: Any
    actual: Any
    ok: bool

    @classmethod
    def equal(cls, name: str, expected: Any, actual: Any) -> "Check":
        """Check that two values are equal. Two ``None`` values count as equal."""
        return cls(name, expected, actual, expected == actual)

    @classmethod
    def positive(cls, name: str, actual: int) -> "Check":
        """Check that a value is greater than zero."""
        return cls(name, "above 0", actual, actual > 0)


def expect_empty(**violation_dfs: DataFrame) -> list[Check]:
    """Return one check per DataFrame, which passes if the DataFrame is empty."""
    spark = next(iter(violation_dfs.values())).sparkSession
    counts = run_concurrently(spark, *(df.count for df in violation_dfs.values()))
    return [
        Check.equal(name, 0, count)
        for name, count in zip(violation_dfs, counts, strict=True)
    ]


def record(
    warehouse: Warehouse, step: str, checks: Sequence[Check], run_id: int | None = None
) -> bool:
    """Overwrite the stored check results for this run and step, and return whether all passed."""
    other_results = [
        c
        for c in read_check_results(warehouse)
        if (c["run_id"], c["step"]) != (run_id, step)
    ]
    new_results = [
        {
            "run_id": run_id,
            "step": step,
            "check_name": check.name,
            "expected": None if check.expected is None else str(check.expected),
            "actual": None if check.actual is None else str(check.actual),
            "ok": check.ok,
            "checked_at": utc_now_iso(),
        }
        for check in checks
    ]
    warehouse.put("checks", other_results + new_results)
    for check in checks:
        log_fn = log.info if check.ok else log.warning
        log_fn("%s: %s", step, _format_check(check))
    return all(check.ok for check in checks)


def gate(
    warehouse: Warehouse,
    step: str,
    checks: Sequence[Check],
    run_id: int | None = None,
    enforce: bool = True,
) -> None:
    """Record the checks and raise `GateFailed` if any failed.

    If ``enforce`` is false, failures only log a warning. Inside a transaction, the error prevents
    the draft from being committed, but the check results are still persisted.
    """
    if not record(warehouse, step, checks, run_id) and enforce:
        raise GateFailed(step, "; ".join(_format_check(c) for c in checks if not c.ok))


def read_check_results(reader: TableReader) -> list[dict[str, Any]]:
    """Return all stored check results."""
    return reader.get("checks", [])


def read_check_results_df(reader: TableReader) -> DataFrame:
    """Return all stored check results as a DataFrame."""
    results_df = create_local_df(
        reader.spark, read_check_results(reader), _CHECK_SCHEMA
    )
    return results_df.withColumn("checked_at", to_timestamp("checked_at"))


def utc_now_iso() -> str:
    """Return the current UTC time in ISO 8601, the timestamp format used in control metadata."""
    return datetime.now(timezone.utc).isoformat()


def _format_check(check: Check) -> str:
    status = "passed" if check.ok else "failed"
    return f"{check.name} {status} (expected {check.expected}, found {check.actual})"
