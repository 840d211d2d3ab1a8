"""Run individual migration phases to develop and test rules."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ferrylane.migration.model import read_source_snapshot
from ferrylane.migration.staging import StagedTables, rebuild_staging
from ferrylane.migration.validation import Findings, quarantine
from ferrylane.plans.workspace import get_or_create_warehouse
from ferrylane.sources.raw import Snapshot
from ferrylane.sources.tables import read_table
from ferrylane.sources.warehouse import Warehouse


@dataclass(frozen=True, eq=False)
class UngatedRun:
    """Runs phases directly on a snapshot, without the raw layer, ledger or quality gates.

    Phases are lazy: each runs and persists its tables when its result is first accessed.
    """

    warehouse: Warehouse
    shop: Snapshot
    code_map: DataFrame | None
    run_id: int = 0

    @cached_property
    def findings(self) -> Findings:
        """The validation findings, persisted to quarantine on first access."""
        return quarantine(self.warehouse, self.run_id, self.shop, self.code_map)

    @cached_property
    def staged(self) -> StagedTables:
        """The staging tables, rebuilt and persisted on first access."""
        findings = self.findings
        with self.warehouse.transaction() as draft:
            return rebuild_staging(draft, self.shop, findings, self.code_map)


def create_ungated_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, *tables: str
) -> UngatedRun:
    """Create an `UngatedRun` over the given legacy tables, or all of them by default."""
    snapshot = read_source_snapshot(spark, data_dir, "legacy", *tables)
    code_map = (
        None
        if set(snapshot) == {"products"}
        else read_table(spark, data_dir, "code_map")
    )
    return UngatedRun(
        get_or_create_warehouse(spark, data_dir, warehouse), snapshot, code_map
    )
