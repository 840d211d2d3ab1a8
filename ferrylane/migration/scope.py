"""Scope of an incremental run: the records affected since the last verified run.

All other records keep their findings, staged rows and target rows. The affected keys and their
source rows are computed once and persisted for every phase to read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ferrylane.concurrency import map_concurrently
from ferrylane.migration.deletions import DeletedKeys
from ferrylane.migration.impact import affected_keys
from ferrylane.migration.model import CUSTOMER, ORDER, PRODUCT, Entity
from ferrylane.migration.validation import Findings, read_findings
from ferrylane.operators.joins import anti_join
from ferrylane.operators.sieves import only_keys
from ferrylane.sources.raw import RawLayer, Snapshot
from ferrylane.sources.warehouse import Draft, Warehouse

# Products are always processed in full: canonical category names depend on every product.
_SCOPED_ENTITIES = (CUSTOMER, ORDER)
SCOPE_TABLES = [
    f"affected_{e.name}_{kind}" for e in _SCOPED_ENTITIES for kind in ("keys", "rows")
]


def set_baseline(raw: RawLayer, run_id: int) -> None:
    """Record that this run has loaded the entire raw layer into the target and verified it."""
    raw.warehouse.put("baseline", {"run_id": run_id, "batch": raw.last_batch})


def clear_baseline(tables: Draft | Warehouse) -> None:
    """Clear the baseline so that the next validation and later phases process all records."""
    tables.put("baseline", None)
    tables.put("scope", None)


@dataclass(frozen=True)
class Scope:
    """The changes since the baseline run ``run_id``, whose last raw batch was ``batch``."""

    raw: RawLayer
    run_id: int
    batch: int

    @classmethod
    def open(cls, raw: RawLayer, run_id: int) -> "Scope | None":
        """Compute and persist a run's scope. Return None without an earlier run's baseline."""
        baseline = raw.warehouse.get("baseline")
        with raw.warehouse.transaction() as draft:
            if not baseline or baseline["run_id"] == run_id:
                return clear_baseline(draft)
            scope = cls(raw, **baseline)
            if not scope.is_empty:
                scope._store(draft)
            draft.put("scope", baseline)
        return scope

    @classmethod
    def stored(cls, raw: RawLayer) -> "Scope | None":
        """Return the scope persisted by the last validation, if any."""
        baseline = raw.warehouse.get("scope")
        return cls(raw, **baseline) if baseline else None

    @property
    def is_empty(self) -> bool:
        """Whether no source row has changed since the baseline."""
        return not any(
            self.raw.rows_after(name, self.batch) for name in self.raw.tables
        )

    def keys(self) -> dict[Entity, DataFrame]:
        """Return the affected customer and order numbers."""
        return {
            e: self.raw.warehouse.read(f"affected_{e.name}_keys")[[e.key]]
            for e in _SCOPED_ENTITIES
        }

    def shop(self) -> Snapshot:
        """Return the current source rows of the affected records, plus all products."""
        affected_rows = {
            e.table: self.raw.warehouse.read(f"affected_{e.name}_rows")
            for e in _SCOPED_ENTITIES
        }
        return {**affected_rows, PRODUCT.table: self.raw.live(PRODUCT.table)}

    def deleted(self) -> DeletedKeys:
        """Return the keys deleted from the source since the baseline."""
        return {
            name: self.raw.deleted(name, after=self.batch) for name in self.raw.tables
        }

    def standing_findings(self) -> Findings:
        """Return the baseline run's findings for records outside the scope."""
        baseline_findings = read_findings(self.raw.warehouse, self.run_id)
        if self.is_empty:
            return baseline_findings
        return {
            entity: anti_join(
                baseline_findings[entity],
                keys.select(entity.source_key()),
                "source_key",
            )
            for entity, keys in self.keys().items()
        }

    def _store(self, draft: Draft) -> None:
        def write_keys(entity: Entity, keys: DataFrame) -> DataFrame:
            return draft.replace(f"affected_{entity.name}_keys", keys).frame

        def write_rows(entity: Entity, keys: DataFrame) -> None:
            affected_rows = only_keys(self.raw.live(entity.table), keys, entity.key)
            draft.replace(f"affected_{entity.name}_rows", affected_rows)

        keys_by_entity = affected_keys(self.raw, self.batch, write_keys)
        map_concurrently(
            draft.spark,
            write_rows,
            {entity: keys_by_entity[entity] for entity in _SCOPED_ENTITIES},
        )
