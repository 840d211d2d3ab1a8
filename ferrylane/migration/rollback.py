"""Rollback: delete exactly the rows that the migration inserted into the target."""

from dataclasses import dataclass

from ferrylane.migration.ledger import Ledger
from ferrylane.migration.loading import ORDER_LOAD
from ferrylane.migration.scope import clear_baseline
from ferrylane.migration.target import (
    CHILD_KEYS,
    ID_MAPPED_ENTITIES,
    SCHEMAS,
    Target,
    id_map_name,
    loaded_name,
)
from ferrylane.migration.verification import missing_parents
from ferrylane.operators.checks import expect_empty, gate
from ferrylane.operators.resumable import Checkpoint
from ferrylane.operators.sieves import few_left_out
from ferrylane.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RollbackResult:
    """Row counts for one table before and after a rollback."""

    table_name: str
    rows_before: int
    rows_removed: int
    rows_after: int


def roll_back(warehouse: Warehouse) -> list[RollbackResult]:
    """Delete the rows listed in the id map and clear the map and checkpoint in a single commit.

    Raises `GateFailed` and changes nothing if any row created by the application, even one
    order line or address, references a migrated row, since a rollback would orphan live data.
    """
    target = Target(warehouse)
    loaded_keys = {
        table: target.loaded_ids(entity)
        for entity, (table, _) in ID_MAPPED_ENTITIES.items()
    }
    loaded_keys |= {child: target.loaded_children(child) for child in CHILD_KEYS}
    remaining = {
        name: few_left_out(
            target.table(name), loaded_keys[name], loaded_keys[name].columns
        )
        for name in reversed(SCHEMAS)
    }
    before = {name: warehouse.count(name) for name in remaining}

    with warehouse.transaction() as draft:
        after = draft.replace_all(remaining)
        gate(warehouse, "rollback", expect_empty(**missing_parents(Target(draft))))
        for name in (
            *map(id_map_name, ID_MAPPED_ENTITIES),
            *map(loaded_name, CHILD_KEYS),
        ):
            draft.drop(name)
        clear_baseline(draft)
        Checkpoint(ORDER_LOAD).store(draft)
        Ledger(warehouse).mark_all_rolled_back(draft)
    return [
        RollbackResult(n, before[n], before[n] - after[n].rows, after[n].rows)
        for n in remaining
    ]
