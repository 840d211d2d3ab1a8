"""Run the migration phases in order, enforce their quality gates, and update the run ledger."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from ferrylane.concurrency import run_concurrently
from ferrylane.errors import GateFailed, PhaseDependencyError
from ferrylane.migration import staging
from ferrylane.migration.cutover import late_rows, run_smoke_tests
from ferrylane.migration.deletions import (
    DeletedKeys,
    apply_deletions,
    find_unapplied_deletions,
)
from ferrylane.migration.ledger import DONE, FAILED, PHASES, RUNNING, Ledger
from ferrylane.migration.loading import ORDER_LOAD, load_target
from ferrylane.migration.model import (
    ORDER_HEADERS_TABLE,
    ORDER,
    order_headers,
    get_raw_layer,
)
from ferrylane.migration.reconciliation import reconcile
from ferrylane.migration.scope import Scope, clear_baseline, set_baseline
from ferrylane.migration.target import Target
from ferrylane.migration.validation import (
    MAX_REJECT_PERCENT,
    Findings,
    RejectRate,
    validate_snapshot,
    quarantine,
    reject_rates,
    get_rejected_keys,
    write_findings,
    read_findings,
)
from ferrylane.migration.verification import (
    KnownOutcome,
    check_known_outcomes,
    repeated_ids,
    verify,
)
from ferrylane.operators.checks import (
    Check,
    expect_empty,
    gate,
    record,
    read_check_results,
)
from ferrylane.operators.comparison import fingerprint
from ferrylane.operators.resumable import Checkpoint
from ferrylane.sources.raw import FIRST_BATCH_ID, Snapshot
from ferrylane.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Settings:
    """Configuration options for a migration."""

    max_reject_percent: float = MAX_REJECT_PERCENT
    known_outcomes: Sequence[KnownOutcome] = ()
    # By default, order load commits are sized by bytes.
    orders_per_commit: int | None = None
    # Make delta runs validate, stage, load and verify all records, not only the affected ones.
    reprocess_all: bool = False
    # Make delta runs compare full rows instead of relying on update timestamps.
    delta_by_content: bool = False


class Migration:
    """Orchestrates a migration whose state is stored entirely in one warehouse.

    A failed quality gate raises `GateFailed` and marks the run as failed; fix the cause and
    call `retry`. After any other interruption, call the same method again to resume from the first
    unfinished phase.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings | None = None):
        self.warehouse = warehouse
        self.settings = settings or Settings()
        self.ledger = Ledger(warehouse)
        self.raw = get_raw_layer(warehouse)
        self.target = Target(warehouse)

    def full(self, source: Snapshot, code_map: DataFrame) -> None:
        """Run a full migration, reusing an earlier run's extract if there is one."""
        self.begin("full", source, code_map)
        self.finish()

    def delta(self, source: Snapshot, code_map: DataFrame | None = None) -> None:
        """Incrementally migrate the source changes since the last extract."""
        self.begin("delta", source, code_map)
        self.finish()

    def cutover(
        self, source: Snapshot, code_map: DataFrame | None = None
    ) -> list[Check]:
        """Run the final delta from the frozen source, smoke test the target, and decide go/no-go.

        Returns every criterion, even after a failed gate. The last, ``go``, counts the failed
        criteria, and also requires that all phases are done and all stored checks passed.
        """
        self.begin("cutover", source, code_map)
        with suppress(GateFailed):
            self.finish()
        with self.ledger.phase("decide"):
            criteria = self._cutover_criteria(source)
            failure_count = sum(not check.ok for check in criteria)
            criteria.append(
                Check(
                    "go",
                    0,
                    failure_count,
                    not failure_count and self._all_phases_passed(),
                )
            )
            passed = record(
                self.warehouse, "decide", criteria, self.ledger.current.run_id
            )
        self.ledger.mark(DONE if passed else FAILED)
        return criteria

    def begin(
        self, kind: str, source: Snapshot, code_map: DataFrame | None = None
    ) -> None:
        """Open a run and execute its extract phase. No later phase reads the source."""
        self.ledger.open(kind)
        if not self.ledger.done_phases():
            self.run_phase("extract", source, code_map)

    def finish(self) -> None:
        """Run the remaining phases of the latest run."""
        pending = PHASES[len(self.ledger.done_phases()) :]
        for index, phase in enumerate(pending):
            try:
                self.run_phase(phase)
            except GateFailed:
                for downstream_phase in pending[index + 1 :]:
                    self.ledger.refuse(downstream_phase)
                raise
        self._close_if_complete()

    def retry(self, code_map: DataFrame | None = None) -> None:
        """Rerun all phases after extract as a new attempt, optionally with a corrected code map."""
        self.ledger.reopen()
        # The fix may have changed a rule, which can affect any record.
        clear_baseline(self.warehouse)
        self._store_code_map(code_map)
        self.finish()

    def run_phase(
        self,
        phase: str,
        source: Snapshot | None = None,
        code_map: DataFrame | None = None,
    ) -> None:
        """Run or rerun one phase of the latest run. Only ``extract`` uses the inputs."""
        steps = {
            "extract": lambda: self._extract(source, code_map),
            "validate": self._validate,
            "transform": self._transform,
            "reconcile": self._reconcile,
            "load": self._load,
            "verify": self._verify,
        }
        step = steps[phase]
        try:
            with self.ledger.phase(phase):
                if self.ledger.current.status != RUNNING:
                    self.ledger.mark(RUNNING)
                step()
        except GateFailed:
            self.ledger.mark(FAILED)
            raise
        self._close_if_complete()

    def current_shop(self) -> Snapshot:
        """Return the current source snapshot from the raw layer."""
        return {name: self.raw.live(name) for name in self.raw.tables}

    def findings(self) -> Findings:
        """Return the validation findings quarantined by the latest run."""
        return read_findings(self.warehouse, self.ledger.current.run_id)

    def _close_if_complete(self) -> None:
        """Mark the run done after its last phase. A cutover stays open until its go/no-go."""
        run = self.ledger.current
        if (
            run.status == RUNNING
            and run.kind != "cutover"
            and self.ledger.done_phases() == PHASES
        ):
            self.ledger.mark(DONE)

    def _extract(self, source: Snapshot | None, code_map: DataFrame | None) -> None:
        if source is None or (code_map is None and "code_map" not in self.warehouse):
            raise PhaseDependencyError(
                "extract needs the source tables, and at first the code map too"
            )
        run = self.ledger.current

        def ingest_source() -> None:
            if run.kind == "full":
                self.raw.land_full(source, run.run_id)
            else:
                self.raw.land_delta(source, self.settings.delta_by_content)

        run_concurrently(
            self.warehouse.spark, ingest_source, lambda: self._store_code_map(code_map)
        )

    def _store_code_map(self, code_map: DataFrame | None) -> None:
        if code_map is None:
            return
        with self.warehouse.transaction() as draft:
            result = draft.replace(
                "code_map", code_map, content=fingerprint(*code_map.columns)
            )
            if result.metrics["content"] != draft.get("code_map_content"):
                # A changed code map can affect any record.
                draft.put("code_map_content", result.metrics["content"])
                clear_baseline(draft)

    def _validate(self) -> None:
        run = self.ledger.current
        if run.kind == "full" or self.settings.reprocess_all:
            clear_baseline(self.warehouse)
        scope = Scope.open(self.raw, run.run_id)
        if self._nothing_changed():
            write_findings(self.warehouse, run.run_id, scope.standing_findings())
        else:
            self.warehouse.put(
                "reject_rates", list(map(astuple, self._quarantine(scope)))
            )
        rates = (RejectRate(*rate) for rate in self.warehouse.get("reject_rates"))
        self._gate(
            "validate", [rate.check(self.settings.max_reject_percent) for rate in rates]
        )

    def _quarantine(self, scope: Scope | None) -> list[RejectRate]:
        full_snapshot = self.current_shop()
        code_map = self.warehouse.read("code_map")
        run_id = self.ledger.current.run_id
        if not scope:
            snapshot = {
                **full_snapshot,
                ORDER_HEADERS_TABLE: self.warehouse.save(
                    ORDER_HEADERS_TABLE, order_headers(full_snapshot)
                ),
            }
            return reject_rates(
                snapshot, quarantine(self.warehouse, run_id, snapshot, code_map)
            )
        partial_findings = (
            validate_snapshot(scope.shop(), code_map, full_snapshot),
            scope.standing_findings(),
        )
        return reject_rates(
            full_snapshot, write_findings(self.warehouse, run_id, *partial_findings)
        )

    def _transform(self) -> None:
        if self._nothing_changed():
            return
        inputs = self._shop_in_scope(), self.findings(), self.warehouse.read("code_map")
        with self.warehouse.transaction() as draft:
            if scope := Scope.stored(self.raw):
                staging.restage_affected_records(draft, *inputs, scope.keys())
            else:
                staging.rebuild_staging(draft, *inputs)
            Checkpoint(ORDER_LOAD).store(draft)

    def _reconcile(self) -> None:
        """Reconcile the full dataset, which also confirms that no change was missed."""
        staged = staging.read_staged_tables(self.warehouse)
        cached_checks = self._standing_checks("reconcile")
        self._gate(
            "reconcile",
            cached_checks or reconcile(self.current_shop(), self.findings(), staged),
        )

    def _load(self) -> None:
        if self._nothing_changed():
            return
        run_id = self.ledger.current.run_id
        load_target(
            self.warehouse,
            self._staged_in_scope(),
            run_id,
            self.settings.orders_per_commit,
        )
        if deleted_keys := self._deleted():
            apply_deletions(
                self.warehouse, deleted_keys, get_rejected_keys(self.findings(), ORDER)
            )
        self.warehouse.compact()

    def _verify(self) -> None:
        deleted_keys = self._deleted()
        outcomes = self.settings.known_outcomes

        def verify_staged_rows() -> list[Check]:
            rejected_orders = (
                get_rejected_keys(self.findings(), ORDER) if deleted_keys else None
            )
            is_incremental = Scope.stored(self.raw) is not None
            results = verify(
                self.target, self._staged_in_scope(), rejected_orders, is_incremental
            )
            return [result.check() for result in results]

        def verify_keys_and_deletions() -> list[Check]:
            unapplied_deletions = (
                find_unapplied_deletions(self.target, deleted_keys)
                if deleted_keys
                else {}
            )
            return expect_empty(
                repeated_ids=repeated_ids(self.target), **unapplied_deletions
            )

        def verify_outcomes() -> list[Check]:
            return check_known_outcomes(self.target.under_old_keys, outcomes)

        cached_checks = self._standing_checks("verify")
        steps = (
            [verify_outcomes]
            if cached_checks
            else [verify_staged_rows, verify_keys_and_deletions, verify_outcomes]
        )
        check_groups = [cached_checks, *run_concurrently(self.warehouse.spark, *steps)]
        self._gate(
            "verify",
            list({c.name: c for checks in check_groups for c in checks}.values()),
        )
        set_baseline(self.raw, self.ledger.current.run_id)

    def _nothing_changed(self) -> bool:
        scope = Scope.stored(self.raw)
        return scope is not None and scope.is_empty

    def _standing_checks(self, phase: str) -> list[Check]:
        """Return the last verified run's checks for a phase, if no source row has changed since."""
        if not self._nothing_changed():
            return []
        lookup_key = (Scope.stored(self.raw).run_id, phase)
        previous_results = (
            c
            for c in read_check_results(self.warehouse)
            if (c["run_id"], c["step"]) == lookup_key
        )
        checks = [
            Check(c["check_name"], c["expected"], c["actual"], c["ok"])
            for c in previous_results
        ]
        return checks if all(check.ok for check in checks) else []

    def _shop_in_scope(self) -> Snapshot:
        if scope := Scope.stored(self.raw):
            return scope.shop()
        return {
            **self.current_shop(),
            ORDER_HEADERS_TABLE: self.warehouse.read(ORDER_HEADERS_TABLE),
        }

    def _staged_in_scope(self) -> staging.StagedTables:
        if Scope.stored(self.raw) and not self._nothing_changed():
            return staging.read_restaged_tables(self.warehouse)
        return staging.read_staged_tables(self.warehouse)

    def _deleted(self) -> DeletedKeys:
        if scope := Scope.stored(self.raw):
            return scope.deleted()
        if self.raw.last_batch == FIRST_BATCH_ID:
            return {}
        return {name: self.raw.deleted(name) for name in self.raw.tables}

    def _gate(self, phase: str, checks: Sequence[Check]) -> None:
        gate(self.warehouse, phase, checks, self.ledger.current.run_id)

    def _cutover_criteria(self, source: Snapshot) -> list[Check]:
        rates = [RejectRate(*rate) for rate in self.warehouse.get("reject_rates")]
        late_rows_check, smoke_checks = run_concurrently(
            self.warehouse.spark,
            lambda: late_rows(self.raw, source),
            lambda: run_smoke_tests(self.warehouse),
        )
        threshold = self.settings.max_reject_percent
        reject_rate_checks = (
            Check(
                f"rejected_{r.entity}",
                f"at most {threshold}%",
                r.rejected,
                r.check(threshold).ok,
            )
            for r in rates
        )
        return [late_rows_check, *reject_rate_checks, *smoke_checks]

    def _all_phases_passed(self) -> bool:
        run_id = self.ledger.current.run_id
        checks = read_check_results(self.warehouse)
        run_checks = (
            check
            for check in checks
            if check["run_id"] == run_id and check["step"] in PHASES
        )
        return self.ledger.done_phases() == PHASES and all(
            check["ok"] for check in run_checks
        )
