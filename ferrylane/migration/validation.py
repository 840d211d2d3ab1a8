"""Validation phase: find and quarantine source data quality issues, and measure reject rates."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    trim,
    when,
)

from ferrylane.concurrency import map_concurrently
from ferrylane.functions.contacts import is_address, strict_phone, valid_email
from ferrylane.functions.money import PRICE_PATTERN, parse_cents, parse_quantity
from ferrylane.functions.temporal import parse_shop_date
from ferrylane.functions.text import is_null_or_mismatch, folded
from ferrylane.migration.model import (
    CUSTOMER,
    ENTITIES,
    ORDER,
    ORDER_HEADER_COLUMNS,
    PRODUCT,
    Entity,
    get_code_mappings,
    order_headers,
)
from ferrylane.operators.checks import Check
from ferrylane.operators.constraints import find_duplicate_keys
from ferrylane.operators.frames import compact_partitions, union_with_label, union_all
from ferrylane.operators.joins import join_one, with_match_flag
from ferrylane.operators.lookups import translate
from ferrylane.operators.rules import (
    REJECT,
    WARN,
    ValidationRule,
    findings,
    is_rejected,
    concat_rule_names,
)
from ferrylane.operators.sieves import only_keys, apply_bloom_filter, without_keys
from ferrylane.sources.parquet import is_large
from ferrylane.sources.raw import Snapshot
from ferrylane.sources.warehouse import TableReader, Warehouse

MAX_REJECT_PERCENT = 5

Findings = Mapping[Entity, DataFrame]
RowsAndRules = tuple[DataFrame, Sequence[ValidationRule]]


def validate_snapshot(
    snapshot: Snapshot,
    code_map: DataFrame | None,
    full_snapshot: Snapshot | None = None,
) -> Findings:
    """Return the validation findings for every entity whose table is in the snapshot.

    For a partial snapshot, the order lines' foreign keys are checked against ``full_snapshot``.
    """
    parents = _build_parent_rules(snapshot, code_map)
    entity_findings = {
        entity: _evaluate_rules(entity, *rows_and_rules)
        for entity, rows_and_rules in parents.items()
    }
    if full_snapshot is not None:
        parents = _build_parent_rules(full_snapshot, code_map)
    if ORDER.table in snapshot:
        # Use a separate join for each cross-row rule. Each join then shuffles only the line's key
        # and the column being checked, and the format rules need no shuffle at all.
        lines = snapshot[ORDER.table]
        rule_groups = [
            _build_line_rules(lines, code_map),
            _build_header_rules(lines, order_headers(snapshot)),
        ]
        rule_groups += [
            _build_foreign_key_rules(lines, entity, *rows_and_rules)
            for entity, rows_and_rules in parents.items()
        ]
        entity_findings[ORDER] = union_all(
            _evaluate_rules(ORDER, *rows_and_rules) for rows_and_rules in rule_groups
        )
    return entity_findings


def _build_parent_rules(
    snapshot: Snapshot, code_map: DataFrame | None
) -> dict[Entity, RowsAndRules]:
    parents = {}
    if CUSTOMER.table in snapshot:
        parents[CUSTOMER] = _build_customer_rules(snapshot[CUSTOMER.table], code_map)
    if PRODUCT.table in snapshot:
        parents[PRODUCT] = _build_product_rules(snapshot[PRODUCT.table])
    return parents


def filter_valid_customers(customers: DataFrame, code_map: DataFrame) -> DataFrame:
    """Filter out rejected customers without writing to the quarantine."""
    df, rules = _build_customer_rules(customers, code_map)
    return df.filter(~is_rejected(rules)).select(*customers.columns)


def _build_customer_rules(customers: DataFrame, code_map: DataFrame) -> RowsAndRules:
    """Require a valid email, sign-up date and country; only warn on an invalid phone or address."""
    df = translate(
        customers,
        folded("country"),
        get_code_mappings(code_map, "country"),
        "country_code",
    )
    is_invalid_phone = isnotnull("phone") & strict_phone("phone").isNull()
    return df, [
        ValidationRule(
            "email_format",
            "email",
            valid_email("email").isNull(),
            "not an e-mail address",
        ),
        _build_date_rule("created"),
        ValidationRule(
            "unmapped_country", "country", isnull("country_code"), "not in the code map"
        ),
        ValidationRule(
            "address_format",
            "address",
            ~is_address("address"),
            "loaded without address",
            WARN,
        ),
        ValidationRule(
            "phone_format", "phone", is_invalid_phone, "loaded without this phone", WARN
        ),
    ]


def _build_product_rules(products: DataFrame) -> RowsAndRules:
    """Require a parseable, positive price."""
    positive_price_rule = ValidationRule(
        "price_not_positive", "price", parse_cents("price") == 0, "must be above zero"
    )
    return products, [_build_amount_rule("price"), positive_price_rule]


def _build_line_rules(lines: DataFrame, code_map: DataFrame) -> RowsAndRules:
    """Require a positive quantity, a valid date and price, and a mapped status."""
    df = translate(
        lines,
        folded("status_code"),
        get_code_mappings(code_map, "order_status"),
        "status",
    )
    quantity = parse_quantity("qty")
    return df, [
        ValidationRule("qty_format", "qty", quantity.isNull(), "not a whole number"),
        ValidationRule("qty_not_positive", "qty", quantity == 0, "must be above zero"),
        _build_date_rule("order_date"),
        _build_amount_rule("unit_price"),
        ValidationRule(
            "unmapped_status", "status_code", isnull("status"), "not in the code map"
        ),
    ]


def _build_header_rules(lines: DataFrame, headers: DataFrame) -> RowsAndRules:
    """Require all lines of an order to have the same header values."""
    inconsistent_lines = only_keys(
        lines, find_duplicate_keys(headers, ["order_no"]), "order_no"
    )
    df = inconsistent_lines.withColumn("header", to_json(struct(*ORDER_HEADER_COLUMNS)))
    return df, [
        ValidationRule(
            "inconsistent_header", "header", lit(True), "the order's lines disagree"
        )
    ]


def _build_foreign_key_rules(
    lines: DataFrame,
    parent: Entity,
    parent_df: DataFrame,
    parent_rules: Sequence[ValidationRule],
) -> RowsAndRules:
    """Require the customer or product referenced by a line to exist and not be rejected."""
    parents = parent_df.select(parent.key, is_rejected(parent_rules).alias("rejected"))
    if is_large(lines):
        # Check each distinct key once, then prefilter to lines with invalid keys before the join.
        key_statuses = join_one(
            lines.select(parent.key).distinct(), parents, parent.key
        )
        parents = key_statuses.filter("rejected IS NOT FALSE")
        lines = apply_bloom_filter(lines, parents, parent.key)
    return join_one(lines, parents, parent.key), [
        ValidationRule(
            f"orphan_{parent.name}",
            parent.key,
            isnull("rejected"),
            f"no such {parent.name}",
        ),
        ValidationRule(
            f"{parent.name}_rejected",
            parent.key,
            col("rejected"),
            f"rejected {parent.name}",
        ),
    ]


def _build_date_rule(column: str) -> ValidationRule:
    return ValidationRule(
        "date_format", column, parse_shop_date(column).isNull(), "not a readable date"
    )


def _build_amount_rule(column: str) -> ValidationRule:
    return ValidationRule(
        "amount_format",
        column,
        is_null_or_mismatch(trim(column), PRICE_PATTERN),
        "not a readable amount",
    )


def _evaluate_rules(
    entity: Entity, df: DataFrame, rules: Sequence[ValidationRule]
) -> DataFrame:
    line_no = col("line_no") if entity is ORDER else lit(None).cast("bigint")
    id_columns = [
        lit(entity.name).alias("entity"),
        entity.source_key(),
        line_no.alias("line_no"),
    ]
    return findings(df, id_columns, rules)


def quarantine(
    warehouse: Warehouse, run_id: int, snapshot: Snapshot, code_map: DataFrame | None
) -> Findings:
    """Validate the snapshot and write the findings, replacing any earlier ones for this run."""
    return write_findings(warehouse, run_id, validate_snapshot(snapshot, code_map))


def write_findings(
    warehouse: Warehouse, run_id: int, *finding_sets: Findings
) -> Findings:
    """Union the sets of findings per entity and write them as the run's quarantine."""
    audit_columns = {
        "run_id": lit(run_id).cast("bigint"),
        "logged_at": current_timestamp(),
    }
    with warehouse.transaction() as draft:

        def write_entity_findings(entity: Entity, _: DataFrame) -> DataFrame:
            df = union_all(
                finding_set[entity].drop(*audit_columns)
                for finding_set in finding_sets
                if entity in finding_set
            )
            output_df = compact_partitions(df).withColumns(audit_columns)
            return draft.append(_table(entity), output_df, label=run_id).frame

        return map_concurrently(draft.spark, write_entity_findings, finding_sets[0])


def read_findings(tables: TableReader, run_id: int | None = None) -> Findings:
    """Read the quarantined findings of one run, or of all runs if ``run_id`` is None."""
    entity_findings = {}
    for entity in (entity for entity in ENTITIES if _table(entity) in tables):
        parts = [
            part
            for part in tables.parts(_table(entity))
            if run_id in (None, part.label)
        ]
        entity_findings[entity] = tables.read_parts(_table(entity), parts)
    return entity_findings


def _table(entity: Entity) -> str:
    return f"findings_{entity.name}"


def filter_rejections(findings_df: DataFrame) -> DataFrame:
    """Return the findings whose severity excludes the record from the target."""
    return findings_df.filter(col("severity") == REJECT)


def get_rejected_keys(entity_findings: Findings, entity: Entity) -> DataFrame:
    """Return the distinct keys of an entity's rejected records."""
    return (
        filter_rejections(entity_findings[entity]).select(entity.typed_key()).distinct()
    )


def get_accepted_rows(
    snapshot: Snapshot, entity_findings: Findings, entity: Entity
) -> DataFrame:
    """Return the source rows of an entity's accepted records."""
    return without_keys(
        snapshot[entity.table], get_rejected_keys(entity_findings, entity), entity.key
    )


@dataclass(frozen=True)
class RejectRate:
    """Total and rejected record counts for an entity."""

    entity: str
    total: int
    rejected: int

    @property
    def percent(self) -> Decimal | None:
        """The percentage rejected, rounded to two decimals, or None if there are no records."""
        if not self.total:
            return None
        return (Decimal(100 * self.rejected) / self.total).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )

    def check(self, max_percent: float = MAX_REJECT_PERCENT) -> Check:
        """Check that the unrounded reject rate does not exceed ``max_percent``."""
        within_threshold = 100 * self.rejected <= Decimal(str(max_percent)) * self.total
        name = f"{self.entity}_reject_percent"
        return Check(name, f"at most {max_percent}", self.percent, within_threshold)


def reject_rates(snapshot: Snapshot, entity_findings: Findings) -> list[RejectRate]:
    """Compute the reject rate of every validated entity in a single Spark job."""
    keys_by_label = {}
    for entity in entity_findings:
        keys_by_label[f"total {entity.name}"] = entity.keys_in(snapshot)
        keys_by_label[f"rejected {entity.name}"] = get_rejected_keys(
            entity_findings, entity
        )
    counts_df = (
        union_with_label(
            "of", {label: keys.select() for label, keys in keys_by_label.items()}
        )
        .groupBy("of")
        .count()
    )
    counts = Counter(dict(counts_df.collect()))
    return [
        RejectRate(
            entity.name,
            counts[f"total {entity.name}"],
            counts[f"rejected {entity.name}"],
        )
        for entity in entity_findings
    ]


def compare_rejections(
    previous_snapshot: Snapshot,
    previous_findings: Findings,
    current_snapshot: Snapshot,
    current_findings: Findings,
) -> DataFrame:
    """Return the ``outcome`` and ``rules_now`` of each record rejected in either of two runs.

    Watch for ``stale`` outcomes: the target retains a version that the source no longer has.
    """
    outcomes = {}
    for entity in current_findings:
        current_rejects = filter_rejections(current_findings[entity]).groupBy(
            entity.typed_key()
        )
        current_rejects = current_rejects.agg(concat_rule_names().alias("rules_now"))
        previous_rejects = get_rejected_keys(previous_findings, entity).withColumn(
            "was_rejected", lit(True)
        )
        keys = previous_rejects.join(current_rejects, entity.key, "full")
        keys = with_match_flag(
            keys, entity.keys_in(previous_snapshot), entity.key, "existed"
        )
        keys = with_match_flag(
            keys, entity.keys_in(current_snapshot), entity.key, "exists"
        )
        outcome = (
            when(~col("exists"), "gone")
            .when(isnull("rules_now"), "released")
            .when(col("was_rejected"), "still_rejected")
            .when(col("existed"), "stale")
            .otherwise("new_reject")
        )
        columns = entity.source_key(), outcome.alias("outcome"), "rules_now"
        outcomes[entity.name] = keys.select(*columns)
    return union_with_label("entity", outcomes)
