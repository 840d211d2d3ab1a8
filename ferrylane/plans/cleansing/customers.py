"""Legacy customer jobs outside the migration: record linkage, flag parsing and data masking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lower

from ferrylane.concurrency import run_concurrently
from ferrylane.functions.contacts import (
    parse_address,
    is_address,
    strict_phone,
    valid_email,
)
from ferrylane.functions.text import folded, parse_boolean, single_spaced
from ferrylane.migration.masking import mask_customers
from ferrylane.migration.model import CUSTOMER
from ferrylane.migration.staging import clean_customers, build_customer_aliases
from ferrylane.migration.validation import filter_valid_customers, validate_snapshot
from ferrylane.operators.checks import Check, gate
from ferrylane.operators.comparison import compute_fingerprint, collect_fingerprints
from ferrylane.operators.components import find_connected_components
from ferrylane.operators.similarity import find_similar_pairs
from ferrylane.plans.workspace import get_or_create_warehouse
from ferrylane.sources.parquet import materialize, scratch_tables
from ferrylane.sources.tables import read_table
from ferrylane.sources.warehouse import Draft, Warehouse

MAX_EDITS = 2

# Lowercase representations of boolean flags found in databases and files.
TRUE_FLAGS = ("a", "1", "y", "yes", "t", "true")
FALSE_FLAGS = ("i", "0", "n", "no", "f", "false")


def fuzzy_customer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs with equal zip and city and at most two edits across name and street."""
    customers = read_table(spark, data_dir, "legacy_customers").filter(
        is_address("address")
    )
    records = customers.select(
        "cust_no",
        folded("email").alias("email"),
        folded(single_spaced("full_name")).alias("name"),
        *(
            lower(value).alias(field)
            for field, value in parse_address("address").items()
        ),
    ).filter(col("name") != "")
    # Intermediate tables contain PII (names and emails), so only the result is retained.
    with scratch_tables(spark) as store:
        match_args = ["zip", "city"], ["name", "street"]
        matches = find_similar_pairs(
            records, "cust_no", *match_args, MAX_EDITS, store=store
        ).select(
            col("a.cust_no").alias("cust_no_a"),
            col("b.cust_no").alias("cust_no_b"),
            "name_distance",
            "street_distance",
            (col("a.email") == col("b.email")).eqNullSafe(True).alias("same_email"),
        )
        return materialize(matches).frame


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers transitively linked by email or phone, to evaluate a broader merge rule."""
    link_keys = {"email": valid_email("email"), "phone": strict_phone("phone")}
    return find_connected_components(
        read_table(spark, data_dir, "legacy_customers"), "cust_no", link_keys
    )


def flags_to_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each customer's ``active`` flag as a boolean; unrecognized values become null."""
    customers = read_table(spark, data_dir, "legacy_customers")
    is_active = parse_boolean("active", TRUE_FLAGS, FALSE_FLAGS)
    is_unparseable = isnotnull("active") & is_active.isNull()
    return customers.select(
        "cust_no", is_active.alias("is_active"), is_unparseable.alias("unreadable")
    )


def masked_rehearsal_copy(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish masked customers after verifying that validation findings and merges are unchanged.

    Masking is deterministic for a given secret. The default secret is the fingerprint of the whole
    unmasked table, which requires all the real data to compute and is never stored. Pass a secret
    to keep masked values stable as the data changes.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    customers = read_table(spark, data_dir, "legacy_customers")
    code_map = read_table(spark, data_dir, "code_map")

    def mask_and_fingerprint(txn: Draft) -> dict[str, tuple]:
        masked_df = mask_customers(
            customers, secret or compute_fingerprint(customers).first().fingerprint
        )
        return _fingerprint_migration_results(
            txn.replace("masked_customers", masked_df).frame, code_map
        )

    with warehouse.transaction() as txn:
        expected, actual = run_concurrently(
            spark,
            lambda: _fingerprint_migration_results(customers, code_map),
            lambda: mask_and_fingerprint(txn),
        )
        checks = [Check.equal(name, expected[name], actual[name]) for name in expected]
        gate(warehouse, "mask_customers", checks)
    return warehouse.read("masked_customers").drop("updated_at")


def _fingerprint_migration_results(
    customers: DataFrame, code_map: DataFrame
) -> dict[str, tuple]:
    """Fingerprint the validation findings and merges the migration produces for these customers."""
    findings = validate_snapshot({CUSTOMER.table: customers}, code_map)[CUSTOMER]
    valid_customers = filter_valid_customers(customers, code_map)
    merges = build_customer_aliases(
        valid_customers, clean_customers(valid_customers, code_map)
    )
    return collect_fingerprints(
        {"findings": findings.select("source_key", "rule"), "merges": merges}
    )
