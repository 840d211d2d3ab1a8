"""Audit trail: report on and archive the control tables, then clean up the working layers."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    nullif,
    sort_array,
    when,
)

from ferrylane.concurrency import run_concurrently, map_concurrently
from ferrylane.errors import PhaseDependencyError
from ferrylane.migration.constraints import CONSTRAINT_COUNTS
from ferrylane.migration.ledger import Ledger
from ferrylane.migration.loading import ORDER_LOAD
from ferrylane.migration.model import ENTITIES, ORDER_HEADERS_TABLE, get_raw_layer
from ferrylane.migration.scope import SCOPE_TABLES, clear_baseline
from ferrylane.migration.staging import STAGED_KEYS, restaged_name, stored_name
from ferrylane.migration.target import Target
from ferrylane.migration.validation import read_findings
from ferrylane.operators.checks import read_check_results_df
from ferrylane.operators.frames import as_text, compact_partitions, union_all
from ferrylane.operators.profiling import top_per_group
from ferrylane.operators.resumable import CHECKPOINT_SCHEMA, Checkpoint
from ferrylane.operators.rules import REJECT, concat_rule_names
from ferrylane.sources.csv_files import read_csv, write_csv
from ferrylane.sources.files import HadoopFolder
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.warehouse import Warehouse

EXAMPLES_PER_RULE = 3


def summarize_findings(findings_df: DataFrame) -> DataFrame:
    """Count violating ``records`` per entity and rule, listing the first keys as ``examples``."""
    group_cols = ["entity", "rule", "severity"]
    records_df = findings_df.select(*group_cols, "source_key").distinct()
    example_keys_df = top_per_group(
        records_df, group_cols, ["source_key"], EXAMPLES_PER_RULE
    )
    examples = array_join(sort_array(collect_list("source_key")), ",").alias("examples")
    counts_df = records_df.groupBy(*group_cols).agg(count("*").alias("records"))
    return counts_df.join(
        example_keys_df.groupBy(*group_cols).agg(examples), group_cols
    )


def build_report_sections(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the run history and the latest run's phases, checks and findings.

    Reads control tables only.
    """
    ledger = Ledger(warehouse)
    is_current_run = col("run_id") == ledger.current.run_id
    sections = {
        "runs": ledger.run_table(),
        "phases": ledger.phase_table().filter(is_current_run),
        "checks": read_check_results_df(warehouse).filter(is_current_run),
    }
    if findings := read_findings(warehouse, ledger.current.run_id):
        sections["findings"] = summarize_findings(union_all(findings.values())).orderBy(
            "entity", "rule"
        )
    if CONSTRAINT_COUNTS in warehouse:
        sections["target constraints"] = warehouse.read(CONSTRAINT_COUNTS)
    return sections


def format_report(warehouse: Warehouse) -> str:
    """Render the output of `build_report_sections` as human-readable text."""
    section_texts = map_concurrently(
        warehouse.spark, as_text, build_report_sections(warehouse)
    )
    return "\n\n".join(section_texts.values()) + "\n"


def read_control_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the migration's control tables, covering all runs."""
    spark = warehouse.spark
    ledger = Ledger(warehouse)
    raw = get_raw_layer(warehouse)
    watermarks = [(name, raw.watermark(name)) for name in raw.tables]
    checkpoints = [asdict(Checkpoint.read(warehouse, ORDER_LOAD))]
    return {
        "runs": ledger.run_table(),
        "phases": ledger.phase_table(),
        "findings": union_all(read_findings(warehouse).values()),
        "checks": read_check_results_df(warehouse),
        "id_map": Target(warehouse).whole_id_map(),
        "code_map": warehouse.read("code_map"),
        "watermarks": create_local_df(
            spark, watermarks, "table_name string, watermark string"
        ),
        "checkpoints": create_local_df(spark, checkpoints, CHECKPOINT_SCHEMA),
    }


def archive(warehouse: Warehouse, folder: str) -> None:
    """Export the control tables as CSV, along with their schemas and the text report."""
    archive_dir = HadoopFolder(warehouse.spark, folder)

    def write_table(name: str, df: DataFrame) -> None:
        # The id map has one row per record, so its partitions are large enough without compaction.
        write_csv(
            df if name == "id_map" else compact_partitions(df), f"{folder}/{name}"
        )
        archive_dir.create_text(f"{name}.schema.txt", df.schema.toDDL())

    run_concurrently(
        warehouse.spark,
        lambda: map_concurrently(
            warehouse.spark, write_table, read_control_tables(warehouse)
        ),
        lambda: archive_dir.create_text("report.txt", format_report(warehouse)),
    )
    warehouse.put("archived_run", asdict(Ledger(warehouse).current))


def read_archive(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read the named control tables from an archive. Does not require the warehouse."""
    archive_dir = HadoopFolder(spark, folder)
    return {
        n: read_csv(spark, f"{folder}/{n}", archive_dir.read_text(f"{n}.schema.txt"))
        for n in names
    }


def drop_working_layers(warehouse: Warehouse) -> list[str]:
    """Drop the raw and staging layers, keeping the target and control tables.

    The latest run must be archived first. Returns the folders that were left in place because
    earlier processes wrote them.
    """
    if warehouse.get("archived_run") != asdict(Ledger(warehouse).current):
        raise PhaseDependencyError(
            "archive the audit trail before dropping the working layers"
        )
    raw = get_raw_layer(warehouse)
    staging_tables = [
        name_fn(table)
        for name_fn in (stored_name, restaged_name)
        for table in STAGED_KEYS
    ]
    staging_tables = sorted({*staging_tables, *SCOPE_TABLES, ORDER_HEADERS_TABLE})
    with warehouse.transaction() as txn:
        raw.drop(txn)
        for name in staging_tables:
            txn.drop(name)
        clear_baseline(txn)
    return warehouse.purge(*raw.stored_names(), *staging_tables)


def get_record_outcomes(control_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each source record as ``rejected``, ``merged`` or ``loaded`` as of the latest run.

    Requires the ``runs``, ``findings`` and ``id_map`` tables, from the warehouse or an archive.
    """
    latest_run_id = control_tables["runs"].agg(F.max("run_id")).scalar()
    findings_df = control_tables["findings"].filter(col("run_id") == latest_run_id)
    id_map_df = control_tables["id_map"].filter(
        col("entity").isin([entity.name for entity in ENTITIES])
    )
    # Collecting rule names forces a sort, so aggregate the much larger id map separately.
    violations_df = findings_df.groupBy("entity", "source_key").agg(
        bool_or(col("severity") == REJECT).alias("rejected"),
        nullif(concat_rule_names(), lit("")).alias("rules"),
    )
    load_status_df = id_map_df.groupBy(
        "entity", col("legacy_key").alias("source_key")
    ).agg(
        expr("bool_or(own_id = new_id) AS loaded"), expr("count(new_id) > 0 AS mapped")
    )
    outcome = (
        when(col("rejected"), "rejected")
        .when(col("loaded"), "loaded")
        .when(col("mapped"), "merged")
    )
    records_df = load_status_df.join(
        violations_df.hint("shuffle_hash"), ["entity", "source_key"], "full"
    )
    outcomes_df = records_df.select(
        "entity", "source_key", outcome.alias("fate"), "rules"
    )
    return outcomes_df.filter(isnotnull("fate"))
