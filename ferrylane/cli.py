"""Migrate an old shop into a clean model on Spark, or run a single migration job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from ferrylane.errors import FerrylaneError, GateFailed
from ferrylane.migration import assessment, audit, publication
from ferrylane.migration.constraints import validate_constraints
from ferrylane.migration.ledger import PHASES
from ferrylane.migration.model import read_source_snapshot
from ferrylane.migration.rollback import roll_back
from ferrylane.migration.runner import Migration, Settings
from ferrylane.migration.sample import build_sample_code_map, generate_sample_shop
from ferrylane.migration.validation import MAX_REJECT_PERCENT
from ferrylane.operators.frames import as_text, log
from ferrylane.plans.catalog import discover_jobs
from ferrylane.plans.imports.deliveries import land_delivery
from ferrylane.session import build_session
from ferrylane.sources.raw import Snapshot
from ferrylane.sources.tables import read_table, table_path
from ferrylane.sources.warehouse import Warehouse

Arguments = argparse.Namespace

_OPTIONS = {
    "--source": {"required": True, "help": "folder of the input tables"},
    "--copy": {
        "default": "legacy",
        "help": "prefix of the old shop's tables (default: legacy)",
    },
    "--warehouse": {
        "required": True,
        "help": "folder of the migration's tables and ledger",
    },
    "--max-reject-percent": {"type": float, "default": MAX_REJECT_PERCENT},
    "--reprocess-all": {
        "action": "store_true",
        "help": "let a delta take every record again",
    },
    "--delta-by-content": {
        "action": "store_true",
        "help": "compare rows, not times of change",
    },
    "--to": {"required": True, "help": "the folder to write into"},
}
_RUN_OPTIONS = [option for option in _OPTIONS if option != "--to"]


def sample(spark: SparkSession, args: Arguments) -> None:
    """Write a small, dirty shop to try the other commands on."""
    tables = {
        f"legacy_{name}": rows for name, rows in generate_sample_shop(spark).items()
    }
    for name, rows in {**tables, "code_map": build_sample_code_map(spark)}.items():
        rows.write.parquet(table_path(args.to, name))


def assess(spark: SparkSession, args: Arguments) -> None:
    """Show the old shop's volumes and problems, with examples. Nothing is stored."""
    shop = read_source_snapshot(spark, args.source, args.copy)
    print(as_text("volumes", assessment.volumes(shop)))
    print(
        as_text("quality", assessment.compute_quality_metrics(shop).orderBy("metric"))
    )


def full(spark: SparkSession, args: Arguments) -> None:
    """Migrate the whole old shop, or go on with a full run that was cut short."""
    _create_migration(spark, args).full(*_read_inputs(spark, args))


def delta(spark: SparkSession, args: Arguments) -> None:
    """Bring over what changed in the old shop since the last extract."""
    _create_migration(spark, args).delta(*_read_inputs(spark, args))


def cutover(spark: SparkSession, args: Arguments) -> None:
    """Run the last delta from the frozen shop, smoke-test the target, and decide."""
    criteria = _create_migration(spark, args).cutover(*_read_inputs(spark, args))
    if failed := [check.name for check in criteria if not check.ok]:
        raise GateFailed("cutover", f"NO-GO, failed: {', '.join(failed)}")
    print("GO")


def retry(spark: SparkSession, args: Arguments) -> None:
    """Repeat the newest run after its extract, with the source's current code map."""
    _create_migration(spark, args).retry(read_table(spark, args.source, "code_map"))


def phase(spark: SparkSession, args: Arguments) -> None:
    """Run one phase of the newest run again."""
    _create_migration(spark, args).run_phase(args.name, *_read_inputs(spark, args))


def report(spark: SparkSession, args: Arguments) -> None:
    """Show the runs, and the phases, checks and findings of the newest."""
    print(audit.format_report(Warehouse(spark, args.warehouse)))


def constraints(spark: SparkSession, args: Arguments) -> None:
    """Measure the new model's constraints on the target, and store the violating rows."""
    print(
        as_text(
            "target constraints", validate_constraints(Warehouse(spark, args.warehouse))
        )
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Release the verified target as plain Parquet tables, and show their folder."""
    print(publication.publish(Warehouse(spark, args.warehouse), args.to).path)


def deliver(spark: SparkSession, args: Arguments) -> None:
    """Land the new CSV files of a delivery folder for the import jobs."""
    print(land_delivery(Warehouse(spark, args.warehouse), args.source), "lines landed")


def archive(spark: SparkSession, args: Arguments) -> None:
    """Write the control tables as CSV files, and the report as text."""
    audit.archive(Warehouse(spark, args.warehouse), args.to)


def cleanup(spark: SparkSession, args: Arguments) -> None:
    """Drop the raw and staging layers of an archived migration, and list their folders."""
    print(*audit.drop_working_layers(Warehouse(spark, args.warehouse)), sep="\n")


def unused(spark: SparkSession, args: Arguments) -> None:
    """List the folders that no table uses; they may be deleted while no job is running."""
    print(*Warehouse(spark, args.warehouse).unused_folders(), sep="\n")


def rollback(spark: SparkSession, args: Arguments) -> None:
    """Remove from the target everything that the migration loaded."""
    for removal in roll_back(Warehouse(spark, args.warehouse)):
        print("{}: {} rows before, {} removed, {} left".format(*astuple(removal)))


def jobs(spark: SparkSession, args: Arguments) -> None:
    """List the ready-made jobs."""
    for name, function in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def job(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made job, and show or write its result."""
    function = discover_jobs()[args.name]
    options = {}
    if args.warehouse and "warehouse" in inspect.signature(function).parameters:
        options["warehouse"] = Warehouse(spark, args.warehouse)
    result = function(spark, args.source, **options)
    if args.to:
        result.write.parquet(args.to)
    else:
        print(as_text(f"{args.name}, first 20 rows; --to writes all", result.limit(20)))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 when a gate failed or a step was refused."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.WARNING if args.quiet else logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except FerrylaneError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ferrylane", description=__doc__)
    parser.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *options: str) -> argparse.ArgumentParser:
        own = commands.add_parser(command.__name__, help=command.__doc__)
        own.set_defaults(command=command)
        for option in options:
            own.add_argument(option, **_OPTIONS[option])
        return own

    add(sample, "--to")
    add(assess, "--source", "--copy")
    for command in (full, delta, cutover, retry):
        add(command, *_RUN_OPTIONS)
    add(phase, *_RUN_OPTIONS).add_argument("name", choices=PHASES)
    add(deliver, "--source", "--warehouse")
    for command in (publish, archive):
        add(command, "--warehouse", "--to")
    for command in (report, constraints, cleanup, unused, rollback):
        add(command, "--warehouse")
    add(jobs)
    one_job = add(job, "--source")
    one_job.add_argument("name", choices=discover_jobs(), metavar="NAME")
    one_job.add_argument("--warehouse", help="folder in which the job keeps its tables")
    one_job.add_argument("--to", help="a new folder for the result, as Parquet")
    return parser


def _create_migration(spark: SparkSession, args: Arguments) -> Migration:
    settings = Settings(
        max_reject_percent=args.max_reject_percent,
        reprocess_all=args.reprocess_all,
        delta_by_content=args.delta_by_content,
    )
    return Migration(Warehouse(spark, args.warehouse), settings)


def _read_inputs(spark: SparkSession, args: Arguments) -> tuple[Snapshot, DataFrame]:
    return read_source_snapshot(spark, args.source, args.copy), read_table(
        spark, args.source, "code_map"
    )
