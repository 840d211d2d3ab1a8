"""Publish the target as plain Parquet tables that can be read without this library.

A publication is a versioned folder with one subfolder per table. Once verified, it is released by
writing a manifest with the same version number to ``releases``. Readers use the latest manifest, so
they see the previous publication in full until the new one is complete.
"""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from ferrylane.concurrency import map_concurrently
from ferrylane.errors import PhaseDependencyError
from ferrylane.migration.ledger import PHASES, Ledger
from ferrylane.migration.target import SCHEMAS, Target
from ferrylane.operators.checks import Check, gate, utc_now_iso
from ferrylane.operators.comparison import fingerprint, collect_fingerprints
from ferrylane.sources.files import HadoopFolder
from ferrylane.sources.parquet import WriteResult, write_folder
from ferrylane.sources.warehouse import Warehouse

# Size matters: every publication is a full copy of the target, and earlier ones are retained.
_COMPRESSION_CODEC = "zstd"


@dataclass(frozen=True)
class Publication:
    """Metadata for a publication: its path, the run that produced it, and row counts per table."""

    path: str
    run_id: int
    rows: dict[str, int]
    published_at: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a published table."""
        return spark.read.schema(SCHEMAS[name]).parquet(f"{self.path}/{name}")


def get_latest_publication(spark: SparkSession, folder: str) -> Publication | None:
    """Return the most recently released publication, if any."""
    files = HadoopFolder(spark, folder)
    manifest = files.last_name("releases/*.json")
    return (
        Publication(**json.loads(files.read_text(f"releases/{manifest}")))
        if manifest
        else None
    )


def publish(warehouse: Warehouse, folder: str) -> Publication:
    """Write the current target tables under ``folder``, verify the output, and release it.

    Raises `PhaseDependencyError` unless the latest run has passed all its phases.
    """
    ledger = Ledger(warehouse)
    files = HadoopFolder(warehouse.spark, folder)
    if ledger.done_phases() != PHASES:
        raise PhaseDependencyError("only a verified target is published")
    version = int((files.last_name("releases/*.json") or "0").removesuffix(".json")) + 1
    path = f"{files.path}/{version:06}-{uuid.uuid4().hex[:8]}"

    def write_table(name: str, df: DataFrame) -> WriteResult:
        checksum = fingerprint(*df.columns)
        return write_folder(
            df, f"{path}/{name}", codec=_COMPRESSION_CODEC, content=checksum
        )

    snapshot = {name: Target(warehouse).table(name) for name in SCHEMAS}
    results = map_concurrently(warehouse.spark, write_table, snapshot)
    actual_fingerprints = collect_fingerprints(
        {name: result.frame for name, result in results.items()}
    )
    checks = [
        Check.equal(n, (r.rows, r.metrics["content"]), actual_fingerprints[n])
        for n, r in results.items()
    ]
    gate(warehouse, "publish", checks, ledger.current.run_id)

    row_counts = {name: result.rows for name, result in results.items()}
    publication = Publication(path, ledger.current.run_id, row_counts, utc_now_iso())
    files.create_text(f"releases/{version:06}.json", json.dumps(asdict(publication)))
    return publication
