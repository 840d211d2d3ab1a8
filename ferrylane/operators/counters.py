"""Counter caches: each parent's child row count and latest child timestamp."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ferrylane.operators.changes import UPDATE, differs, to_change_set


@dataclass(frozen=True)
class CounterCache:
    """Denormalized parent columns: the child ``count`` and ``latest``, the max child ``time``."""

    key: str
    time: str
    count: str
    latest: str

    def recount(self, parent_df: DataFrame, child_df: DataFrame) -> DataFrame:
        """Recompute both cached columns. Using totals rather than increments is idempotent."""
        counts_df = child_df.groupBy(self.key).agg(
            F.count("*").alias(self.count), F.max(self.time).alias(self.latest)
        )
        joined_df = parent_df.drop(self.count, self.latest).join(
            counts_df, self.key, "left"
        )
        return joined_df.withColumn(self.count, coalesce(self.count, lit(0)))

    def repairs(self, parent_df: DataFrame, child_df: DataFrame) -> DataFrame:
        """Return a change set that updates the parent rows with incorrect cached values."""
        previous_df = parent_df.withColumns(
            {"_count": col(self.count), "_latest": col(self.latest)}
        )
        is_stale = differs([self.count, self.latest], ["_count", "_latest"])
        corrected_df = self.recount(previous_df, child_df).filter(is_stale)
        return to_change_set(corrected_df.select(*parent_df.columns), UPDATE)
