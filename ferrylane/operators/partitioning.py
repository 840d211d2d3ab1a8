"""Monthly partitioning, with a legacy partition for history and a default for unmatched rows."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, left, lit, translate, trunc, when

from ferrylane.concurrency import run_concurrently
from ferrylane.sources.warehouse import Draft, Warehouse

PARTITION_COL = "partition_name"
LEGACY_PARTITION = "legacy"
DEFAULT_PARTITION = "default"


@dataclass(frozen=True)
class MonthlyPartitionedTable:
    """A table partitioned by month on a timezone-naive ``time`` column.

    Rows before the first month go to ``legacy``; rows after the last or with a null time go to
    ``default``. That partition is stored separately, so adding a month rewrites no others.
    """

    warehouse: Warehouse
    name: str
    time: str

    def create(self, rows: DataFrame, first_month: date, end: date) -> None:
        """Create or replace the table, with monthly partitions covering ``[first_month, end)``."""
        with self.warehouse.transaction() as draft:
            draft.drop(self.name)
            draft.drop(self._default)
            self._route(draft, rows, first_month, end)

    def append(self, rows: DataFrame) -> None:
        """Append rows, routing each to a partition by its timestamp."""
        with self.warehouse.transaction() as draft:
            self._route(draft, rows, *self._months())

    def add_month(self) -> None:
        """Add the next monthly partition and move its rows out of the default partition."""
        first_month, end = self._months()
        next_end = date(end.year + end.month // 12, end.month % 12 + 1, 1)
        default_df = self.warehouse.read(self._default)
        with self.warehouse.transaction() as draft:
            draft.drop(self._default)
            self._route(draft, default_df, first_month, next_end)

    def read(self) -> DataFrame:
        """Read all rows with their ``partition_name``. Filter on it for partition pruning."""
        default_df = self.warehouse.read(self._default).withColumn(
            PARTITION_COL, lit(DEFAULT_PARTITION)
        )
        return self.warehouse.read(self.name).unionByName(default_df)

    def read_month(self, month: date) -> DataFrame:
        """Read one month's rows, scanning a single partition. ``month`` must be its first day."""
        first_month, end = self._months()
        partition = (
            LEGACY_PARTITION
            if month < first_month
            else DEFAULT_PARTITION if month >= end else f"{month:%Y_%m}"
        )
        in_month = trunc(self.time, "month") == month
        return self.read().filter((col(PARTITION_COL) == partition) & in_month)

    @property
    def _default(self) -> str:
        return f"{self.name}_{DEFAULT_PARTITION}"

    def _months(self) -> list[date]:
        return [
            date.fromisoformat(day) for day in self.warehouse.get(f"months/{self.name}")
        ]

    def _before(self, cutoff: date) -> Column:
        return col(self.time) < lit(cutoff.isoformat()).cast("timestamp_ntz")

    def _route(
        self, draft: Draft, rows: DataFrame, first_month: date, end: date
    ) -> None:
        month = translate(
            left(col(self.time).cast("date"), lit(len("YYYY-MM"))), "-", "_"
        )
        partition = when(self._before(first_month), LEGACY_PARTITION).otherwise(month)
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        partitioned_df = rows.filter(self._before(end)).withColumn(
            PARTITION_COL, partition
        )
        partitioned_df = partitioned_df.hint("rebalance", PARTITION_COL)
        default_df = rows.filter(~self._before(end) | isnull(self.time))
        run_concurrently(
            draft.spark,
            lambda: draft.append(
                self.name, partitioned_df, partition_by=[PARTITION_COL]
            ),
            lambda: draft.append(self._default, default_df),
        )
        draft.put(f"months/{self.name}", [first_month.isoformat(), end.isoformat()])
