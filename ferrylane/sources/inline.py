"""Build small DataFrames from Python values, such as lookup tables, ledgers and check results."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@cache
def struct_of(ddl: str) -> StructType:
    """Parse a DDL string such as ``id bigint, name string`` into a schema."""
    return StructType.fromDDL(ddl)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries.

    Converting through Arrow produces a local relation, so Spark knows its size and can read it
    without starting Python workers.
    """
    schema = struct_of(ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
