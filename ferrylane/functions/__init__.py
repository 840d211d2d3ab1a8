"""Column expressions that parse and normalize individual values.

They use Spark's built-in functions and return null for invalid input instead of raising an error.
Validation and transformation share these expressions, so both interpret values consistently.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value
