"""Generate synthetic legacy data for trial runs and tests, with defects at fixed intervals.

The defects depend only on row numbers, so a migration's validation findings are known in advance.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ferrylane.migration.model import SOURCE_TABLES
from ferrylane.sources.inline import create_local_df, struct_of
from ferrylane.sources.tables import SCHEMAS


class Defect(NamedTuple):
    """Sets ``column`` to the SQL expression ``value`` where the SQL predicate ``rows`` is true."""

    column: str
    rows: str
    value: str


# Defects to inject by row number n, followed by the sample code map.
CUSTOMER_DEFECTS = (
    Defect("email", "n > 1900", "concat('BUYER', n - 1900, '@SAMPLE.EXAMPLE')"),
    Defect("email", "n % 250 = 0", "replace(email, '@', ' at ')"),
    Defect("phone", "n % 4 = 2", "'ask at the desk'"),
    Defect("phone", "n % 4 = 3", "NULL"),
    Defect("address", "n % 50 = 0", "'moved away'"),
    Defect("country", "n % 333 = 0", "'abroad'"),
    Defect("created", "n % 400 = 7", "'2020-13-01'"),
)
PRODUCT_DEFECTS = (
    Defect("price", "n % 2 = 0", "replace(price, '.', ',')"),
    Defect("price", "n % 150 = 0", "'on request'"),
    Defect("category", "n % 10 = 0", "upper(category)"),
)
LINE_DEFECTS = (
    Defect("cust_no", "n % 1500 = 0", "-1"),
    Defect("order_date", "n % 2222 = 0 AND line_no = 2", "'2000-01-01'"),
    Defect("status_code", "n % 1000 = 13", "'?'"),
    Defect("qty", "n % 500 = 0 AND line_no = 1", "'0'"),
    Defect("qty", "n % 777 = 0 AND line_no = 1", "'some'"),
)
CODE_MAPPINGS = (
    ("country", "norway", "NO"),
    ("country", "norge", "NO"),
    ("order_status", "open", "new"),
    ("order_status", "sent", "shipped"),
)


def generate_sample_shop(
    spark: SparkSession,
    num_customers: int = 2000,
    num_products: int = 300,
    num_orders: int = 6000,
) -> dict[str, DataFrame]:
    """Generate the three legacy source tables at the requested size."""
    updated_at_expr = (
        "timestamp_ntz'2026-03-01' + make_dt_interval(0, 0, 0, n) AS updated_at"
    )
    customers = _generate_sequence(spark, num_customers).selectExpr(
        "n",
        "n AS cust_no",
        "concat('Sample Buyer', n) AS full_name",
        "concat('buyer', n, '@sample.example') AS email",
        "format_string('+999 %09d', n) AS phone",
        "concat('Pier ', n, ', 5003 Harbour Town') AS address",
        "IF(n % 2 = 0, 'Norway', 'Norge') AS country",
        "'15.06.2020' AS created",
        "'A' AS active",
        updated_at_expr,
    )
    products = _generate_sequence(spark, num_products).selectExpr(
        "n",
        "concat('P', n) AS sku",
        "concat('Sample item ', n) AS title",
        "string(1 + n % 97 + n % 100 * 0.01) AS price",
        "concat('Aisle ', n % 3) AS category",
    )
    products = _inject_defects(products, PRODUCT_DEFECTS)
    line_numbers = _generate_sequence(spark, num_orders).selectExpr(
        "n", "explode(sequence(1, 1 + n % 4)) line_no"
    )
    lines = line_numbers.selectExpr(
        "*",
        "format_string('O%09d', n) AS order_no",
        f"1 + 7 * n % {num_customers} AS cust_no",
        "string(date'2025-01-01' + int(n % 365)) AS order_date",
        "'OPEN' AS status_code",
        f"concat('P', 1 + (3 * n + line_no) % {num_products}) AS sku",
        "string(1 + (n + line_no) % 5) AS qty",
        updated_at_expr,
    ).join(products.selectExpr("sku", "price AS unit_price"), "sku")
    snapshot = {
        "customers": _inject_defects(customers, CUSTOMER_DEFECTS),
        "products": products,
        "order_lines": _inject_defects(lines, LINE_DEFECTS),
    }
    return {
        name: df.to(struct_of(SOURCE_TABLES[name].schema))
        for name, df in snapshot.items()
    }


def build_sample_code_map(spark: SparkSession) -> DataFrame:
    """Build the code map for the data from `generate_sample_shop`."""
    return create_local_df(spark, CODE_MAPPINGS, SCHEMAS["code_map"])


def _generate_sequence(spark: SparkSession, num_rows: int) -> DataFrame:
    return spark.range(1, num_rows + 1, numPartitions=1 + num_rows // 1_000_000).toDF(
        "n"
    )


def _inject_defects(df: DataFrame, defects: Sequence[Defect]) -> DataFrame:
    for column, condition, value in defects:
        df = df.withColumn(column, expr(f"IF({condition}, {value}, {column})"))
    return df
