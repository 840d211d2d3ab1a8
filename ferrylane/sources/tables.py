"""Schemas and readers for the input tables, each stored as a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

CUSTOMERS_SCHEMA = (
    "cust_no bigint, full_name string, email string, phone string, address string,"
    " country string, created string, active string, updated_at timestamp_ntz"
)
PRODUCTS_SCHEMA = "sku string, title string, price string, category string"
ORDER_LINES_SCHEMA = (
    "order_no string, line_no bigint, cust_no bigint, order_date string, status_code string,"
    " sku string, qty string, unit_price string, updated_at timestamp_ntz"
)
_WRITE_LOG_BASE_SCHEMA = "write_id bigint, written_at timestamp_ntz"

SCHEMAS = {
    "legacy_customers": CUSTOMERS_SCHEMA,
    "legacy_products": PRODUCTS_SCHEMA,
    "legacy_order_lines": ORDER_LINES_SCHEMA,
    "later_customers": CUSTOMERS_SCHEMA,
    "later_products": PRODUCTS_SCHEMA,
    "later_order_lines": ORDER_LINES_SCHEMA,
    "code_map": "entity string, old_code string, new_code string",
    "legacy_payments": (
        "payment_id bigint, order_id bigint, paid_on string, amount string, currency string"
    ),
    "import_lines": "file_no bigint, line_no bigint, feed string, line_text string",
    "shop_accounts": (
        "account_id bigint, email string, full_name string, phone string, street string,"
        " city string, zip string, country_code string, tax_number string, public_id string,"
        " preferences string, fax string, twitter string, skype string, bio string, avatar binary,"
        " wishlist array<string>, created_at timestamp_ntz, deleted_at timestamp_ntz"
    ),
    "shop_orders": (
        "order_id bigint, account_id bigint, created_at timestamp_ntz, sku string, quantity int,"
        " price double, status string, billing_code string, refunded_at timestamp_ntz"
    ),
    "shop_events": (
        "event_id bigint, created_at timestamp_ntz, kind string, account_id bigint,"
        " order_id bigint,"
        " order_row struct<created_at timestamp_ntz, status string, quantity int, price double>,"
        " name_row struct<full_name string, first_name string, last_name string>,"
        " payload string, client_time string"
    ),
    "price_writes": f"{_WRITE_LOG_BASE_SCHEMA}, order_id bigint, price double, unit_price decimal(12,2)",
    "customer_writes": (
        f"{_WRITE_LOG_BASE_SCHEMA}, cust_no bigint, deleted boolean, email string, first_name string,"
        " last_name string, phone string, street string, zip string, city string,"
        " country_code string, created_on date, active boolean"
    ),
    "product_writes": (
        f"{_WRITE_LOG_BASE_SCHEMA}, sku string, deleted boolean, title string, category_name string,"
        " price_cents bigint"
    ),
    "order_writes": (
        f"{_WRITE_LOG_BASE_SCHEMA}, order_no string, deleted boolean, cust_no bigint, order_date date,"
        " status string,"
        " lines array<struct<line_no bigint, sku string, qty int, unit_price_cents bigint>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the input directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, inferring the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 64 * 2**30,
) -> DataFrame:
    """Read an input table as a stream, processing each file added to its directory once."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # The file source requires a plain path to be a directory, whereas a glob can also match a file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
