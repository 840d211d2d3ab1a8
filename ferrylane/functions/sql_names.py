"""Register the parsers as Spark SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from ferrylane.functions import contacts, money, temporal, text

SQL_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "folded": text.folded,
    "single_spaced": text.single_spaced,
    "word_count": text.word_count,
    "valid_email": contacts.valid_email,
    "strict_phone": contacts.strict_phone,
    "lenient_phone": contacts.lenient_phone,
    "first_name_of": lambda value: contacts.parse_full_name(value)["first_name"],
    "last_name_of": lambda value: contacts.parse_full_name(value)["last_name"],
    "street_of": lambda value: contacts.parse_address(value)["street"],
    "zip_of": lambda value: contacts.parse_address(value)["zip"],
    "city_of": lambda value: contacts.parse_address(value)["city"],
    "parse_quantity": money.parse_quantity,
    "parse_cents": money.parse_cents,
    "parse_amount": money.parse_amount,
    "parse_shop_date": temporal.parse_shop_date,
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register `SQL_FUNCTIONS` for this session; each takes one string argument.

    The function bodies are generated from the column expressions, so the SQL and DataFrame APIs
    share one definition, and Spark inlines them into the query plan.
    """
    for name, build_expr in SQL_FUNCTIONS.items():
        body = spark._jsparkSession.expression(build_expr(col("value"))._jc).sql()
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) RETURN {body}"
        )
