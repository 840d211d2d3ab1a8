"""Parse the string fields of the application's event log into typed columns.

Events may be delivered more than once. They are parsed before deduplication so that only the
smaller parsed values are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from ferrylane.functions.json_values import (
    as_string,
    contains_all_strings,
    value_at,
    with_parsed_json,
)
from ferrylane.functions.temporal import (
    convert_timezone,
    parse_offset_timestamp,
    utc_to_instant,
)
from ferrylane.sources.tables import read_table


def json_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each event's JSON payload and extract its type, user, and tag and amount flags."""
    events = read_table(spark, data_dir, "shop_events").filter(isnotnull("payload"))
    parsed_df = with_parsed_json(events, "payload", "document").select(
        "event_id",
        isnotnull("document").alias("is_valid"),
        as_string(value_at("document", "$.type")).alias("event_type"),
        as_string(value_at("document", "$.user.name")).alias("user_name"),
        contains_all_strings(value_at("document", "$.tags"), ["app", "promo"]).alias(
            "app_promo"
        ),
        value_at("document", "$.amount").isNotNull().alias("has_amount"),
    )
    return parsed_df.distinct()


def offset_times_to_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse client timestamps with UTC offsets into instants and add the New York local time."""
    events = read_table(spark, data_dir, "shop_events").filter(isnotnull("client_time"))
    parsed_df = events.select(
        "event_id", parse_offset_timestamp("client_time").alias("time")
    ).distinct()
    return parsed_df.select(
        "event_id",
        utc_to_instant(col("time.utc")).alias("instant"),
        "time.offset_minutes",
        convert_timezone("time.utc", "UTC", "America/New_York").alias("new_york_time"),
    )
