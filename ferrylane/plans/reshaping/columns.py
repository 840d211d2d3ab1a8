"""Split, pack, rename and replace columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    lower,
    sort_array,
    substring_index,
    when,
)

from ferrylane.functions.contacts import display_name, parse_full_name
from ferrylane.functions.json_values import (
    as_boolean,
    as_string,
    member_keys,
    members_except,
    to_json_object,
    to_json_text,
    value_at,
    with_parsed_json,
)
from ferrylane.functions.text import normalize_key, matches
from ferrylane.operators.checks import expect_empty, gate
from ferrylane.operators.constraints import ForeignKey
from ferrylane.operators.frames import alias_columns, union_with_missing_columns
from ferrylane.operators.lookups import (
    select_canonical_names,
    assign_lookup_ids,
    join_lookup_fields,
)
from ferrylane.operators.rules import WARN, ValidationRule, findings
from ferrylane.operators.schema_changes import (
    SchemaChange,
    profile_key_columns,
    widen_key,
)
from ferrylane.plans.workspace import apply_once, get_or_create_warehouse
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.tables import read_table
from ferrylane.sources.warehouse import Draft, Warehouse

ACCOUNT_CHANGE = SchemaChange(
    table="accounts",
    new_table="customer_accounts",
    renamed={"email": "contact_email"},
    added={"status": "'active'", "note": "CAST(NULL AS string)"},
    required={"country_code": "'US'"},
    dropped=["tax_number"],
)

NATION_KEYS = {
    "nation": "n_nationkey",
    "customer": "c_nationkey",
    "supplier": "s_nationkey",
}

# Order statuses as (code, label, sort order).
STATUSES = (
    ("new", "New", 10),
    ("paid", "Paid", 20),
    ("shipped", "Shipped", 30),
    ("on_hold", "On hold", 40),
    ("cancelled", "Cancelled", 50),
)

# JSON keys for the language preference: the current name, then the legacy fallback.
LANGUAGE_KEYS = ("language", "lang")
SPARSE_COLUMNS = ("fax", "twitter", "skype")


def evolve_account_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rename, add, require and drop account columns while keeping the old table name readable."""
    warehouse = get_or_create_warehouse(
        spark, data_dir, warehouse, accounts="shop_accounts"
    )
    ACCOUNT_CHANGE.apply(warehouse)
    accounts = warehouse.read(ACCOUNT_CHANGE.new_table)
    return accounts.select(
        "account_id", "contact_email", "country_code", "status", "note"
    )


def widen_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Widen the nation key to 64 bits in all three tables at once, and profile the key columns."""
    warehouse = get_or_create_warehouse(
        spark, data_dir, warehouse, **{f"sales_{n}": n for n in NATION_KEYS}
    )
    key_columns = {f"sales_{name}": column for name, column in NATION_KEYS.items()}
    widen_key(warehouse, "sales_nation", key_columns)
    key_profile = profile_key_columns(warehouse, "sales_nation", key_columns)
    return key_profile.withColumn("table_name", substring_index("table_name", "_", -1))


def split_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each account's name before its last word, and rebuild a display name from the parts."""
    accounts = read_table(spark, data_dir, "shop_accounts")
    name_parts = accounts.select(
        "account_id", *alias_columns(parse_full_name("full_name"))
    )
    return name_parts.withColumn(
        "display_name", display_name("first_name", "last_name")
    )


def category_lookup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace the free-text product category with a lookup table and a foreign key.

    Returns each category with its product count and all of its spelling variants.
    """
    products = read_table(spark, data_dir, "legacy_products")
    categories = assign_lookup_ids(select_canonical_names(products, "category"))
    with get_or_create_warehouse(spark, data_dir, warehouse).transaction() as draft:
        lookup = draft.replace("product_category", categories).frame
        resolved = join_lookup_fields(
            products, "category", lookup, category_id="id"
        ).drop("category")
        categorized = draft.replace("categorized_product", resolved).frame

    product_counts = categorized.groupBy("category_id").agg(
        count("*").alias("product_count")
    )
    spelling_list = array_join(sort_array(collect_set("category")), '", "')
    spellings = products.groupBy(normalize_key("category").alias("category_key")).agg(
        concat(lit('"'), spelling_list, lit('"')).alias("as_written")
    )
    lookup = lookup.withColumnsRenamed({"key": "category_key", "id": "category_id"})
    return lookup.join(product_counts, "category_id").join(spellings, "category_key")


def retire_status_code(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    retired_code: str = "on_hold",
    replacement_code: str = "new",
) -> DataFrame:
    """Convert the fixed status list to a lookup table, and retire a code by remapping its orders.

    Orders with an unknown status are moved to ``orders_unknown_status``. Returns the remaining
    codes in sort order, with their total and remapped order counts.
    """
    warehouse = get_or_create_warehouse(
        spark, data_dir, warehouse, shop_orders="shop_orders"
    )
    orders = warehouse.read("shop_orders")
    status = col("status")
    lookup = create_local_df(
        spark, STATUSES, "code string, label string, sort_order int"
    )
    former_status = None
    if "order_status" in warehouse:
        lookup = warehouse.read("order_status")
        former_status = col("former_status")
    is_known_status = status.isin([code for code, _, _ in STATUSES]).eqNullSafe(True)
    status_updates = {
        "status": when(status == retired_code, replacement_code).otherwise(status),
        "former_status": when(status == retired_code, status).otherwise(former_status),
    }
    quarantined = warehouse.read_or_empty("orders_unknown_status", orders.schema)
    tables = {
        "shop_orders": orders.filter(is_known_status).withColumns(status_updates),
        "orders_unknown_status": union_with_missing_columns(
            quarantined, orders.filter(~is_known_status)
        ),
        "order_status": lookup.filter(col("code") != retired_code),
    }
    with warehouse.transaction() as draft:
        orders, _, lookup = (
            table.frame for table in draft.replace_all(tables).values()
        )
        unmatched_codes = ForeignKey("status", lookup, "code").unknown_keys(orders)
        gate(
            warehouse,
            "retire_status_code",
            expect_empty(codes_missing_from_lookup=unmatched_codes),
        )

    order_counts = orders.groupBy(status.alias("code")).agg(
        count("*").alias("order_count"), count("former_status").alias("moved_in")
    )
    return lookup.join(order_counts, "code", "left").fillna(0).orderBy("sort_order")


def json_keys_to_columns(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Promote ``newsletter`` and ``language`` from the JSON preferences to typed columns.

    Other keys remain in the document. Values that aren't JSON objects are left unchanged and
    reported in ``preference_findings``, along with language codes that aren't two letters.
    """
    warehouse = get_or_create_warehouse(
        spark, data_dir, warehouse, accounts="shop_accounts"
    )
    apply_once(warehouse, "json_keys_to_columns", _promote_preference_keys)
    return warehouse.read("accounts").select(
        "account_id",
        "newsletter",
        "language",
        col("preferences").alias("rest"),
        array_join("preference_keys", ",").alias("rest_keys"),
    )


def _promote_preference_keys(draft: Draft) -> None:
    parsed = with_parsed_json(draft.read("accounts"), "preferences", "document")
    parsed = parsed.withColumn(
        "rest", members_except("document", ["newsletter", *LANGUAGE_KEYS])
    )
    languages = (as_string(value_at("document", f"$.{key}")) for key in LANGUAGE_KEYS)
    columns = {
        "newsletter": as_boolean(value_at("document", "$.newsletter")),
        "language": lower(coalesce(*languages)),
        "preferences": coalesce(to_json_text("rest"), "preferences"),
        "preference_keys": member_keys("rest"),
    }
    is_malformed = isnotnull("preferences") & isnull("preference_keys")
    is_invalid_language = ~matches("language", "[a-z]{2}")
    rules = [
        ValidationRule(
            "broken_document", "preferences", is_malformed, "not a JSON object", WARN
        ),
        ValidationRule(
            "language_format", "language", is_invalid_language, "not two letters", WARN
        ),
    ]
    write_result = draft.replace(
        "accounts", parsed.withColumns(columns).drop("document", "rest")
    )
    draft.replace(
        "preference_findings", findings(write_result.frame, ["account_id"], rules)
    )


def sparse_columns_to_json(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Pack the accounts' sparse contact columns into a single JSON column."""

    def pack_sparse_columns(draft: Draft) -> None:
        accounts = draft.read("accounts").withColumn(
            "contact_extra", to_json_object(SPARSE_COLUMNS)
        )
        draft.replace("accounts", accounts.drop(*SPARSE_COLUMNS))

    warehouse = get_or_create_warehouse(
        spark, data_dir, warehouse, accounts="shop_accounts"
    )
    apply_once(warehouse, "sparse_columns_to_json", pack_sparse_columns)
    packed_keys = array_join(sort_array(json_object_keys("contact_extra")), ",").alias(
        "packed_keys"
    )
    return warehouse.read("accounts").select("account_id", "contact_extra", packed_keys)
