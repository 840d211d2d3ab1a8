"""Split one table into two, or merge two into one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, struct, when

from ferrylane.concurrency import run_concurrently
from ferrylane.functions.money import (
    exact_total,
    line_total_cents,
    parse_cents,
    parse_quantity,
)
from ferrylane.operators.changes import build_inserts
from ferrylane.operators.checks import Check, expect_empty, gate
from ferrylane.operators.comparison import fingerprint
from ferrylane.operators.constraints import (
    find_conflicting_headers,
    find_primary_flag_violations,
)
from ferrylane.operators.frames import alias_columns, collect_aggregates
from ferrylane.operators.joins import anti_join, join_one
from ferrylane.operators.numbering import generate_surrogate_id
from ferrylane.plans.cleansing.accounts import SURVIVOR_ORDER, with_person_key
from ferrylane.plans.workspace import apply_once, get_or_create_warehouse
from ferrylane.sources.tables import read_table
from ferrylane.sources.warehouse import Draft, Warehouse

ADDRESS_COLUMNS = ("street", "city", "zip")

_HEADER_COLUMNS = ("cust_no", "order_date")
_ITEM_COLUMNS = ("sku", "qty", "unit_price")


def split_orders_with_proof(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split the legacy line table into orders and lines, and publish only if they reconcile.

    Orders with conflicting header values are excluded and listed in ``header_conflicts``. The
    source is kept as ``order_lines_backup``. Returns each new header with a summary of its lines.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    source = read_table(spark, data_dir, "legacy_order_lines")
    conflicts = warehouse.save(
        "header_conflicts",
        find_conflicting_headers(source, "order_no", _HEADER_COLUMNS),
    )
    valid_lines = anti_join(source, conflicts, "order_no")
    with warehouse.transaction() as draft:
        (orders, lines), _ = run_concurrently(
            spark,
            lambda: _split_lines(draft, valid_lines),
            lambda: draft.replace("order_lines_backup", source),
        )
        gate(warehouse, "split_orders", reconcile_split(valid_lines, orders, lines))

    items = _with_cents(lines.groupBy("order_id", *_ITEM_COLUMNS).count())
    summary = items.groupBy("order_id").agg(
        F.sum("count").alias("line_count"),
        count("*").alias("distinct_lines"),
        exact_total(col("cents") * col("count")).alias("total_cents"),
    )
    return orders.join(summary, "order_id").drop("order_id")


def _split_lines(draft: Draft, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    headers = (
        source.select("order_no", *_HEADER_COLUMNS)
        .distinct()
        .withColumn("order_id", generate_surrogate_id(0))
    )
    orders = draft.replace("split_orders", headers).frame
    lines = join_one(source, orders.select("order_no", "order_id"), "order_no")
    lines = lines.select(
        generate_surrogate_id(0).alias("line_id"), "order_id", "line_no", *_ITEM_COLUMNS
    )
    return orders, draft.replace("split_order_lines", lines).frame


def reconcile_split(
    source: DataFrame, orders: DataFrame, lines: DataFrame
) -> list[Check]:
    """Return independent checks that the rejoined orders and lines match the source.

    Both sides are aggregated to one row per order before any join.
    """
    order_columns = ("order_no", *_HEADER_COLUMNS)
    items_fingerprint = fingerprint(*_ITEM_COLUMNS)
    agg_exprs = alias_columns(
        {"lines": count("*"), "cents": exact_total("cents"), "items": items_fingerprint}
    )
    source_totals = _with_cents(source).groupBy(*order_columns).agg(*agg_exprs)
    split_totals = orders.join(
        _with_cents(lines).groupBy("order_id").agg(*agg_exprs), "order_id", "full"
    )
    join_condition = expr("old.order_no = new.order_no")
    joined = source_totals.alias("old").join(
        split_totals.alias("new"), join_condition, "full"
    )

    def build_control_totals(side: str) -> Column:
        return struct(
            count(f"{side}.order_no").alias("order_count"),
            exact_total(f"{side}.lines").alias("line_count"),
            exact_total(f"{side}.cents").alias("grand_total"),
            fingerprint(
                *(f"{side}.{name}" for name in (*order_columns, "items"))
            ).alias("fingerprint"),
        )

    metrics = collect_aggregates(
        joined,
        old=build_control_totals("old"),
        new=build_control_totals("new"),
        other_totals=expr("count_if(NOT (old.cents <=> new.cents))"),
        empty=expr("count_if(new.order_no IS NOT NULL AND new.lines IS NULL)"),
    )
    return [
        *(
            Check.equal(name, value, metrics.new[name])
            for name, value in metrics.old.asDict().items()
        ),
        Check.equal("orders_with_other_totals", 0, metrics.other_totals),
        Check.equal("empty_orders", 0, metrics.empty),
    ]


def _with_cents(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "cents", line_total_cents(parse_quantity("qty"), parse_cents("unit_price"))
    )


def extract_addresses(accounts: DataFrame) -> DataFrame:
    """Return the address columns of accounts where at least one of them is non-null."""
    addresses = accounts.select("account_id", *ADDRESS_COLUMNS)
    return addresses.dropna(how="all", subset=list(ADDRESS_COLUMNS))


def split_address_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Move the accounts' address columns into a separate table, preserving existing addresses."""

    def split_addresses(draft: Draft) -> None:
        accounts = draft.read("accounts")
        addresses = extract_addresses(accounts)
        existing = draft.read_or_empty("account_address", addresses.schema)
        inserts = build_inserts(existing, addresses, ["account_id"])
        run_concurrently(
            spark,
            lambda: draft.patch("account_address", inserts, ["account_id"]),
            lambda: draft.replace("accounts", accounts.drop(*ADDRESS_COLUMNS)),
        )

    warehouse = get_or_create_warehouse(
        spark, data_dir, warehouse, accounts="shop_accounts"
    )
    apply_once(warehouse, "split_address_table", split_addresses)
    return warehouse.read("account_address")


def add_addresses(warehouse: Warehouse, addresses: DataFrame) -> None:
    """Append to ``person_address`` with new ids. Fail unless each owner has one primary address."""
    max_id = warehouse.get("highest_id/person_address", 0)
    address_id = generate_surrogate_id(max_id).alias("address_id")
    inserts = addresses.select(
        "source_account_id", address_id, "owner_id", "street", "city", "is_primary"
    )
    with warehouse.transaction() as draft:
        write_result = draft.append(
            "person_address", inserts, highest=F.max("address_id")
        )
        draft.put(
            "highest_id/person_address", write_result.metrics["highest"] or max_id
        )
        violations = find_primary_flag_violations(
            draft.read("person_address"), "owner_id", "is_primary"
        )
        gate(
            warehouse,
            "add_addresses",
            expect_empty(owners_without_one_primary=violations),
        )


def addresses_one_to_many(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign each person's addresses to their oldest account; the oldest address is primary."""
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    accounts = with_person_key(read_table(spark, data_dir, "shop_accounts"))
    has_address = isnotnull("street") & isnotnull("city")
    sort_key = struct(*SURVIVOR_ORDER)
    people = accounts.groupBy("person").agg(
        F.min(sort_key)["account_id"].alias("owner_id"),
        F.min(when(has_address, sort_key))["account_id"].alias("primary_id"),
    )
    addresses = join_one(accounts.filter(has_address), people, "person").withColumns(
        {
            "source_account_id": col("account_id"),
            "is_primary": expr("account_id = primary_id"),
        }
    )
    if "person_address" in warehouse:
        addresses = anti_join(
            addresses, warehouse.read("person_address"), "source_account_id"
        )
    add_addresses(warehouse, addresses)
    return warehouse.read("person_address")


def merge_side_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the optional labels into ``documents``, and expose ``labels`` as a view.

    Orphaned labels are stored in ``labels_without_document``.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_labelled = "quality IS NOT NULL OR toxic IS NOT NULL"
    tables = {
        "documents": documents.join(labels, "doc_id", "left"),
        "labels_without_document": anti_join(labels, documents, "doc_id"),
    }
    with warehouse.transaction() as draft:
        draft.replace_all(tables)
        draft.define_view("labels", "documents", labels.columns, is_labelled)
    in_view = expr(is_labelled).alias("in_view")
    return warehouse.read("documents").select(
        "doc_id", "source", "quality", "toxic", in_view
    )
