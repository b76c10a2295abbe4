"""History and identity resolution reports built on the customer CDC feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillstream.functions.text import ascii_lower
from tillstream.operators.cdc import DELETED, deduplicate_changes, mark_deletes
from tillstream.operators.components import connected_components
from tillstream.operators.quality import (
    Action,
    violated_rule_names,
    passes_drop_rules,
    filter_rules_by_action,
)
from tillstream.operators.skew import salted_join
from tillstream.operators.timeline import as_of_join, with_next_row
from tillstream.plans.customers import (
    CUSTOMER_CHANGES,
    CUSTOMER_RULES,
    IS_DELETE,
    PERSONAL_FIELDS,
    clean_changes,
    current_customers,
    purge_deleted,
    timed_changes,
)
from tillstream.reports.archive import DELIVERY_COLUMNS, Archive
from tillstream.session import new_scratch_path
from tillstream.tables.versioned import VersionedTable

FIRST_QUARTER_END = datetime(2026, 4, 1, tzinfo=UTC)


def customers_as_of(
    spark: SparkSession, archive_dir: str, as_of: datetime = FIRST_QUARTER_END
) -> DataFrame:
    """Return the customer snapshot at event time `as_of`, regardless of when the changes landed."""
    changes = Archive(spark, archive_dir).customer_changes()
    customers = current_customers(
        changes.filter(col("change_epoch") <= int(as_of.timestamp()))
    )
    return customers.withColumnRenamed("timestamp_datetime", "start_at")


def customer_field_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return an audit trail with one row per field that changed between consecutive versions of a customer."""
    versions = _get_deduplicated_changes(Archive(spark, archive_dir))
    time_column = "timestamp_datetime"
    next_version = col("next")
    version_pairs = with_next_row(
        versions,
        ["customer_id"],
        [time_column],
        [time_column, DELETED, *PERSONAL_FIELDS],
    )
    field_structs = [
        struct(
            lit(name).alias("field_name"),
            col(name).alias("old_value"),
            next_version[name].alias("new_value"),
        )
        for name in PERSONAL_FIELDS
    ]
    return (
        version_pairs.filter(~col(DELETED) & ~next_version[DELETED])
        .select(
            "customer_id",
            next_version[time_column].alias("changed_at"),
            inline(array(*field_structs)),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def orders_with_customer_version(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Enrich each valid order with the customer's location as of the order timestamp."""
    archive = Archive(spark, archive_dir)
    location_columns = ["city", "state", "zip_code"]
    orders = archive.orders().select("order_id", "order_timestamp", "customer_id")
    changes = _get_deduplicated_changes(archive).withColumnRenamed(
        "timestamp_datetime", "version_start_at"
    )
    versions = changes.select(
        "customer_id", "version_start_at", DELETED, *location_columns
    )
    joined = as_of_join(
        orders, versions, ["customer_id"], "order_timestamp", "version_start_at"
    )
    active_version = when(~col("version")[DELETED], col("version"))
    return joined.select(
        *orders.columns,
        *(
            active_version[name].alias(name)
            for name in ("version_start_at", *location_columns)
        ),
    )


def change_metrics_by_wave(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count each wave's inserts, updates and deletes of current customers, and its stale, late-arriving changes."""
    raw_changes = Archive(spark, archive_dir).table("customer_feed")
    changes = mark_deletes(clean_changes(raw_changes), CUSTOMER_CHANGES).selectExpr(
        "customer_id", "wave", "timestamp_datetime AS time", f"{DELETED} AS deleted"
    )

    prior_waves_window = (
        Window.partitionBy("customer_id")
        .orderBy("wave")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    states = (
        changes.groupBy("customer_id", "wave")
        .agg(
            F.max(struct("time", "deleted")).alias("newest"),
            count("*").alias("changes"),
        )
        .withColumn("before", F.max("newest").over(prior_waves_window))
        .withColumn("after", greatest("before", "newest"))
    )
    was_current = col("before.deleted").eqNullSafe(False)
    is_current = ~col("after.deleted")
    change_counts = states.groupBy("wave").agg(
        F.sum("changes").alias("clean_changes"),
        count_if(~was_current & is_current).alias("inserted"),
        count_if(
            was_current & is_current & (col("after.time") > col("before.time"))
        ).alias("updated"),
        count_if(was_current & ~is_current).alias("deleted"),
    )
    stale_counts = (
        salted_join(
            changes,
            states.select("customer_id", "wave", "before"),
            ["customer_id", "wave"],
            "left",
        )
        .groupBy("wave")
        .agg(count_if(col("time") < col("before.time")).alias("stale_changes"))
    )

    metrics = (
        raw_changes.select("wave")
        .distinct()
        .join(change_counts, "wave", "left")
        .join(stale_counts, "wave", "left")
        .fillna(0)
    )
    customer_count = (
        F.sum(col("inserted") - col("deleted"))
        .over(Window.orderBy("wave"))
        .alias("current_customers")
    )
    return metrics.select(
        "wave",
        "clean_changes",
        "stale_changes",
        "inserted",
        "updated",
        "deleted",
        customer_count,
    )


def outdated_customers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find customers who are stale in the current table because a quality rule dropped their latest change.

    `shown_as` gives their state in that table: 'older_state', 'deleted' or 'missing'.
    """
    changes = timed_changes(Archive(spark, archive_dir).table("customer_feed"))
    is_valid = passes_drop_rules(CUSTOMER_RULES)
    change_time = col("timestamp_datetime").alias("time")
    violated_rules = violated_rule_names(
        filter_rules_by_action(CUSTOMER_RULES, Action.DROP)
    ).alias("broken_rules")
    latest_changes = changes.groupBy("customer_id").agg(
        F.max(
            when(is_valid, struct(change_time, expr(IS_DELETE).alias("deleted")))
        ).alias("kept"),
        F.max(when(~is_valid, struct(change_time, violated_rules))).alias("dropped"),
    )
    return latest_changes.filter("kept IS NULL OR dropped.time > kept.time").selectExpr(
        "customer_id",
        "CASE WHEN kept IS NULL THEN 'missing' WHEN kept.deleted THEN 'deleted' ELSE 'older_state' END AS shown_as",
        "kept.time AS applied_at",
        "dropped.time AS dropped_at",
        "dropped.broken_rules",
    )


def tied_customer_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find conflicting changes with the same customer and timestamp, and list the fields that conflict.

    In these cases the tie-breaker, not the source system, determines the stored value. The `deleted` field
    conflicts when only some of the changes are deletes.
    """
    changes = mark_deletes(
        Archive(spark, archive_dir).customer_changes(), CUSTOMER_CHANGES
    )
    delete_count = count_if(DELETED)
    update_count = count_if(~col(DELETED))
    # A field conflicts if it has multiple distinct values, or is null in some updates but not all.
    has_conflict = {
        name: (F.min(name) < F.max(name)) | count(name).between(1, update_count - 1)
        for name in PERSONAL_FIELDS
    }
    has_conflict["deleted"] = (delete_count > 0) & (update_count > 0)
    conflicting_fields = concat_ws(
        ",", *(when(has_conflict[name], name) for name in sorted(has_conflict))
    )
    return (
        changes.groupBy("customer_id", col("timestamp_datetime").alias("changed_at"))
        .agg(count("*").alias("changes"), conflicting_fields.alias("disputed_fields"))
        .filter("disputed_fields <> ''")
    )


def purge_deleted_customers(
    spark: SparkSession, archive_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the raw customer changes, then null out deleted customers' personal data in a single commit.

    The pre-purge version is no longer readable, and its files are deleted.
    """
    raw_table = VersionedTable(
        spark, output_path or new_scratch_path(spark, "customers_raw")
    )
    raw_table.replace(
        Archive(spark, archive_dir).table("customer_feed").drop(*DELIVERY_COLUMNS)
    )
    raw_table.purge(
        purge_deleted(raw_table.read()), {"reason": "purge of deleted customers"}
    )
    return raw_table.read()


def customer_identity_clusters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared email or address, past or present."""
    changes = mark_deletes(
        Archive(spark, archive_dir).customer_changes(), CUSTOMER_CHANGES
    ).filter(~col(DELETED))
    # Emails get an empty zip code, which no usable address has, so email and address keys never collide.
    emails = changes.select(
        "customer_id", ascii_lower("email").alias("contact"), lit("").alias("zip_code")
    )
    addresses = changes.filter("address <> '' AND zip_code <> ''").select(
        "customer_id", "address", "zip_code"
    )
    contacts = emails.union(addresses)
    contact_keys = ["contact", "zip_code"]

    # Link each account to the contact's minimum customer ID to connect them all without generating every pair.
    id_ranges = contacts.groupBy(contact_keys).agg(
        F.min("customer_id").alias("b"), F.max("customer_id").alias("last")
    )
    edges = salted_join(
        contacts, id_ranges.filter("b < last"), contact_keys, "left"
    ).filter("b <> customer_id")
    components = connected_components(edges.selectExpr("customer_id AS a", "b"))

    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("size")
    )
    linked_accounts = salted_join(
        components, clusters, ["component"], "left"
    ).withColumnRenamed("node", "customer_id")
    accounts = (
        changes.select("customer_id")
        .distinct()
        .join(linked_accounts, "customer_id", "left")
    )
    return accounts.selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def _get_deduplicated_changes(archive: Archive) -> DataFrame:
    return deduplicate_changes(
        mark_deletes(archive.customer_changes(), CUSTOMER_CHANGES), CUSTOMER_CHANGES
    )
