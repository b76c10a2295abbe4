"""Customer CDC pipeline, from the landed change feed to the current-state and history tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tillstream.functions.times import epoch_to_timestamp
from tillstream.operators.cdc import (
    ChangeSpec,
    latest_state,
    mark_deletes,
    drop_tombstones,
)
from tillstream.operators.quality import Action, Rule, all_not_null, passes_drop_rules
from tillstream.operators.skew import salted_join
from tillstream.plans.feeds import CUSTOMERS
from tillstream.sources.rescue import CORRUPT_RECORD, RESCUED_DATA
from tillstream.warehouse import (
    ChangeTable,
    DroppedRows,
    PurgeableTable,
    ValidatedTable,
    quarantine_table,
)

PERSONAL_FIELDS = ("name", "address", "city", "state", "zip_code", "email")

# Accepted email format. Plus signs and top-level domains longer than five letters are rejected.
EMAIL_PATTERN = r"[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\.[A-Za-z]{2,5}"

# Deletes contain only a key and a timestamp, so they are exempt from the rules on content columns.
IS_DELETE = "operation = 'DELETE'"

CUSTOMER_RULES = (
    Rule("valid_id", "customer_id IS NOT NULL", Action.FAIL),
    Rule("valid_operation", "operation IS NOT NULL", Action.DROP),
    Rule("valid_name", f"{IS_DELETE} OR name IS NOT NULL", Action.WARN),
    Rule(
        "valid_address",
        f"{IS_DELETE} OR {all_not_null('address', 'city', 'state', 'zip_code')}",
        Action.WARN,
    ),
    Rule(
        "valid_email",
        rf"{IS_DELETE} OR email RLIKE r'\A{EMAIL_PATTERN}\z'",
        Action.DROP,
    ),
)

CUSTOMER_CHANGES = ChangeSpec(
    keys=("customer_id",),
    sequence_by="timestamp_datetime",
    delete_when=IS_DELETE,
    content=PERSONAL_FIELDS,
    exclude=("operation", "change_epoch", CORRUPT_RECORD, RESCUED_DATA),
)


def timed_changes(records: DataFrame) -> DataFrame:
    """Add `timestamp_datetime`, the timestamp used to sequence customer changes."""
    return records.withColumn(
        "timestamp_datetime", epoch_to_timestamp(col("change_epoch"))
    )


def clean_changes(records: DataFrame) -> DataFrame:
    """Return the timestamped customer records that pass the drop rules, including duplicates and ties."""
    return timed_changes(records).filter(passes_drop_rules(CUSTOMER_RULES))


def current_customers(changes: DataFrame) -> DataFrame:
    """Return the latest state of each customer in a batch of clean changes, excluding deleted customers."""
    return drop_tombstones(
        latest_state(mark_deletes(changes, CUSTOMER_CHANGES), CUSTOMER_CHANGES)
    )


def purge_deleted(records: DataFrame) -> DataFrame:
    """Return all customer records, with PII nulled out and `purged` set to true for deleted customers.

    A customer is deleted if no clean change is later than their last delete. Rescued data and corrupt records may
    contain anything, so those columns are nulled out too.
    """
    deleted_customers = (
        clean_changes(records)
        .groupBy("customer_id")
        .agg(
            (
                F.max(when(expr(IS_DELETE), col("change_epoch")))
                == F.max("change_epoch")
            ).alias("purged")
        )
        .filter("purged")
    )
    flagged_df = salted_join(
        records, deleted_customers, ["customer_id"], "left"
    ).fillna(False, ["purged"])
    pii_columns = [
        name
        for name in (*PERSONAL_FIELDS, CORRUPT_RECORD, RESCUED_DATA)
        if name in records.columns
    ]
    return flagged_df.withColumns(
        {name: when(~col("purged"), col(name)) for name in pii_columns}
    )


CUSTOMERS_BRONZE_RAW = PurgeableTable(
    layer="bronze",
    name="customers_bronze_raw",
    comment="Every customer change as it was sent",
    feed=CUSTOMERS,
)

CUSTOMERS_QUARANTINE = quarantine_table(
    "customers_quarantine", CUSTOMERS_BRONZE_RAW, CUSTOMER_RULES
)

CUSTOMERS_BRONZE_CLEAN = ValidatedTable(
    layer="bronze",
    name="customers_bronze_clean",
    comment="Customer changes that are fit to be applied",
    source=CUSTOMERS_BRONZE_RAW,
    select=timed_changes,
    rules=CUSTOMER_RULES,
    quarantine=CUSTOMERS_QUARANTINE,
)

CUSTOMERS_DROPPED = DroppedRows(
    layer="bronze",
    name="customers_dropped",
    comment="Customer changes that a drop rule removed, with the rules that they broke",
    validated=CUSTOMERS_BRONZE_CLEAN,
)

CUSTOMERS_UNTIMED = quarantine_table(
    "customers_untimed", CUSTOMERS_BRONZE_CLEAN, CUSTOMER_CHANGES.rules
)

CUSTOMERS_CURRENT = ChangeTable(
    layer="silver",
    name="customers_current",
    comment="Each customer's latest state",
    source=CUSTOMERS_BRONZE_CLEAN,
    spec=CUSTOMER_CHANGES,
    quarantine=CUSTOMERS_UNTIMED,
    dropped=CUSTOMERS_DROPPED,
)

CUSTOMERS_HISTORY = ChangeTable(
    layer="silver",
    name="customers_history",
    comment="Every version of each customer, with the interval in which it held",
    source=CUSTOMERS_BRONZE_CLEAN,
    spec=CUSTOMER_CHANGES,
    quarantine=CUSTOMERS_UNTIMED,
    dropped=CUSTOMERS_DROPPED,
    keep_history=True,
)
