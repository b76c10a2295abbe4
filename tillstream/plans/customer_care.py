"""Maintenance jobs for the customer tables: reprocessing quarantined changes and purging deleted customers."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct, trim

from tillstream.plans.customers import (
    CUSTOMERS_BRONZE_RAW,
    CUSTOMERS_CURRENT,
    CUSTOMERS_DROPPED,
    CUSTOMERS_HISTORY,
    PERSONAL_FIELDS,
    purge_deleted,
)
from tillstream.warehouse import Dataset, RuledTable, Warehouse
from tillstream.warehouse.datasets import RELEASED

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineReleaseResult:
    """Counts of the dropped changes that were released and of those that remain in quarantine.

    `customers` is the current table after the release, with `recovered` set to true for new or changed rows.
    """

    released_rows: int
    remaining_rows: int
    customers: DataFrame


def unpad_emails(changes: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from each email address."""
    return changes.withColumn("email", trim("email"))


def reprocess_quarantined_changes(warehouse: Warehouse) -> QuarantineReleaseResult:
    """Repair the dropped customer changes, and apply those that now pass the rules as late-arriving changes.

    Changes are applied before they are removed from quarantine. Applying a change is idempotent, so an interrupted
    release can be rerun. If the tables are later rebuilt from scratch, the release must be run again.
    """
    quarantine = warehouse.table(CUSTOMERS_DROPPED)
    previous_customers = warehouse.read(CUSTOMERS_CURRENT)
    if not (quarantine.position() and previous_customers.columns):
        raise LookupError(
            f"Refresh {CUSTOMERS_CURRENT.name} and {CUSTOMERS_DROPPED.name} before a release."
        )
    quarantined_count = warehouse.read(CUSTOMERS_DROPPED).count()
    revalidated_df = CUSTOMERS_DROPPED.judge_again(quarantine.read(), unpad_emails)
    passing_count, remaining_count = revalidated_df.agg(
        count_if(RELEASED), count_if(~col(RELEASED))
    ).first()

    for dataset in (CUSTOMERS_CURRENT, CUSTOMERS_HISTORY):
        if (
            passing_count
            and (table := warehouse.table(dataset)).position()
            and table.latest_note("released") != passing_count
        ):
            dataset.apply(
                table,
                CUSTOMERS_DROPPED.released(revalidated_df),
                {"released": passing_count},
            )
        warehouse.publish(dataset)
    if remaining_count < quarantined_count:
        quarantine.replace(revalidated_df)
    warehouse.publish(CUSTOMERS_DROPPED)
    log.info(
        "Released %d customer changes; %d remain in quarantine.",
        quarantined_count - remaining_count,
        remaining_count,
    )
    return QuarantineReleaseResult(
        quarantined_count - remaining_count,
        remaining_count,
        _with_recovered_flag(warehouse.read(CUSTOMERS_CURRENT), previous_customers),
    )


def purge_customers(warehouse: Warehouse, datasets: Iterable[Dataset]) -> list[str]:
    """Null out the PII of deleted customers in the raw table, and rebuild the `datasets` downstream of it.

    Afterwards, no table or table version exposes that data. Returns the directories that still contain it, for a
    retention job to delete along with the expired landing files. If interrupted, any refresh completes the rebuilds.
    """
    raw_table = warehouse.table(CUSTOMERS_BRONZE_RAW)
    if not raw_table.position():
        return []
    raw_table.purge(
        purge_deleted(raw_table.read()).drop("purged"),
        {"reason": "purge of deleted customers"},
    )
    warehouse.publish(CUSTOMERS_BRONZE_RAW)

    downstream_datasets = warehouse.made_from(CUSTOMERS_BRONZE_RAW, datasets)
    for dataset in downstream_datasets:
        uses_quarantine = (
            isinstance(dataset, RuledTable)
            and dataset.quarantine in downstream_datasets
        )
        warehouse.refresh(dataset.lenient() if uses_quarantine else dataset, alone=True)
    return [
        path
        for dataset in (CUSTOMERS_BRONZE_RAW, *downstream_datasets)
        for path in warehouse.unused_paths(dataset)
    ]


def _with_recovered_flag(
    customers: DataFrame, previous_customers: DataFrame
) -> DataFrame:
    compared_columns = [*PERSONAL_FIELDS, "timestamp_datetime"]
    joined_df = customers.join(
        previous_customers.select(
            "customer_id", struct(compared_columns).alias("before")
        ),
        "customer_id",
        "left",
    )
    return joined_df.select(
        "customer_id",
        *compared_columns,
        (~struct(compared_columns).eqNullSafe(col("before"))).alias("recovered"),
    )
