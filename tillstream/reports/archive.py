"""Read access to archived feed deliveries for reports and models.

Each feed table holds the raw records plus the lineage columns `wave`, `landing_file` and `landed_at`.
An archive is either a directory with one Parquet table `<name>.parquet` per entry in `SCHEMAS`, or a
warehouse root, in which case the five feed tables are read directly from its raw tables without copying.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from tillstream.operators.quality import passes_drop_rules
from tillstream.plans import feeds
from tillstream.plans.customers import CUSTOMERS_BRONZE_RAW, clean_changes
from tillstream.plans.employees import (
    EMPLOYEE_COLUMNS,
    EMPLOYEE_RULES,
    EMPLOYEES_RAW_BRONZE,
    normalize_employees,
)
from tillstream.plans.orders import ORDER_COLUMNS, ORDERS_BRONZE, get_valid_orders
from tillstream.plans.products import PRODUCTS_STREAM_LOAD
from tillstream.plans.status import EVENT_COLUMNS, STATUS_BRONZE, parse_events
from tillstream.session import configure_session
from tillstream.warehouse import RawTable, Warehouse

DELIVERY_COLUMNS = ("wave", "landing_file", "landed_at")

_DELIVERY_SCHEMA = "wave int, landing_file string, landed_at timestamp"
_CATALOG_SCHEMA = "product_id bigint, product_name string, price double, status string"

SCHEMAS = {
    "order_feed": f"{feeds.ORDERS.schema}, {_DELIVERY_SCHEMA}",
    "status_feed": f"{feeds.STATUS.schema}, {_DELIVERY_SCHEMA}",
    "customer_feed": f"{feeds.CUSTOMERS.schema}, {_DELIVERY_SCHEMA}",
    "employee_feed": f"{feeds.EMPLOYEES.schema}, {_DELIVERY_SCHEMA}",
    "franchise_customer_feed": f"{feeds.CUSTOMERS.schema}, {_DELIVERY_SCHEMA}",
    "franchise_employee_feed": f"{feeds.EMPLOYEES.schema}, {_DELIVERY_SCHEMA}",
    "product_feed": (
        "product_id bigint, product_name string, category string, price double, stock bigint, "
        f"active boolean, description string, {_DELIVERY_SCHEMA}"
    ),
    "catalog_base": _CATALOG_SCHEMA,
    "catalog_changes": f"{_CATALOG_SCHEMA}, batch_no int",
    "raw_json_lines": "line_id bigint, feed string, wave int, landing_file string, raw_text string",
    "raw_csv_lines": "line_id bigint, wave int, landing_file string, raw_text string",
}

RAW_TABLES = {
    "order_feed": ORDERS_BRONZE,
    "status_feed": STATUS_BRONZE,
    "customer_feed": CUSTOMERS_BRONZE_RAW,
    "employee_feed": EMPLOYEES_RAW_BRONZE,
    "product_feed": PRODUCTS_STREAM_LOAD,
}


class Archive:
    """Reader for the feed deliveries archived in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        configure_session(spark)
        self.spark = spark
        self.folder = folder
        warehouse = Warehouse(spark, folder)
        self._warehouse = warehouse if warehouse.exists() else None

    def table(self, name: str) -> DataFrame:
        """Read an archive table without cleaning or filtering."""
        if self._warehouse and name in RAW_TABLES:
            return self._raw_table(RAW_TABLES[name], StructType.fromDDL(SCHEMAS[name]))
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def orders(self) -> DataFrame:
        """Return valid orders as they would appear in the silver table."""
        return get_valid_orders(self.table("order_feed")).select(*ORDER_COLUMNS)

    def events(self) -> DataFrame:
        """Return all status events as they would appear in the silver table."""
        return parse_events(self.table("status_feed")).select(*EVENT_COLUMNS)

    def customer_changes(self) -> DataFrame:
        """Return the customer changes that pass the drop rules."""
        return clean_changes(self.table("customer_feed").drop(*DELIVERY_COLUMNS))

    def employee_changes(self) -> DataFrame:
        """Return the employee changes that pass the drop rules."""
        return (
            normalize_employees(self.table("employee_feed"))
            .filter(passes_drop_rules(EMPLOYEE_RULES))
            .select(*EMPLOYEE_COLUMNS)
        )

    def deliveries(self, name: str, by: str = "wave") -> dict[int, DataFrame]:
        """Split a table into one DataFrame per wave or batch number, in ascending order."""
        df = self.table(name)
        batch_numbers = sorted(df.agg(collect_set(by)).first()[0])
        return {
            batch_number: df.filter(col(by) == batch_number)
            for batch_number in batch_numbers
        }

    def _raw_table(self, dataset: RawTable, schema: StructType) -> DataFrame:
        if not self._warehouse.table(dataset).schema():
            raise LookupError(
                f"The warehouse in {self.folder} has not loaded {dataset.name} yet."
            )
        lineage_columns = ("source_wave", dataset.file_column, "source_landed_at")
        return (
            self._warehouse.read(dataset)
            .withColumnsRenamed(dict(zip(lineage_columns, DELIVERY_COLUMNS)))
            .to(schema)
        )
