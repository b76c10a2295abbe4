"""File formats and schemas of the source feeds sent by the stores."""

from pyspark.sql.types import StructType

from tillstream.sources.files import Feed

ORDERS = Feed(
    name="orders",
    format="json",
    schema="order_id bigint, order_timestamp string, customer_id bigint, store_region string, notifications string",
    rescue=True,
)

STATUS = Feed(
    name="status",
    format="json",
    schema="order_id bigint, order_status string, status_timestamp string",
    rescue=True,
)

CUSTOMERS = Feed(
    name="customers",
    format="json",
    schema=(
        "customer_id bigint, name string, address string, city string, state string, zip_code string, "
        "email string, change_epoch bigint, operation string"
    ),
    aliases={"timestamp": "change_epoch"},
    rescue=True,
)

EMPLOYEES = Feed(
    name="employees",
    format="csv",
    schema=(
        "employee_id bigint, first_name string, country string, department string, salary int, "
        "hire_date date, operation string, process_date date"
    ),
    # Legacy header names used in older files.
    aliases={
        "EmployeeID": "employee_id",
        "FirstName": "first_name",
        "Country": "country",
        "Department": "department",
        "Salary": "salary",
        "HireDate": "hire_date",
        "Operation": "operation",
        "ProcessDate": "process_date",
    },
    rescue=True,
)

# The products folder also contains unrelated files, and the source occasionally adds columns.
PRODUCTS = Feed(name="products", format="parquet", pattern="*.parquet")

PRICE_LISTS = Feed(name="price_lists", format="csv", pattern="*.csv")


def get_field_types(feed: Feed) -> dict[str, str]:
    """Return a mapping of field name to data type for the feed's schema."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(feed.schema)
    }
