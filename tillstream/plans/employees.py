"""Employee pipeline: apply CDC records from CSV files to the current-state and history tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.functions.text import empty_to_null, unicode_upper
from tillstream.operators.cdc import ChangeSpec
from tillstream.operators.quality import Action, Rule
from tillstream.plans.feeds import EMPLOYEES
from tillstream.warehouse import (
    ChangeTable,
    DriftingTable,
    ValidatedTable,
    quarantine_table,
)

EMPLOYEE_FIELDS = ("first_name", "country", "department", "salary", "hire_date")
EMPLOYEE_COLUMNS = ("employee_id", *EMPLOYEE_FIELDS, "operation", "process_date")

EMPLOYEE_RULES = (Rule("valid_emp_id", "employee_id IS NOT NULL", Action.DROP),)

EMPLOYEE_CHANGES = ChangeSpec(
    keys=("employee_id",),
    sequence_by="process_date",
    delete_when="operation = 'delete'",
    content=EMPLOYEE_FIELDS,
    exclude=("operation",),
)


def normalize_employees(df: DataFrame) -> DataFrame:
    """Convert empty strings to null and uppercase the country. Whitespace is not trimmed."""
    string_columns = {
        name: empty_to_null(name)
        for name in ("first_name", "country", "department", "operation")
    }
    return df.withColumns(string_columns).withColumn(
        "country", unicode_upper(col("country"))
    )


EMPLOYEES_RAW_BRONZE = DriftingTable(
    layer="bronze",
    name="employees_raw_bronze",
    comment="Every employee change as it was sent",
    feed=EMPLOYEES,
    time_column="ingestion_time",
    protected=True,
)

EMPLOYEES_BRONZE_CLEAN = ValidatedTable(
    layer="bronze",
    name="employees_bronze_clean",
    comment="Employee changes that name an employee",
    source=EMPLOYEES_RAW_BRONZE,
    select=lambda df: normalize_employees(df).select(*EMPLOYEE_COLUMNS),
    rules=EMPLOYEE_RULES,
)

EMPLOYEES_UNDATED = quarantine_table(
    "employees_undated", EMPLOYEES_BRONZE_CLEAN, EMPLOYEE_CHANGES.rules
)

CURRENT_EMPLOYEES = ChangeTable(
    layer="silver",
    name="current_employees",
    comment="The current staff",
    source=EMPLOYEES_BRONZE_CLEAN,
    spec=EMPLOYEE_CHANGES,
    quarantine=EMPLOYEES_UNDATED,
)

EMPLOYEES_HISTORY = ChangeTable(
    layer="silver",
    name="employees_history",
    comment="Every version of each employee, with the dates between which it held",
    source=EMPLOYEES_BRONZE_CLEAN,
    spec=EMPLOYEE_CHANGES,
    quarantine=EMPLOYEES_UNDATED,
    keep_history=True,
)
