"""Outlet staff pipeline for CSV files with schema drift (reordered or added columns)."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    from_json,
    lit,
    map_entries,
    nullif,
    sort_array,
    transform,
)

from tillstream.operators.quality import Action, Rule
from tillstream.plans.employees import (
    EMPLOYEE_CHANGES,
    EMPLOYEE_COLUMNS,
    EMPLOYEE_FIELDS,
    EMPLOYEE_RULES,
    normalize_employees,
)
from tillstream.plans.feeds import EMPLOYEES
from tillstream.sources.rescue import RESCUED_DATA
from tillstream.warehouse import ChangeTable, DriftingTable, ValidatedTable

# Outlet files have one record per line. Lines may be truncated, so an unclosed quote must not consume the next line.
OUTLET_STAFF = replace(
    EMPLOYEES, name="outlet_staff", aliases={}, options={"multiLine": "false"}
)


def with_added_values(records: DataFrame) -> DataFrame:
    """Normalize employee records and add `added_values`: extra columns as semicolon-separated name=value pairs."""
    rescued_fields = map_entries(from_json(RESCUED_DATA, "map<string,string>"))
    extra_fields = sort_array(
        F.filter(rescued_fields, lambda field: ~field["key"].isin(*EMPLOYEE_COLUMNS))
    )
    serialized_fields = array_join(
        transform(
            extra_fields, lambda field: concat_ws("=", field["key"], field["value"])
        ),
        ";",
    )
    return normalize_employees(records).select(
        *EMPLOYEE_COLUMNS, nullif(serialized_fields, lit("")).alias("added_values")
    )


OUTLET_STAFF_BRONZE = DriftingTable(
    layer="bronze",
    name="outlet_staff_bronze",
    comment="Every employee change from the outlets, with added columns, bad values and broken lines",
    feed=OUTLET_STAFF,
    time_column="ingestion_time",
    protected=True,
)

OUTLET_STAFF_CLEAN = ValidatedTable(
    layer="bronze",
    name="outlet_staff_clean",
    comment="The outlets' employee changes that have an id and a date",
    source=OUTLET_STAFF_BRONZE,
    select=with_added_values,
    rules=(
        *EMPLOYEE_RULES,
        Rule("valid_process_date", "process_date IS NOT NULL", Action.DROP),
    ),
)

OUTLET_STAFF_CURRENT = ChangeTable(
    layer="silver",
    name="outlet_staff_current",
    comment="The outlets' current staff",
    source=OUTLET_STAFF_CLEAN,
    spec=replace(EMPLOYEE_CHANGES, content=(*EMPLOYEE_FIELDS, "added_values")),
)
