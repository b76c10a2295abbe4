"""The retail chain's feeds, data quality rules and tables, and the jobs that refresh them."""

from tillstream.plans import (
    backfill,
    customers,
    daily_run,
    employees,
    monitors,
    orders,
    outlet_staff,
    outlets,
    price_catalog,
    products,
    regions,
    status,
)
from tillstream.warehouse import Dataset

_FEED_MODULES = (
    orders,
    status,
    customers,
    employees,
    products,
    price_catalog,
    outlets,
    outlet_staff,
)

DATASETS = {
    value.name: value
    for module in (*_FEED_MODULES, regions, backfill, monitors, daily_run)
    for value in vars(module).values()
    if isinstance(value, Dataset)
}
