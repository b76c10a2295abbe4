"""Reports over archived feed deliveries. Each takes a SparkSession and the archive directory."""

from tillstream.reports.audits import (
    delivery_volumes,
    duplicate_orders,
    feed_lateness,
    file_lineage_audit,
    franchise_delivery_volumes,
    franchise_repeated_deliveries,
    hot_ids,
    orphan_keys,
    region_spellings,
    repeated_deliveries,
)
from tillstream.reports.customers import (
    change_metrics_by_wave,
    customer_field_changes,
    customer_identity_clusters,
    customers_as_of,
    orders_with_customer_version,
    outdated_customers,
    purge_deleted_customers,
    tied_customer_changes,
)
from tillstream.reports.fulfilment import (
    approx_delivery_percentiles,
    delivery_time_by_region,
    open_orders_by_day,
    order_lifecycle_faults,
    order_milestones,
    region_summary,
    status_transitions,
    weekly_order_funnel,
)
from tillstream.reports.layers import publish_order_layers
from tillstream.reports.price_catalog import (
    catalog_as_of,
    catalog_history,
    catalog_mismatches,
    catalog_sorted_export,
    catalog_version_diff,
    catalog_with_categories,
    merge_change_outcomes,
)
from tillstream.reports.products import (
    product_price_changes,
    stock_value_by_category,
    upserted_products,
)
from tillstream.reports.quality import (
    quarantined_customer_changes,
    rule_results,
    text_profiles,
    warned_values,
    wave_verdicts,
)
from tillstream.reports.sales import (
    approx_active_customers,
    customer_cohort_retention,
    daily_orders_trend,
    orders_by_customer_location,
    restated_daily_counts,
    top_customers_by_region,
)
from tillstream.reports.staff import monthly_headcount_payroll, monthly_staff_turnover

__all__ = [
    "approx_active_customers",
    "approx_delivery_percentiles",
    "catalog_as_of",
    "catalog_history",
    "catalog_mismatches",
    "catalog_sorted_export",
    "catalog_version_diff",
    "catalog_with_categories",
    "change_metrics_by_wave",
    "customer_cohort_retention",
    "customer_field_changes",
    "customer_identity_clusters",
    "customers_as_of",
    "daily_orders_trend",
    "delivery_time_by_region",
    "delivery_volumes",
    "duplicate_orders",
    "feed_lateness",
    "file_lineage_audit",
    "franchise_delivery_volumes",
    "franchise_repeated_deliveries",
    "hot_ids",
    "merge_change_outcomes",
    "monthly_headcount_payroll",
    "monthly_staff_turnover",
    "open_orders_by_day",
    "order_lifecycle_faults",
    "order_milestones",
    "orders_by_customer_location",
    "orders_with_customer_version",
    "orphan_keys",
    "outdated_customers",
    "product_price_changes",
    "publish_order_layers",
    "purge_deleted_customers",
    "quarantined_customer_changes",
    "region_spellings",
    "region_summary",
    "repeated_deliveries",
    "restated_daily_counts",
    "rule_results",
    "status_transitions",
    "stock_value_by_category",
    "text_profiles",
    "tied_customer_changes",
    "top_customers_by_region",
    "upserted_products",
    "warned_values",
    "wave_verdicts",
    "weekly_order_funnel",
]
