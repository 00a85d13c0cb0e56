"""Every job of the mart. Each takes a session and a source, and returns a DataFrame."""

from ordermart.plans.analytics.customers import (
    customers_above_avg_sales,
    high_value_customers,
    sales_by_segment,
    top_customer_share,
    top_customers_by_profit,
    top_customers_by_sales,
)
from ordermart.plans.analytics.discounts import (
    discount_band_impact,
    discount_profit_regression,
)
from ordermart.plans.analytics.geography import sales_by_state, top_cities_by_sales
from ordermart.plans.analytics.kpis import (
    average_discount,
    headline_kpis,
    total_profit,
    total_quantity,
    total_sales,
)
from ordermart.plans.analytics.product_links import (
    order_product_pairs,
    product_identity_groups,
)
from ordermart.plans.analytics.products import (
    loss_making_products,
    loss_product_count,
    product_profit_rank,
    products_above_avg_sales,
    products_below_avg_profit,
    profit_by_sub_category,
    profit_mix_by_category,
    sales_by_category,
    top_products_by_profit,
    top_products_by_sales,
)
from ordermart.plans.analytics.shipping import sales_by_ship_mode, shipping_days_by_mode
from ordermart.plans.analytics.suite import run_analysis_suite
from ordermart.plans.analytics.trends import (
    avg_order_value_by_year,
    month_seasonality,
    period_sales_growth,
    sales_by_category_and_year,
    sales_by_month,
    sales_by_quarter,
    sales_by_year,
    yoy_sales_growth,
)
from ordermart.plans.incremental.cycle import compact_warehouse, run_feed_cycle
from ordermart.plans.incremental.diff import diff_export_against_warehouse
from ordermart.plans.incremental.dimensions import merge_dim_customer, merge_dim_product
from ordermart.plans.incremental.fact import upsert_fact_from_feed
from ordermart.plans.incremental.performance import refresh_sales_performance
from ordermart.plans.load.deployment import deploy_and_load
from ordermart.plans.load.dimensions import (
    load_dim_customer,
    load_dim_location,
    load_dim_product,
    load_dim_ship_mode,
)
from ordermart.plans.load.from_files import load_star_from_files
from ordermart.plans.load.full_load import load_star_schema
from ordermart.plans.load.ignoring_case import load_star_ignoring_case
from ordermart.plans.load.recovery import reload_after_stop
from ordermart.plans.load.under_fact import reload_dimensions_under_fact
from ordermart.plans.modelling.customer_clusters import customer_value_clusters
from ordermart.plans.modelling.forecast import monthly_sales_forecast
from ordermart.plans.modelling.loss_lines import loss_line_classifier
from ordermart.plans.profiling.spellings import (
    profile_id_name_conflicts,
    profile_spelling_variants,
)
from ordermart.plans.profiling.structure import (
    profile_columns,
    profile_order_grain,
    profile_structure,
)
from ordermart.plans.profiling.values import (
    profile_dates,
    profile_measures,
    profile_value_counts,
)
from ordermart.plans.quality.control_totals import (
    recheck_control_totals,
    validate_control_totals,
    validate_stated_totals,
)
from ordermart.plans.quality.export_checks import (
    check_column_limits,
    check_natural_key_conflicts,
    check_staged_types,
    check_value_constraints,
)
from ordermart.plans.quality.warehouse_audits import (
    audit_fact_constraints,
    audit_warehouse_columns,
    audit_warehouse_keys,
    faulty_fact_lines,
    validate_business_rules,
    validate_orphan_keys,
)
from ordermart.plans.reporting.dashboard import kpi_dashboard_refresh
from ordermart.plans.reporting.estimates import (
    approx_distinct_rollup,
    approx_measure_quartiles,
)
from ordermart.plans.reporting.performance import (
    performance_category_for_year,
    performance_recent_top20,
    publish_sales_performance,
    sales_performance,
)
from ordermart.plans.reporting.reports import (
    customer_account_summaries,
    most_profitable_products,
    report_customer_summary,
    report_sales_by_year,
    report_top_products_by_profit,
    year_summary,
)
from ordermart.plans.staging.files import check_file_headers, stage_csv_files
from ordermart.plans.staging.lines import rejected_order_lines, typed_order_lines
from ordermart.plans.staging.workbooks import stage_workbooks
from ordermart.streaming.export import stream_validate_export
from ordermart.streaming.feed import (
    stream_daily_category_sales,
    stream_fact_from_feed,
    stream_hourly_rule_checks,
    stream_latest_order_lines,
)

__all__ = [
    "approx_distinct_rollup",
    "approx_measure_quartiles",
    "audit_fact_constraints",
    "audit_warehouse_columns",
    "audit_warehouse_keys",
    "average_discount",
    "avg_order_value_by_year",
    "check_column_limits",
    "check_file_headers",
    "check_natural_key_conflicts",
    "check_staged_types",
    "check_value_constraints",
    "compact_warehouse",
    "customer_account_summaries",
    "customer_value_clusters",
    "customers_above_avg_sales",
    "deploy_and_load",
    "diff_export_against_warehouse",
    "discount_band_impact",
    "discount_profit_regression",
    "faulty_fact_lines",
    "headline_kpis",
    "high_value_customers",
    "kpi_dashboard_refresh",
    "load_dim_customer",
    "load_dim_location",
    "load_dim_product",
    "load_dim_ship_mode",
    "load_star_from_files",
    "load_star_ignoring_case",
    "load_star_schema",
    "loss_line_classifier",
    "loss_making_products",
    "loss_product_count",
    "merge_dim_customer",
    "merge_dim_product",
    "month_seasonality",
    "monthly_sales_forecast",
    "most_profitable_products",
    "order_product_pairs",
    "performance_category_for_year",
    "performance_recent_top20",
    "period_sales_growth",
    "product_identity_groups",
    "product_profit_rank",
    "products_above_avg_sales",
    "products_below_avg_profit",
    "profile_columns",
    "profile_dates",
    "profile_id_name_conflicts",
    "profile_measures",
    "profile_order_grain",
    "profile_spelling_variants",
    "profile_structure",
    "profile_value_counts",
    "profit_by_sub_category",
    "profit_mix_by_category",
    "publish_sales_performance",
    "recheck_control_totals",
    "refresh_sales_performance",
    "rejected_order_lines",
    "reload_after_stop",
    "reload_dimensions_under_fact",
    "report_customer_summary",
    "report_sales_by_year",
    "report_top_products_by_profit",
    "run_analysis_suite",
    "run_feed_cycle",
    "sales_by_category",
    "sales_by_category_and_year",
    "sales_by_month",
    "sales_by_quarter",
    "sales_by_segment",
    "sales_by_ship_mode",
    "sales_by_state",
    "sales_by_year",
    "sales_performance",
    "shipping_days_by_mode",
    "stage_csv_files",
    "stage_workbooks",
    "stream_daily_category_sales",
    "stream_fact_from_feed",
    "stream_hourly_rule_checks",
    "stream_latest_order_lines",
    "stream_validate_export",
    "top_cities_by_sales",
    "top_customer_share",
    "top_customers_by_profit",
    "top_customers_by_sales",
    "top_products_by_profit",
    "top_products_by_sales",
    "total_profit",
    "total_quantity",
    "total_sales",
    "typed_order_lines",
    "upsert_fact_from_feed",
    "validate_business_rules",
    "validate_control_totals",
    "validate_orphan_keys",
    "validate_stated_totals",
    "year_summary",
    "yoy_sales_growth",
]
