"""Registry of jobs by name. Each job takes a Spark session and a source, and returns a DataFrame."""

from starmill.models import (
    forecast,
    product_lines,
    recommendations,
    repeat_purchase,
    segments,
)
from starmill.plans import (
    bronze,
    gold,
    history,
    incremental,
    quarantine,
    recovery,
    refresh,
    silver,
)
from starmill.quality import (
    catalog,
    cleansing_audits,
    deliveries,
    identity,
    integration,
    profiles,
    raw_checks,
    suites,
)
from starmill.reports import backlog, baskets, customers, estimates, products
from starmill.reports import sales as sales_reports
from starmill.streaming import master_data
from starmill.streaming import sales as sales_streams

JOBS = {
    job.__name__: job
    for job in (
        refresh.warehouse_refresh,
        refresh.publish_gold,
        refresh.layer_names_across_loads,
        bronze.load_bronze,
        bronze.csv_read_customers,
        bronze.csv_read_products,
        silver.load_silver,
        silver.silver_customers,
        silver.silver_products,
        silver.silver_sales,
        silver.silver_demographics,
        silver.silver_locations,
        silver.silver_categories,
        gold.dim_customers,
        gold.dim_products,
        gold.fact_sales,
        gold.sales_mart,
        recovery.restart_stopped_load,
        quarantine.load_with_quarantine,
        history.append_customer_loads,
        history.customer_dimension_upsert,
        history.extract_changes,
        incremental.incremental_sales_load,
        suites.bronze_quality_suite,
        suites.silver_quality_suite,
        suites.gold_quality_suite,
        deliveries.csv_rejected_lines,
        deliveries.silver_blocking_values,
        deliveries.column_contract_report,
        raw_checks.duplicate_or_null_keys,
        raw_checks.untrimmed_values,
        raw_checks.null_or_negative_costs,
        raw_checks.inverted_validity_ranges,
        raw_checks.invalid_sales_dates,
        raw_checks.out_of_sequence_orders,
        raw_checks.inconsistent_amounts,
        raw_checks.future_birthdates,
        raw_checks.products_without_category,
        raw_checks.sales_without_product,
        raw_checks.sales_without_customer,
        raw_checks.product_versions_with_sales,
        raw_checks.repeated_sales_lines,
        raw_checks.conflicting_order_lines,
        cleansing_audits.customer_version_ranks,
        cleansing_audits.code_mapping_audit,
        cleansing_audits.sales_repair_audit,
        cleansing_audits.product_validity_by_start,
        profiles.value_domains,
        profiles.dimension_value_domains,
        profiles.silver_schema_report,
        catalog.warehouse_catalog,
        profiles.key_pattern_search,
        profiles.column_profile,
        profiles.key_format_profile,
        profiles.approx_key_cardinality,
        profiles.approx_dominant_sales_keys,
        integration.dimension_join_fanout,
        integration.shared_product_numbers,
        integration.gender_source_agreement,
        integration.orphan_facts,
        integration.customer_source_coverage,
        integration.layer_reconciliation,
        identity.customer_identity_clusters,
        products.sales_at_historic_cost,
        products.product_report,
        products.top_products_per_category,
        products.product_yearly_performance,
        products.product_abc_classes,
        products.price_volume_bridge,
        sales_reports.sales_key_metrics,
        sales_reports.monthly_sales_trend,
        sales_reports.sales_cube,
        sales_reports.shipping_lead_times,
        backlog.daily_order_backlog,
        sales_reports.sales_by_demographics,
        baskets.products_bought_together,
        baskets.frequent_category_sets,
        customers.customer_report,
        customers.customer_rfm_scores,
        customers.cohort_retention,
        estimates.approx_active_customers,
        estimates.approx_order_value_quantiles,
        sales_streams.stream_bronze_ingest,
        sales_streams.stream_silver_sales,
        sales_streams.stream_fact_sales,
        sales_streams.stream_daily_sales,
        sales_streams.stream_sales_quality,
        master_data.stream_customer_upsert,
        master_data.stream_product_versions,
        segments.customer_segments,
        repeat_purchase.repeat_purchase_scores,
        forecast.category_sales_forecast,
        product_lines.product_line_imputation,
        recommendations.product_recommendations,
    )
}
