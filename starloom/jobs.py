"""CLI registry of batch jobs, which take a session and a data folder, and streaming jobs."""

from starloom.learning import buyers, categories, demand, recommend
from starloom.operators import star
from starloom.plans import enforcement, history, mending, merges, rehearsals, spellings
from starloom.profiling import (
    columns,
    dependencies,
    schema_design,
    sketches,
    stored,
    structure,
)
from starloom.quality import (
    cell_audits,
    completeness,
    name_variants,
    prechecks,
    reconcile,
    repairs,
    repeats,
    stored_checks,
)
from starloom.reports import accounts, baskets, customers, estimates, products, revenue
from starloom.sources import landing
from starloom.streaming import ingest, monitors, sales

_JOBS = (
    rehearsals.ingest_day,
    rehearsals.ingest_scheduled_days,
    rehearsals.warehouse_first_load,
    rehearsals.ingest_day_quarantine,
    rehearsals.backfill_date_range,
    rehearsals.reload_day_idempotent,
    rehearsals.ingest_restart_after_stop,
    rehearsals.reload_late_days,
    rehearsals.refresh_star_table,
    rehearsals.recover_undated_lines,
    rehearsals.serve_star_schema,
    mending.replay_quarantined_lines,
    spellings.merge_lookup_members,
    enforcement.enforce_warehouse_constraints,
    merges.upsert_lookup_dims,
    merges.upsert_dim_campaign,
    merges.upsert_dim_customer,
    merges.upsert_dim_product,
    merges.upsert_fact_sale,
    merges.upsert_fact_sale_item,
    history.product_price_history,
    history.customer_detail_history,
    landing.land_typed_feed,
    star.sales_star_view,
    cell_audits.quarantine_faulty_cells,
    cell_audits.parse_discount_texts,
    cell_audits.audit_date_formats,
    cell_audits.audit_numeric_cells,
    cell_audits.count_missing_tokens,
    repairs.suggest_cell_repairs,
    completeness.feed_arrival_curve,
    completeness.sale_id_gaps,
    prechecks.feed_day_precheck,
    prechecks.preview_dimension_overwrites,
    prechecks.resolve_lookup_ids,
    prechecks.check_unique_emails,
    prechecks.check_orphan_items,
    prechecks.dry_run_strict_days,
    repeats.keep_first_losses,
    repeats.conflicting_key_versions,
    name_variants.lookup_name_variants,
    stored_checks.audit_warehouse_constraints,
    stored_checks.check_foreign_keys,
    stored_checks.star_excluded_rows,
    stored_checks.sale_total_outliers,
    reconcile.reconcile_sale_totals,
    reconcile.reconcile_feed_with_warehouse,
    reconcile.revenue_restatement,
    columns.profile_feed_columns,
    columns.profile_frequent_values,
    columns.profile_numeric_columns,
    columns.profile_correlations,
    columns.profile_anomalies,
    sketches.approx_feed_cardinality,
    sketches.approx_heavy_keys,
    structure.profile_redundancy,
    structure.candidate_keys,
    structure.discover_references,
    structure.normalisation_loss,
    dependencies.dependency_violations,
    dependencies.discover_dependencies,
    schema_design.propose_normalised_schema,
    stored.warehouse_dictionary,
    stored.lookup_member_usage,
    revenue.rollup_daily_channel,
    revenue.cube_customer_groups,
    revenue.campaign_performance,
    revenue.revenue_trend,
    products.rollup_category_brand,
    products.discount_depth_margin,
    products.top_products_by_country,
    products.size_curves,
    products.product_abc_classes,
    customers.customer_rfm,
    customers.signup_cohort_retention,
    customers.monthly_customer_flow,
    customers.repurchase_channel_paths,
    accounts.link_customer_accounts,
    baskets.products_bought_together,
    baskets.frequent_category_sets,
    estimates.approx_active_customers,
    estimates.approx_sale_quantiles,
    estimates.sample_sales_by_channel,
    ingest.stream_ingest_warehouse,
    sales.stream_first_items,
    sales.stream_daily_channel_revenue,
    sales.stream_sale_completion,
    monitors.stream_feed_health,
    monitors.stream_price_mismatches,
    monitors.stream_customer_changes,
    buyers.customer_segments,
    buyers.repeat_purchase_scores,
    demand.forecast_category_demand,
    demand.discount_response,
    recommend.recommend_products,
    categories.suggest_product_category,
)
JOBS = {job.__name__: job for job in _JOBS}

STREAMS = {
    "ingest": ingest.start_ingest,
    "first_items": sales.start_first_items,
    "channel_revenue": sales.start_channel_revenue,
    "sale_completion": sales.start_sale_completion,
    "feed_health": monitors.start_feed_health,
    "price_findings": monitors.start_price_check,
    "customer_changes": monitors.start_customer_log,
}
