"""Registry of the jobs available from the command line, keyed by name."""

from hectoscope.plans import (
    audit,
    baselines,
    catalog,
    cleaning,
    customers,
    datasets,
    enrichment,
    families,
    feature_groups,
    features,
    growth,
    negatives,
    potential,
    profiles,
    restatements,
    screening,
    studies,
    trends,
    univariate,
)
from hectoscope.streaming import deliveries, restated, volumes

_JOBS = (
    studies.eda_full_run,
    studies.sales_exploration_run,
    studies.table_study_run,
    cleaning.sales_cleaning_run,
    datasets.extract_datasets,
    datasets.stage_tables,
    datasets.scan_dimensions,
    datasets.scan_sales,
    datasets.sql_query,
    datasets.scan_database_sales,
    datasets.database_statement,
    catalog.database_catalog_audit,
    catalog.table_inventory,
    catalog.column_type_census,
    catalog.frame_info,
    catalog.null_estimates,
    catalog.approx_data_dictionary,
    audit.dataset_review,
    audit.data_dictionary,
    audit.domain_check,
    audit.duplicate_keys,
    audit.repeated_key_causes,
    audit.top_null_columns,
    audit.sales_validation,
    negatives.negative_rows,
    negatives.negative_summary,
    negatives.negative_by_mix,
    enrichment.monthly_volume,
    enrichment.enrich_sales,
    enrichment.enrich_monthly,
    enrichment.join_coverage_audit,
    trends.period_to_date,
    trends.invalid_periods,
    trends.period_mix_sales,
    trends.trend_series,
    trends.mix_share_growth,
    trends.seasonal_decomposition,
    trends.macro_lag_correlations,
    trends.approx_active_customers,
    families.filter_mix_range,
    families.mix_stats,
    families.box_stats_by_group,
    families.kde_by_group,
    families.approx_kde,
    families.approx_iqr_outliers,
    families.iterative_outlier_trim,
    families.volume_drift,
    univariate.univariate_report,
    univariate.report_sink,
    univariate.describe_numeric,
    univariate.skew_kurtosis,
    univariate.iqr_outliers,
    univariate.outlier_rows,
    univariate.measure_columns,
    univariate.histogram,
    univariate.kde,
    univariate.box_stats,
    profiles.profile_report,
    profiles.profile_overview,
    profiles.profile_numeric,
    profiles.profile_frequencies,
    profiles.profile_text_lengths,
    profiles.profile_text_tokens,
    profiles.spelling_variants,
    profiles.profile_correlations,
    profiles.profile_associations,
    profiles.profile_interactions,
    profiles.profile_missing_patterns,
    profiles.profile_missing_correlations,
    profiles.profile_rows,
    profiles.profile_temporal,
    profiles.profile_alerts,
    profiles.approx_frequent_values,
    features.feature_table,
    features.feature_table_check,
    features.family_panel_features,
    features.scoring_snapshot,
    features.recency_months,
    features.dense_panel,
    features.panel_gap_audit,
    features.calendar_feature_table,
    feature_groups.rolling_volume,
    feature_groups.semester_lags,
    feature_groups.semester_lead,
    feature_groups.first_difference,
    feature_groups.seasonal_difference,
    feature_groups.semester_difference,
    feature_groups.monthly_lag_bank,
    feature_groups.semester_lag_bank,
    feature_groups.growth_target,
    feature_groups.purchase_flag,
    feature_groups.purchase_frequency,
    feature_groups.remaining_purchases,
    restatements.sales_upsert,
    restatements.feature_table_refresh,
    customers.segment_volume_rollup,
    customers.district_penetration,
    customers.peer_volume_gap,
    customers.rfv_scores,
    customers.cohort_retention,
    customers.volume_concentration,
    screening.feature_target_correlations,
    screening.growth_by_segment,
    screening.volume_autocorrelation,
    baselines.growth_linear_model,
    baselines.growth_backtest,
    baselines.customer_autoregression,
    baselines.smoothed_volume_forecast,
    baselines.customer_month_effects,
    baselines.customer_clusters,
    growth.growth_nonlinear_model,
    growth.growth_classifier,
    growth.growth_potential_ranking,
    growth.growth_drivers,
    potential.growth_bridge,
    potential.product_recommendations,
    volumes.stream_monthly_volume,
    volumes.stream_customer_features,
    deliveries.stream_enrich_sales,
    deliveries.stream_outlier_alerts,
    deliveries.stream_delivery_quality,
    restated.stream_restated_trends,
)

JOBS = {job.__name__: job for job in _JOBS}
