"""Named jobs and their cross-check SQL.

``JOBS`` maps each job name to a function of ``(spark, data_dir)``;
``CHECK_SQL`` maps the jobs whose result SQL can state to that statement.
The command line (``python -m isobar``) and the tests use these tables.
"""

from __future__ import annotations

from isobar.plans import clear_sky, exports, geography, incremental, ingest, models, outlook, quality, reports, seasonal_gap, stations, statistics

JOBS = {
    "preprocess_readings": ingest.preprocess_readings,
    "quarantine_rejected_readings": ingest.quarantine_rejected_readings,
    "validation_summary": ingest.validation_summary,
    "parse_reading_times": ingest.parse_reading_times,
    "export_reading_lines": ingest.export_reading_lines,
    "load_city_zones": geography.load_city_zones,
    "zone_offsets": geography.zone_offsets,
    "invalid_zones": geography.invalid_zones,
    "rejected_city_rows": geography.rejected_city_rows,
    "unplaced_cities": geography.unplaced_cities,
    "zone_city_counts": geography.zone_city_counts,
    "unlisted_cities": geography.unlisted_cities,
    "city_name_variants": geography.city_name_variants,
    "clear_days": clear_sky.clear_days,
    "clear_months": clear_sky.clear_months,
    "clear_springs": clear_sky.clear_springs,
    "clear_day_counts_by_month": clear_sky.clear_day_counts_by_month,
    "spring_clear_share": clear_sky.spring_clear_share,
    "longest_clear_streak": clear_sky.longest_clear_streak,
    "label_mix": clear_sky.label_mix,
    "top_clear_cities_per_zone": clear_sky.top_clear_cities_per_zone,
    "clear_spring_counts_by_zone": clear_sky.clear_spring_counts_by_zone,
    "monthly_zone_stats": statistics.monthly_zone_stats,
    "yearly_zone_stats": statistics.yearly_zone_stats,
    "zone_stats_rollup": statistics.zone_stats_rollup,
    "daily_city_stats": statistics.daily_city_stats,
    "monthly_city_stats": statistics.monthly_city_stats,
    "monthly_mean_change": statistics.monthly_mean_change,
    "local_hour_profile": statistics.local_hour_profile,
    "daily_temperature_range": statistics.daily_temperature_range,
    "city_year_extremes": statistics.city_year_extremes,
    "hottest_hours": statistics.hottest_hours,
    "monthly_city_profile": statistics.monthly_city_profile,
    "stat_outliers": statistics.stat_outliers,
    "season_means": seasonal_gap.season_means,
    "seasonal_gap_full_ranking": seasonal_gap.seasonal_gap_full_ranking,
    "seasonal_gap_top_cities": seasonal_gap.seasonal_gap_top_cities,
    "seasonal_gap_top_cities_as_written": seasonal_gap.seasonal_gap_top_cities_as_written,
    "seasonal_gap_preset_diff": seasonal_gap.seasonal_gap_preset_diff,
    "gap_rank_movers": seasonal_gap.gap_rank_movers,
    "duplicate_cells": quality.duplicate_cells,
    "conflicting_readings": quality.conflicting_readings,
    "late_arrivals": quality.late_arrivals,
    "stacked_readings_count": quality.stacked_readings_count,
    "reading_coverage": quality.reading_coverage,
    "reading_gaps": quality.reading_gaps,
    "delivery_audit": quality.delivery_audit,
    "hourly_observations": quality.hourly_observations,
    "fill_short_gaps": quality.fill_short_gaps,
    "rolling_day_mean_temperature": quality.rolling_day_mean_temperature,
    "approx_monthly_quantiles": quality.approx_monthly_quantiles,
    "frequent_labels_approx": quality.frequent_labels_approx,
    "approx_reporting_cities": quality.approx_reporting_cities,
    "export_clear_springs_records": exports.export_clear_springs_records,
    "export_monthly_stats_records": exports.export_monthly_stats_records,
    "export_seasonal_gap_records": exports.export_seasonal_gap_records,
    "clear_springs_lines": exports.clear_springs_lines,
    "monthly_stats_lines": exports.monthly_stats_lines,
    "seasonal_gap_lines": exports.seasonal_gap_lines,
    "upsert_latest_readings": incremental.upsert_latest_readings,
    "refresh_monthly_stats": incremental.refresh_monthly_stats,
    "climate_clusters": models.climate_clusters,
    "clear_spring_cities": reports.clear_spring_cities,
    "climate_report": reports.climate_report,
    "zone_stats_by_local_month": reports.zone_stats_by_local_month,
    "reading_gap_summary": reports.reading_gap_summary,
    "recover_misfiled_readings": reports.recover_misfiled_readings,
    "heat_waves": reports.heat_waves,
    "cold_spells": reports.cold_spells,
    "monthly_stats_revisions": reports.monthly_stats_revisions,
    "estimate_from_neighbours": reports.estimate_from_neighbours,
    "temperature_anomaly_model": models.temperature_anomaly_model,
    "labels_as_of": stations.labels_as_of,
    "station_shifts": stations.station_shifts,
    "regional_heat_waves": stations.regional_heat_waves,
    "front_arrivals": stations.front_arrivals,
    "pressure_drops": outlook.pressure_drops,
    "temperature_forecast": outlook.temperature_forecast,
    "weather_sequences": outlook.weather_sequences,
    "warming_trends": outlook.warming_trends,
    "similar_seasons": outlook.similar_seasons,
}

CHECK_SQL = {
    "preprocess_readings": ingest.PREPROCESS_READINGS_SQL,
    "quarantine_rejected_readings": ingest.QUARANTINE_REJECTED_READINGS_SQL,
    "validation_summary": ingest.VALIDATION_SUMMARY_SQL,
    "parse_reading_times": ingest.PARSE_READING_TIMES_SQL,
    "export_reading_lines": ingest.EXPORT_READING_LINES_SQL,
    "load_city_zones": geography.LOAD_CITY_ZONES_SQL,
    "zone_offsets": geography.ZONE_OFFSETS_SQL,
    "invalid_zones": geography.INVALID_ZONES_SQL,
    "rejected_city_rows": geography.REJECTED_CITY_ROWS_SQL,
    "unplaced_cities": geography.UNPLACED_CITIES_SQL,
    "zone_city_counts": geography.ZONE_CITY_COUNTS_SQL,
    "unlisted_cities": geography.UNLISTED_CITIES_SQL,
    "city_name_variants": geography.CITY_NAME_VARIANTS_SQL,
    "clear_days": clear_sky.CLEAR_DAYS_SQL,
    "clear_months": clear_sky.CLEAR_MONTHS_SQL,
    "clear_springs": clear_sky.CLEAR_SPRINGS_SQL,
    "clear_day_counts_by_month": clear_sky.CLEAR_DAY_COUNTS_BY_MONTH_SQL,
    "spring_clear_share": clear_sky.SPRING_CLEAR_SHARE_SQL,
    "longest_clear_streak": clear_sky.LONGEST_CLEAR_STREAK_SQL,
    "label_mix": clear_sky.LABEL_MIX_SQL,
    "top_clear_cities_per_zone": clear_sky.TOP_CLEAR_CITIES_PER_ZONE_SQL,
    "clear_spring_counts_by_zone": clear_sky.CLEAR_SPRING_COUNTS_BY_ZONE_SQL,
    "monthly_zone_stats": statistics.MONTHLY_ZONE_STATS_SQL,
    "yearly_zone_stats": statistics.YEARLY_ZONE_STATS_SQL,
    "zone_stats_rollup": statistics.ZONE_STATS_ROLLUP_SQL,
    "daily_city_stats": statistics.DAILY_CITY_STATS_SQL,
    "monthly_city_stats": statistics.MONTHLY_CITY_STATS_SQL,
    "monthly_mean_change": statistics.MONTHLY_MEAN_CHANGE_SQL,
    "local_hour_profile": statistics.LOCAL_HOUR_PROFILE_SQL,
    "daily_temperature_range": statistics.DAILY_TEMPERATURE_RANGE_SQL,
    "city_year_extremes": statistics.CITY_YEAR_EXTREMES_SQL,
    "hottest_hours": statistics.HOTTEST_HOURS_SQL,
    "monthly_city_profile": statistics.MONTHLY_CITY_PROFILE_SQL,
    "stat_outliers": statistics.STAT_OUTLIERS_SQL,
    "season_means": seasonal_gap.SEASON_MEANS_SQL,
    "seasonal_gap_full_ranking": seasonal_gap.SEASONAL_GAP_FULL_RANKING_SQL,
    "seasonal_gap_top_cities": seasonal_gap.SEASONAL_GAP_TOP_CITIES_SQL,
    "seasonal_gap_top_cities_as_written": seasonal_gap.SEASONAL_GAP_TOP_CITIES_AS_WRITTEN_SQL,
    "gap_rank_movers": seasonal_gap.GAP_RANK_MOVERS_SQL,
    "duplicate_cells": quality.DUPLICATE_CELLS_SQL,
    "conflicting_readings": quality.CONFLICTING_READINGS_SQL,
    "late_arrivals": quality.LATE_ARRIVALS_SQL,
    "stacked_readings_count": quality.STACKED_READINGS_COUNT_SQL,
    "reading_coverage": quality.READING_COVERAGE_SQL,
    "reading_gaps": quality.READING_GAPS_SQL,
    "delivery_audit": quality.DELIVERY_AUDIT_SQL,
    "hourly_observations": quality.HOURLY_OBSERVATIONS_SQL,
    "fill_short_gaps": quality.FILL_SHORT_GAPS_SQL,
    "rolling_day_mean_temperature": quality.ROLLING_DAY_MEAN_TEMPERATURE_SQL,
    "export_clear_springs_records": exports.EXPORT_CLEAR_SPRINGS_RECORDS_SQL,
    "export_monthly_stats_records": exports.EXPORT_MONTHLY_STATS_RECORDS_SQL,
    "export_seasonal_gap_records": exports.EXPORT_SEASONAL_GAP_RECORDS_SQL,
    "clear_springs_lines": exports.CLEAR_SPRINGS_LINES_SQL,
    "upsert_latest_readings": incremental.UPSERT_LATEST_READINGS_SQL,
    "refresh_monthly_stats": statistics.MONTHLY_ZONE_STATS_SQL,
    "clear_spring_cities": reports.CLEAR_SPRING_CITIES_SQL,
    "zone_stats_by_local_month": reports.ZONE_STATS_BY_LOCAL_MONTH_SQL,
    "reading_gap_summary": reports.READING_GAP_SUMMARY_SQL,
    "heat_waves": reports.HEAT_WAVES_SQL,
    "cold_spells": reports.COLD_SPELLS_SQL,
    "estimate_from_neighbours": reports.ESTIMATE_FROM_NEIGHBOURS_SQL,
    "labels_as_of": stations.LABELS_AS_OF_SQL,
    "station_shifts": stations.STATION_SHIFTS_SQL,
    "regional_heat_waves": stations.REGIONAL_HEAT_WAVES_SQL,
    "front_arrivals": stations.FRONT_ARRIVALS_SQL,
    "pressure_drops": outlook.PRESSURE_DROPS_SQL,
}
