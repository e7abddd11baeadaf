"""Every query with a SQL statement of its result matches DuckDB on the test tables."""

from __future__ import annotations

import pytest

from gridspark import jobs
from gridspark.plans import generation_sql as g
from gridspark.plans import output_sql as o
from gridspark.plans import sites_sql as s
from gridspark.plans import utilisation_sql as u
from gridspark.plans import weather_sql as w

from compare import assert_same_rows, duckdb_result

CASES = {
    "wind_utilisation": (jobs.wind_utilisation, u.WIND_UTILISATION_SQL),
    "wind_utilisation_all_basis": (jobs.wind_utilisation_all_basis, u.WIND_UTILISATION_ALL_BASIS_SQL),
    "wind_utilisation_recent": (jobs.wind_utilisation_recent, u.WIND_UTILISATION_RECENT_SQL),
    "attach_capacity": (jobs.attach_capacity, u.ATTACH_CAPACITY_SQL),
    "low_share_days": (jobs.low_share_days, u.LOW_SHARE_DAYS_SQL),
    "count_low_share_days": (jobs.count_low_share_days, u.COUNT_LOW_SHARE_DAYS_SQL),
    "low_wind_spells": (jobs.low_wind_spells, u.LOW_WIND_SPELLS_SQL),
    "count_low_share_days_all_basis": (jobs.count_low_share_days_all_basis, u.COUNT_LOW_SHARE_DAYS_ALL_BASIS_SQL),
    "wind_ratio_series": (jobs.wind_ratio_series, u.WIND_RATIO_SERIES_SQL),
    "scan_generation": (jobs.scan_generation, g.SCAN_GENERATION_SQL),
    "enrich_fuel": (jobs.enrich_fuel, g.ENRICH_FUEL_SQL),
    "generation_share": (jobs.generation_share, g.GENERATION_SHARE_SQL),
    "generation_mix": (jobs.generation_mix, g.GENERATION_MIX_SQL),
    "domestic_generation_share": (jobs.domestic_generation_share, g.DOMESTIC_GENERATION_SHARE_SQL),
    "daily_fuel_stats": (jobs.daily_fuel_stats, g.DAILY_FUEL_STATS_SQL),
    "domestic_daily_fuel_stats": (jobs.domestic_daily_fuel_stats, g.DOMESTIC_DAILY_FUEL_STATS_SQL),
    "fuel_mix_stack": (jobs.fuel_mix_stack, g.FUEL_MIX_STACK_SQL),
    "generation_envelope_series": (jobs.generation_envelope_series, g.GENERATION_ENVELOPE_SERIES_SQL),
    "ingest_generation_readings": (jobs.ingest_generation_readings, g.INGEST_GENERATION_READINGS_SQL),
    "publish_daily_fuel_stats": (jobs.publish_daily_fuel_stats, g.DOMESTIC_DAILY_FUEL_STATS_SQL),
    "clean_wind_sites": (jobs.clean_wind_sites, s.CLEAN_WIND_SITES_SQL),
    "grid_to_wgs84": (jobs.grid_to_wgs84, s.GRID_TO_WGS84_SQL),
    "ingest_site_register": (jobs.ingest_site_register, s.INGEST_SITE_REGISTER_SQL),
    "daily_capacity_additions": (jobs.daily_capacity_additions, s.DAILY_CAPACITY_ADDITIONS_SQL),
    "running_capacity": (jobs.running_capacity, s.RUNNING_CAPACITY_SQL),
    "date_spine": (jobs.date_spine, s.DATE_SPINE_SQL),
    "cumulative_capacity": (jobs.cumulative_capacity, s.CUMULATIVE_CAPACITY_SQL),
    "encode_technology": (jobs.encode_technology, s.ENCODE_TECHNOLOGY_SQL),
    "standardize_coordinates": (jobs.standardize_coordinates, s.STANDARDIZE_COORDINATES_SQL),
    "assign_clusters": (jobs.assign_clusters, s.ASSIGN_CLUSTERS_SQL),
    "cluster_centers": (jobs.cluster_centers, s.CLUSTER_CENTERS_SQL),
    "site_centroid": (jobs.site_centroid, s.SITE_CENTROID_SQL),
    "site_map_layer": (jobs.site_map_layer, s.SITE_MAP_LAYER_SQL),
    "validate_weather": (jobs.validate_weather, w.VALIDATE_WEATHER_SQL),
    "flatten_weather": (jobs.flatten_weather, w.FLATTEN_WEATHER_SQL),
    "weather_history": (jobs.weather_history, w.WEATHER_HISTORY_SQL),
    "scan_weather_history": (jobs.scan_weather_history, w.SCAN_WEATHER_HISTORY_SQL),
    "scan_weather_forecast": (jobs.scan_weather_forecast, w.SCAN_WEATHER_FORECAST_SQL),
    "ingest_weather_forecasts": (jobs.ingest_weather_forecasts, w.INGEST_WEATHER_FORECASTS_SQL),
    "latest_forecast": (jobs.latest_forecast, w.LATEST_FORECAST_SQL),
    "forecast_at_horizon": (jobs.forecast_at_horizon, w.FORECAST_AT_HORIZON_SQL),
    "forecast_skill": (jobs.forecast_skill, w.FORECAST_SKILL_SQL),
    "forecast_timeline": (jobs.forecast_timeline, w.FORECAST_TIMELINE_SQL),
    "wind_only_balance": (jobs.wind_only_balance, o.WIND_ONLY_BALANCE_SQL),
    "cluster_capacity_factor": (jobs.cluster_capacity_factor, o.CLUSTER_CAPACITY_FACTOR_SQL),
    "wind_power_curve": (jobs.wind_power_curve, o.WIND_POWER_CURVE_SQL),
    "wind_storage_sizing": (jobs.wind_storage_sizing, o.WIND_STORAGE_SIZING_SQL),
    "feed_gaps": (jobs.feed_gaps, o.FEED_GAPS_SQL),
    "weather_expected_output": (jobs.weather_expected_output, o.WEATHER_EXPECTED_OUTPUT_SQL),
    "wind_complementarity": (jobs.wind_complementarity, o.WIND_COMPLEMENTARITY_SQL),
}

# The odd table set (nulls, repeated rows, repeated keys) for the core paths.
ODD_CASES = [
    "wind_utilisation", "wind_utilisation_all_basis", "low_wind_spells", "generation_share", "generation_mix",
    "domestic_daily_fuel_stats", "daily_fuel_stats", "fuel_mix_stack", "clean_wind_sites",
    "cumulative_capacity", "running_capacity", "encode_technology", "standardize_coordinates",
    "validate_weather", "flatten_weather", "weather_history", "latest_forecast", "forecast_at_horizon",
    "forecast_skill", "wind_only_balance", "cluster_capacity_factor", "wind_power_curve",
    "forecast_timeline", "attach_capacity", "wind_storage_sizing", "feed_gaps",
    "weather_expected_output", "wind_complementarity",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(duckdb_result(sf001, sql), job(spark, sf001).toPandas())


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_odd(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(duckdb_result(odd, sql), job(spark, odd).toPandas())


@pytest.mark.parametrize("name,settings,was,now", [
    ("scan_generation", {"start": "2015-01-01T00:20:00Z", "end": "2024-12-31T12:00:00Z"}, "2019-12-31 23:59:59", "2024-12-31 12:00:00"),
    ("low_share_days", {"threshold": 0.9}, "< 0.1", "< 0.9"),
    ("low_wind_spells", {"threshold": 0.9}, "< 0.1", "< 0.9"),
])
def test_matches_sql_with_settings_that_find_rows(spark, sf001, name, settings, was, now):
    """The small tables hold no rows for the standard settings of these queries."""
    job, sql = CASES[name]
    expected = duckdb_result(sf001, sql.replace(was, now))
    assert len(expected)
    assert_same_rows(expected, job(spark, sf001, **settings).toPandas())
