"""Physical plan checks: broadcasts where sizes are fixed, pushdown and pruning, no Python."""

from __future__ import annotations

from gridspark import jobs


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_plan(spark, sf001):
    plan = _plan(jobs.wind_utilisation(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only the columns the report needs are read from the readings.
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "fuelType" in line]
    assert schemas and all("dataset" not in line for line in schemas)


def test_site_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.clean_wind_sites(spark, sf001))
    scan = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert scan
    assert "EqualTo(development_status,Operational)" in scan[0]
    assert "StringStartsWith(technology_type,Wind)" in scan[0]
    assert "IsNotNull(x_coordinate)" in scan[0] and "IsNotNull(operational)" in scan[0]


def test_no_python_in_any_batch_plan(spark, sf001):
    for job in (jobs.generation_mix, jobs.domestic_daily_fuel_stats, jobs.fuel_mix_stack, jobs.grid_to_wgs84,
                jobs.cumulative_capacity, jobs.flatten_weather, jobs.validate_weather, jobs.latest_forecast,
                jobs.hourly_wind_weather):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan, job.__name__


def test_wind_filter_pushed_below_snapshot_totals(spark, sf001):
    plan = jobs.wind_utilisation(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # The name filter sits below the daily aggregate (the plan prints top-down).
    assert "Wind" in plan
    assert plan.index("Aggregate") < plan.rindex("Wind")


def test_json_parsed_once_per_row(spark, sf001):
    for job in (jobs.validate_weather, jobs.scan_weather_history, jobs.latest_forecast, jobs.flatten_weather):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1, job.__name__


def test_weather_copies_removed_after_flattening(spark, sf001):
    plan = _plan(jobs.scan_weather_history(spark, sf001))
    # The only exchange keyed on response_id carries hour rows, not raw payloads.
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(response_id")]
    assert exchanges
    inputs = [line for line in plan.splitlines() if line.startswith("Input") and "payload" in line]
    assert not any("hashpartitioning" in line for line in inputs)
