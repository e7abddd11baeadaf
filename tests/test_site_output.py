"""The search for the weather point nearest to a site, and joins that must not send readings or weather to every worker."""

from __future__ import annotations

import math
import random

from gridspark import jobs


def test_readings_and_weather_are_not_broadcast(spark, sf001):
    plan = jobs.wind_power_curve(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2


def test_hours_of_weather_are_not_broadcast_to_the_sites(spark, sf001):
    plan = jobs.weather_expected_output(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin [knownfloatingpointnormalized(normalizenanandzero(point_latitude") == 2
