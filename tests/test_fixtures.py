"""Hand-computed fixtures for generation shares, capacity, coordinates and payloads.

All rows are made up for the tests; expected values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest
from gridspark.functions.geo import with_wgs84
from gridspark.operators import calendar, sites as site_ops, weather as weather_ops
from gridspark.plans import weather as weather_plans
from gridspark.sources import schemas

# (startTime, {fuelType: generation}); publishTime is startTime + 5 minutes.
SNAPSHOTS = [
    ("2025-01-28T00:00:00Z", {"WIND": 400, "CCGT": 300, "NUCLEAR": 100, "INTFR": 250, "PS": -50, "XYZ": 999}),
    ("2025-01-28T00:05:00Z", {"WIND": 200, "CCGT": 500, "NUCLEAR": 100, "INTFR": -300}),
    ("2025-01-29T00:00:00Z", {"WIND": 90, "CCGT": 710, "NUCLEAR": 100, "INTFR": 100}),
    ("2025-01-30T00:00:00Z", {"WIND": 50, "CCGT": 850, "NUCLEAR": 100}),
    ("2025-01-30T00:05:00Z", {"WIND": 0, "CCGT": 0}),
    ("2025-01-30T00:10:00Z", {"WIND": None, "CCGT": 500}),
]


def _plus_five(text: str) -> str:
    t = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ") + dt.timedelta(minutes=5)
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


@pytest.fixture(scope="module")
def readings(spark):
    rows = [("FUELINST", _plus_five(start), start, start[:10], 1, fuel, gen, dt.datetime(2025, 2, 1))
            for start, fuels in SNAPSHOTS for fuel, gen in fuels.items()]
    return spark.createDataFrame(rows, schemas.FUEL_READINGS)


# ref_id, technology, status, MW, x, y, operational date
SITES = [
    (1, "Wind Onshore", "Operational", 100.0, 651409.903, 313177.270, dt.date(2025, 1, 26)),
    (2, "Wind Offshore", "Operational", 400.0, 400000.0, 300000.0, dt.date(2025, 1, 26)),
    (3, "Wind Offshore", "Operational", 500.0, 450000.0, 1200000.0, dt.date(2025, 1, 29)),
    (4, "Wind Onshore", "Operational", None, 300000.0, 700000.0, dt.date(2025, 1, 27)),
    (5, "Wind Onshore", "Operational", 70.0, None, 700000.0, dt.date(2025, 1, 26)),
    (6, "Wind Onshore", "Operational", 60.0, 300000.0, 700000.0, None),
    (7, "Wind Offshore", "Under Construction", 900.0, 400000.0, 300000.0, dt.date(2025, 1, 26)),
    (8, "Solar Photovoltaics", "Operational", 30.0, 400000.0, 300000.0, dt.date(2025, 1, 26)),
    (9, "wind onshore", "Operational", 20.0, 400000.0, 300000.0, dt.date(2025, 1, 26)),
    (10, "Wind Onshore", "Operational", 250.0, 0.0, 0.0, dt.date(2025, 2, 15)),
]


@pytest.fixture(scope="module")
def clean_sites(spark):
    rows = [(ref, "Op", f"Site {ref}", tech, None, mw, None, None, None, status, None, None, None, None, x, y, day)
            for ref, tech, status, mw, x, y, day in SITES]
    return site_ops.clean_wind_sites(spark.createDataFrame(rows, schemas.REGISTER))


def _wind(df):
    return {r["startTime"]: r for r in df.where("name = 'Wind'").collect()}


def test_capacity_series(spark, clean_sites):
    rows = calendar.cumulative_capacity(clean_sites, "2025-01-30").orderBy("date").collect()
    assert [r["date"] for r in rows] == [dt.date(2025, 1, d) for d in range(26, 31)]
    assert [r["cumulative_installed_capacity_mw"] for r in rows] == [500, 500, 500, 1000, 1000]
    assert calendar.cumulative_capacity(clean_sites, "2025-01-25").count() == 0


CONTROL_POINTS = [
    (651409.903, 313177.270, 52.6579786, 1.7160520),
    (400000.0, 300000.0, 52.5977924, -2.0014331),
    (300000.0, 700000.0, 56.1821000, -3.6125948),
    (450000.0, 1200000.0, 60.6801017, -1.0865794),
    (0.0, 0.0, 49.7668072, -7.5571598),
]


def test_grid_control_points(spark):
    df = spark.createDataFrame([(x, y) for x, y, _, _ in CONTROL_POINTS] + [(None, 1.0)], "x double, y double")
    got = with_wgs84(df, "x", "y").collect()
    for row, (_, _, lat, lon) in zip(got, CONTROL_POINTS):
        assert round(row["latitude"], 7) == pytest.approx(lat, abs=1e-7)
        assert round(row["longitude"], 7) == pytest.approx(lon, abs=1e-7)
    assert got[-1]["latitude"] is None and got[-1]["longitude"] is None


def _responses(spark, payloads, kind="history"):
    rows = [(i, kind, 50.0, -1.0, None, None, dt.datetime(2025, 1, 28), dt.datetime(2025, 1, 28), p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)


def _hour(time="2025-01-28T00:00:00+00:00", **override):
    values = {"airTemperature": '{"sg": 4.5, "alt": 4.1}', "pressure": '{"sg": 990}',
              "windSpeed": '{"sg": 7.25}', "windDirection": '{"sg": 250}'}
    values.update(override)
    fields = [f'"time": "{time}"'] if time is not None else []
    fields += [f'"{k}": {v}' for k, v in values.items() if v is not None]
    return "{" + ", ".join(fields) + "}"


def test_weather_payload_rules(spark):
    ok = '{"hours": [' + _hour() + ", " + _hour("2025-01-28T01:00:00+00:00", windSpeed='{"sg": null}') + "]}"
    payloads = [
        ok,
        '{"hours": []}',
        '{"errors": {"lat": "Latitude out of range"}}',
        '{"hours": [' + _hour(windDirection=None) + "]}",
        '{"hours": [' + _hour(pressure='{"alt": 991}') + "]}",
        '{"hours": [' + _hour("2025-01-28T00:00:00+01:00") + "]}",
        "not json",
    ]
    responses = _responses(spark, payloads)
    hours, rejects = weather_plans.weather_history(responses, "2025-01-01T00:00:00")
    got = [(r["response_id"], r["time"], r["airTemperature"], r["pressure"], r["windSpeed"], r["windDirection"])
           for r in hours.orderBy("time").collect()]
    assert got == [(0, dt.datetime(2025, 1, 28, 0), 4.5, 990.0, 7.25, 250.0),
                   (0, dt.datetime(2025, 1, 28, 1), 4.5, 990.0, None, 250.0)]
    reasons = {r["response_id"]: (r["reason"], r["parameter"]) for r in rejects.collect()}
    assert reasons == {2: ("no hours", None), 3: ("missing parameter", "windDirection"),
                       4: ("missing sg", "pressure"), 5: ("bad time", None), 6: ("no hours", None)}


def test_copies_count_once(spark):
    payload = '{"hours": [' + _hour() + "]}"
    responses = _responses(spark, [payload]).unionByName(_responses(spark, [payload]))
    assert weather_ops.flatten_weather(responses).count() == 1
    assert weather_ops.history_hours(responses).count() == 1
