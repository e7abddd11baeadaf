"""The cluster weather report against a brute-force pandas computation (made-up inputs)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from gridspark.operators.reports import near_site_clusters, wind_weather_by_cluster


def _km(lat1, lon1, lat2, lon2):
    p1, p2, dl = math.radians(lat1), math.radians(lat2), math.radians(lon2 - lon1)
    dp = p2 - p1
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(a))


def test_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    sites = []
    for c, (la, lo) in enumerate([(57.0, -3.0), (52.0, -1.0), (55.0, -6.0)]):
        for i in range(5):
            sites.append((c * 10 + i, float(la + rng.normal(0, 0.05)), float(lo + rng.normal(0, 0.05)),
                          float(rng.integers(1, 40)), c))
    sites_df = spark.createDataFrame(sites, "ref_id long, latitude double, longitude double, "
                                            "installed_capacity_mw double, cluster int")
    points = [(57.1, -3.1), (52.2, -0.9), (50.0, 2.0), (57.05, -2.9)]
    hours = [dt.datetime(2024, 1, 1, h) for h in range(3)]
    weather = []
    for i, (la, lo) in enumerate(points):
        for h in hours:
            speed = None if (i == 3 and h.hour == 1) else float(rng.uniform(0, 20))
            weather.append((i, la, lo, h, speed, float(rng.uniform(0, 360))))
    weather_df = spark.createDataFrame(weather, "response_id long, latitude double, longitude double, "
                                                "time timestamp_ntz, windSpeed double, windDirection double")
    wind = [(h.strftime("%Y-%m-%dT%H:%M:%SZ"), g, s) for h in hours[:2] for g, s in ((1000, 0.2), (1200, 0.3))]
    wind_df = spark.createDataFrame(wind, "startTime string, generation bigint, percentage_of_total_generation double")

    got = wind_weather_by_cluster(sites_df, weather_df, wind_df, max_distance_km=50.0).toPandas()

    s = pd.DataFrame(sites, columns=["ref_id", "lat", "lon", "mw", "cluster"])
    centres = s.groupby("cluster").agg(clat=("lat", "mean"), clon=("lon", "mean"), cap=("mw", "sum"),
                                       sites=("ref_id", "count")).reset_index()
    w = pd.DataFrame(weather, columns=["rid", "lat", "lon", "hour", "speed", "dir"])
    labels = []
    for la, lo in zip(w["lat"], w["lon"]):
        d = [_km(la, lo, r.clat, r.clon) for r in centres.itertuples()]
        j = int(np.argmin(d))
        labels.append(int(centres["cluster"][j]) if d[j] <= 50.0 else None)
    w["cluster"] = labels
    w = w.dropna(subset=["cluster"])
    national = {h: (1100.0, 0.25) for h in hours[:2]}
    expected = []
    for (c, h), g in w.groupby(["cluster", "hour"]):
        if h not in national:
            continue
        rad = np.radians(g["dir"])
        direction = math.degrees(math.atan2(np.sin(rad).sum(), np.cos(rad).sum())) % 360
        expected.append((int(c), h, g["speed"].mean(), int(g["speed"].notna().sum()), g[["lat", "lon"]].drop_duplicates().shape[0],
                         direction, national[h][0], national[h][1]))
    assert len(got) == len(expected)
    got = got.sort_values(["cluster", "hour"]).reset_index(drop=True)
    for row, exp in zip(got.itertuples(), sorted(expected, key=lambda e: (e[0], e[1]))):
        assert (row.cluster, row.hour.to_pydatetime()) == exp[:2]
        assert row.mean_wind_speed == pytest.approx(exp[2])
        assert (row.weather_rows, row.weather_points) == (exp[3], exp[4])
        assert row.mean_wind_direction == pytest.approx(exp[5])
        assert (row.national_wind_generation_mw, row.national_wind_share) == pytest.approx(exp[6:])
        c = centres[centres["cluster"] == row.cluster].iloc[0]
        assert row.cluster_capacity_mw == pytest.approx(c["cap"]) and row.sites == c["sites"]


def test_points_can_be_labelled_before_their_hours(spark):
    sites = spark.createDataFrame([(1, 57.0, -3.0, 5.0, 0), (2, 52.0, -1.0, 7.0, 4)],
                                  "ref_id long, latitude double, longitude double, installed_capacity_mw double, cluster int")
    points = spark.createDataFrame([(1, 57.1, -3.1), (2, 52.2, -0.9), (3, 50.0, 2.0)], "response_id long, latitude double, longitude double")
    labelled = near_site_clusters(points, sites)
    assert labelled.columns == [*points.columns, "cluster"]
    assert sorted((r["response_id"], r["cluster"]) for r in labelled.collect()) == [(1, 0), (2, 4)]
    values = "timestamp_ntz'2024-01-01 00:00:00' as time", "double(response_id) as windSpeed", "90D as windDirection"
    wind = spark.createDataFrame([("2024-01-01T00:00:00Z", 1000, 0.2)], "startTime string, generation bigint, percentage_of_total_generation double")
    reports = [wind_weather_by_cluster(sites, p.selectExpr("*", *values), wind).orderBy("cluster").collect() for p in (points, labelled)]
    assert reports[0] == reports[1] and len(reports[0]) == 2
    # rows that have a label keep it, so no hour is compared with the centres again
    moved = labelled.withColumn("cluster", 4 - labelled["cluster"]).selectExpr("*", *values)
    assert {r["cluster"]: r["mean_wind_speed"] for r in wind_weather_by_cluster(sites, moved, wind).collect()} == {4: 1.0, 0: 2.0}
