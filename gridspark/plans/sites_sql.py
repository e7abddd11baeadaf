"""DuckDB SQL stating what the site and capacity queries return.

The grid-to-WGS84 conversion is written out as a chain of CTEs with the
same published constants as :mod:`gridspark.functions.geo`, so the SQL is an
independent evaluation of the formulas.
"""

from __future__ import annotations

import math

from gridspark.functions import geo

_A, _B, _F0 = geo.AIRY_A, geo.AIRY_B, geo.SCALE_F0
_PHI0, _LAM0 = geo.ORIGIN_LAT, geo.ORIGIN_LON
_E2 = (_A ** 2 - _B ** 2) / _A ** 2
_N = (_A - _B) / (_A + _B)
_WA = geo.WGS84_A
_WB = _WA * (1 - geo.WGS84_F)
_WE2 = (_WA ** 2 - _WB ** 2) / _WA ** 2
_WEP2 = (_WA ** 2 - _WB ** 2) / _WB ** 2
_TX, _TY, _TZ = geo.HELMERT_T
_RX, _RY, _RZ = (math.radians(r / 3600.0) for r in geo.HELMERT_R_ARCSEC)
_S1 = 1 + geo.HELMERT_S_PPM * 1e-6


def _arc(phi: str) -> str:
    n = _N
    return (f"({_B * _F0!r} * (({1 + n + 1.25 * n ** 2 + 1.25 * n ** 3!r}) * ({phi} - {_PHI0!r})"
            f" - ({3 * n + 3 * n ** 2 + 21 / 8 * n ** 3!r}) * sin({phi} - {_PHI0!r}) * cos({phi} + {_PHI0!r})"
            f" + ({15 / 8 * n ** 2 + 15 / 8 * n ** 3!r}) * sin(2 * ({phi} - {_PHI0!r})) * cos(2 * ({phi} + {_PHI0!r}))"
            f" - ({35 / 24 * n ** 3!r}) * sin(3 * ({phi} - {_PHI0!r})) * cos(3 * ({phi} + {_PHI0!r}))))")


def wgs84_ctes(source: str, x: str, y: str, out: str) -> str:
    """CTEs ending in ``out``: every column of ``source`` plus ``latitude`` and ``longitude``."""
    steps = [f"""{out}_p0 AS (
  SELECT *, CAST({x} AS DOUBLE) AS _e, CAST({y} AS DOUBLE) AS _n,
         (CAST({y} AS DOUBLE) - ({geo.FALSE_NORTHING!r})) / {_A * _F0!r} + {_PHI0!r} AS _phi
  FROM {source}
)"""]
    for i in range(geo.LATITUDE_ITERATIONS):
        steps.append(f"""{out}_p{i + 1} AS (
  SELECT * REPLACE ((_n - ({geo.FALSE_NORTHING!r}) - {_arc('_phi')}) / {_A * _F0!r} + _phi AS _phi)
  FROM {out}_p{i}
)""")
    last = f"{out}_p{geo.LATITUDE_ITERATIONS}"
    steps.append(f"""{out}_q AS (
  SELECT *, {_A * _F0!r} / sqrt(1 - {_E2!r} * sin(_phi) * sin(_phi)) AS _nu,
         {_A * _F0 * (1 - _E2)!r} / pow(1 - {_E2!r} * sin(_phi) * sin(_phi), 1.5) AS _rho,
         tan(_phi) AS _t, 1 / cos(_phi) AS _sec, _e - {geo.FALSE_EASTING!r} AS _de
  FROM {last}
)""")
    steps.append(f"""{out}_r AS (
  SELECT *,
    _phi - _t / (2 * _rho * _nu) * pow(_de, 2)
         + _t / (24 * _rho * pow(_nu, 3)) * (5 + 3 * _t * _t + (_nu / _rho - 1) - 9 * _t * _t * (_nu / _rho - 1))
           * pow(_de, 4)
         - _t / (720 * _rho * pow(_nu, 5)) * (61 + 90 * _t * _t + 45 * pow(_t, 4)) * pow(_de, 6) AS _lat,
    {_LAM0!r} + _sec / _nu * _de
         - _sec / (6 * pow(_nu, 3)) * (_nu / _rho + 2 * _t * _t) * pow(_de, 3)
         + _sec / (120 * pow(_nu, 5)) * (5 + 28 * _t * _t + 24 * pow(_t, 4)) * pow(_de, 5)
         - _sec / (5040 * pow(_nu, 7)) * (61 + 662 * _t * _t + 1320 * pow(_t, 4) + 720 * pow(_t, 6))
           * pow(_de, 7) AS _lon
  FROM {out}_q
)""")
    steps.append(f"""{out}_s AS (
  SELECT *, {_A!r} / sqrt(1 - {_E2!r} * sin(_lat) * sin(_lat)) AS _nu0 FROM {out}_r
)""")
    steps.append(f"""{out}_c AS (
  SELECT *, _nu0 * cos(_lat) * cos(_lon) AS _cx, _nu0 * cos(_lat) * sin(_lon) AS _cy,
         {1 - _E2!r} * _nu0 * sin(_lat) AS _cz
  FROM {out}_s
)""")
    steps.append(f"""{out}_w AS (
  SELECT *, {_TX!r} + {_S1!r} * _cx - {_RZ!r} * _cy + {_RY!r} * _cz AS _wx,
         {_TY!r} + {_RZ!r} * _cx + {_S1!r} * _cy - {_RX!r} * _cz AS _wy,
         {_TZ!r} - {_RY!r} * _cx + {_RX!r} * _cy + {_S1!r} * _cz AS _wz
  FROM {out}_c
)""")
    steps.append(f"""{out}_b AS (
  SELECT *, sqrt(_wx * _wx + _wy * _wy) AS _pp, atan2(_wz * {_WA!r}, sqrt(_wx * _wx + _wy * _wy) * {_WB!r}) AS _th
  FROM {out}_w
)""")
    steps.append(f"""{out} AS (
  SELECT * EXCLUDE (_e, _n, _phi, _nu, _rho, _t, _sec, _de, _lat, _lon, _nu0, _cx, _cy, _cz, _wx, _wy, _wz, _pp, _th),
         degrees(atan2(_wz + {_WEP2 * _WB!r} * pow(sin(_th), 3), _pp - {_WE2 * _WA!r} * pow(cos(_th), 3))) AS latitude,
         degrees(atan2(_wy, _wx)) AS longitude
  FROM {out}_b
)""")
    return ",\n".join(steps)


REGISTER_SELECT = """SELECT ref_id, operator_or_applicant AS operator, site_name, technology_type, storage_type,
       installed_capacity_mwelec AS installed_capacity_mw, turbine_capacity_mw,
       no_of_turbines AS number_of_turbines, height_of_turbines_m AS turbine_height_m, development_status,
       county, region, country, post_code, x_coordinate, y_coordinate, operational AS date_operational
FROM site_register"""

INGEST_SITE_REGISTER_SQL = REGISTER_SELECT

# Clean wind sites without coordinates converted (enough for capacity).
CLEAN_FILTER_CTE = f"""register AS (
{REGISTER_SELECT}
),
clean_plain AS (
  SELECT * REPLACE (coalesce(installed_capacity_mw, 0.0) AS installed_capacity_mw)
  FROM register
  WHERE development_status = 'Operational' AND starts_with(technology_type, 'Wind')
    AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND date_operational IS NOT NULL
)"""

CLEAN_SITES_CTE = f"""{CLEAN_FILTER_CTE},
{wgs84_ctes("clean_plain", "x_coordinate", "y_coordinate", "clean")}"""

CLEAN_WIND_SITES_SQL = f"""WITH {CLEAN_SITES_CTE}
SELECT * FROM clean"""

GRID_TO_WGS84_SQL = f"""WITH points AS (SELECT ref_id, x_coordinate AS x, y_coordinate AS y FROM site_register),
{wgs84_ctes("points", "x", "y", "converted")}
SELECT ref_id, x, y, latitude, longitude FROM converted"""

DAILY_CAPACITY_ADDITIONS_CTE = f"""{CLEAN_FILTER_CTE},
daily_capacity_additions AS (
  SELECT date_operational AS date, sum(installed_capacity_mw) AS daily_installed_capacity_mw
  FROM clean_plain GROUP BY date_operational
)"""

DAILY_CAPACITY_ADDITIONS_SQL = f"""WITH {DAILY_CAPACITY_ADDITIONS_CTE}
SELECT * FROM daily_capacity_additions"""

RUNNING_CAPACITY_SQL = f"""WITH {DAILY_CAPACITY_ADDITIONS_CTE}
SELECT date, daily_installed_capacity_mw,
       sum(daily_installed_capacity_mw) OVER (ORDER BY date) AS cumulative_installed_capacity_mw
FROM daily_capacity_additions"""

# Capacity as of 2024-12-31.
DATE_SPINE_CTE = f"""{DAILY_CAPACITY_ADDITIONS_CTE},
date_spine AS (
  SELECT CAST(unnest(generate_series(min(date_operational), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM clean_plain
  HAVING min(date_operational) <= DATE '2024-12-31'
)"""

DATE_SPINE_SQL = f"""WITH {DATE_SPINE_CTE}
SELECT * FROM date_spine"""

CUMULATIVE_CAPACITY_CTE = f"""{DATE_SPINE_CTE},
cumulative_capacity AS (
  SELECT s.date,
         (SELECT coalesce(sum(installed_capacity_mw), 0.0) FROM clean_plain c WHERE c.date_operational <= s.date)
           AS cumulative_installed_capacity_mw
  FROM date_spine s
)"""

CUMULATIVE_CAPACITY_SQL = f"""WITH {CUMULATIVE_CAPACITY_CTE}
SELECT * FROM cumulative_capacity"""

ENCODE_TECHNOLOGY_SQL = f"""WITH {CLEAN_FILTER_CTE}
SELECT technology_type, CAST(row_number() OVER (ORDER BY min(ref_id)) - 1 AS INTEGER) AS technology_type_int
FROM clean_plain GROUP BY technology_type"""

FEATURES_CTE = f"""{CLEAN_SITES_CTE},
codes AS (
  SELECT technology_type, CAST(row_number() OVER (ORDER BY min(ref_id)) - 1 AS INTEGER) AS technology_type_int
  FROM clean GROUP BY technology_type
),
moments AS (
  SELECT avg(latitude) AS m_lat, CASE WHEN stddev_pop(latitude) = 0 THEN 1 ELSE stddev_pop(latitude) END AS s_lat,
         avg(longitude) AS m_lon, CASE WHEN stddev_pop(longitude) = 0 THEN 1 ELSE stddev_pop(longitude) END AS s_lon
  FROM clean
),
features AS (
  SELECT c.ref_id, (c.latitude - m.m_lat) / m.s_lat AS latitude_scaled,
         (c.longitude - m.m_lon) / m.s_lon AS longitude_scaled, k.technology_type_int
  FROM clean c JOIN codes k USING (technology_type) CROSS JOIN moments m
)"""

STANDARDIZE_COORDINATES_SQL = f"""WITH {FEATURES_CTE}
SELECT * FROM features"""

# Stand-in centroids: the 80 lowest-ref_id sites' features, index 0 = lowest.
ASSIGN_CLUSTERS_CTE = f"""{FEATURES_CTE},
centroids AS (
  SELECT CAST(row_number() OVER (ORDER BY ref_id) - 1 AS INTEGER) AS cluster,
         latitude_scaled AS c_lat, longitude_scaled AS c_lon, technology_type_int AS c_tech
  FROM features ORDER BY ref_id LIMIT 80
),
assign_clusters AS (
  SELECT f.ref_id,
         arg_min(c.cluster, [pow(f.latitude_scaled - c.c_lat, 2) + pow(f.longitude_scaled - c.c_lon, 2)
                             + pow(f.technology_type_int - c.c_tech, 2), c.cluster]) AS cluster
  FROM features f CROSS JOIN centroids c
  GROUP BY f.ref_id
)"""

ASSIGN_CLUSTERS_SQL = f"""WITH {ASSIGN_CLUSTERS_CTE}
SELECT * FROM assign_clusters"""

CLUSTER_CENTERS_SQL = f"""WITH {ASSIGN_CLUSTERS_CTE}
SELECT a.cluster, avg(c.latitude) AS latitude, avg(c.longitude) AS longitude, CAST(count(*) AS BIGINT) AS count
FROM assign_clusters a JOIN clean c USING (ref_id)
GROUP BY a.cluster"""

SITE_CENTROID_SQL = f"""WITH {CLEAN_SITES_CTE}
SELECT avg(latitude) AS center_latitude, avg(longitude) AS center_longitude FROM clean"""

SITE_MAP_LAYER_SQL = f"""WITH {CLEAN_SITES_CTE},
centre AS (SELECT avg(latitude) AS center_latitude, avg(longitude) AS center_longitude FROM clean)
SELECT ref_id, site_name, latitude, longitude, installed_capacity_mw AS size, technology_type AS color,
       center_latitude, center_longitude
FROM clean CROSS JOIN centre"""
