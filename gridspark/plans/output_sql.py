"""DuckDB SQL stating the wind balance, the clusters' capacity factors and the power curve."""

from gridspark.functions.fuel import FUEL_MAPPING
from gridspark.plans.sites_sql import ASSIGN_CLUSTERS_SQL, CLEAN_WIND_SITES_SQL, CLUSTER_CENTERS_SQL, CUMULATIVE_CAPACITY_SQL
from gridspark.plans.weather_sql import WEATHER_HISTORY_SQL

_CODES = ", ".join(f"'{code}'" for code, _, _ in FUEL_MAPPING)

SETTLED_CTE = """settled AS (
  SELECT CAST(settlementDate AS DATE) AS settlementDate, fuelType, generation FROM fuel_halfhourly
  QUALIFY row_number() OVER (PARTITION BY settlementDate, settlementPeriod, startTime, fuelType
                             ORDER BY publishTime DESC, landed_at DESC, generation DESC NULLS LAST) = 1)"""

WIND_ONLY_BALANCE_SQL = f"""WITH {SETTLED_CTE},
days AS (SELECT settlementDate, sum(generation) * 0.5 AS demand, coalesce(sum(generation) FILTER (fuelType = 'WIND'), 0) * 0.5 AS wind
         FROM settled WHERE generation IS NOT NULL AND fuelType IN ({_CODES}) GROUP BY 1),
scaled AS (SELECT *, sum(demand) OVER () / nullif(sum(wind) OVER (), 0) AS multiple FROM days),
levels AS (SELECT *, sum(wind * multiple - demand) OVER (ORDER BY settlementDate) AS level FROM scaled)
SELECT settlementDate, CAST(demand AS DOUBLE) AS demand_mwh, CAST(wind AS DOUBLE) AS wind_mwh, CAST(multiple AS DOUBLE) AS wind_multiple,
       round(CAST(wind * multiple - demand AS DOUBLE), 3) AS balance_mwh,
       round(CAST(level - least(min(level) OVER (), 0) AS DOUBLE), 3) AS store_mwh
FROM levels"""

WIND_STORAGE_SIZING_SQL = f"""WITH settled_halves AS (
  SELECT startTime, fuelType, generation FROM fuel_halfhourly
  QUALIFY row_number() OVER (PARTITION BY settlementDate, settlementPeriod, startTime, fuelType
                             ORDER BY publishTime DESC, landed_at DESC, generation DESC NULLS LAST) = 1),
halves AS (SELECT startTime, sum(generation) * 0.5 AS demand, coalesce(sum(generation) FILTER (fuelType = 'WIND'), 0) * 0.5 AS wind
           FROM settled_halves WHERE generation IS NOT NULL AND fuelType IN ({_CODES}) GROUP BY 1),
lacks AS (SELECT overbuild, startTime, demand, wind * overbuild * sum(demand) OVER (PARTITION BY overbuild)
                 / nullif(sum(wind) OVER (PARTITION BY overbuild), 0) AS supply
          FROM halves, (VALUES (1.0::DOUBLE), (1.25), (1.5), (2.0), (3.0)) AS degrees(overbuild)),
sums AS (SELECT *, sum(demand - supply) OVER (PARTITION BY overbuild ORDER BY startTime) AS lack FROM lacks),
rises AS (SELECT *, lack - least(0, min(lack) OVER (PARTITION BY overbuild ORDER BY startTime)) AS rise FROM sums)
SELECT overbuild, round(max(rise), 3) AS storage_mwh, max(rise) / (48 * avg(demand)) AS storage_days,
       CASE WHEN count(lack) > 0 THEN round(-least(0, min(lack)), 3) END AS curtailed_mwh, avg(CAST(supply < demand AS INT)) AS short_share
FROM rises GROUP BY overbuild"""

FEED_GAPS_SQL = f"""WITH present AS (
  SELECT DISTINCT fuelType, strptime(startTime, '%Y-%m-%dT%H:%M:%SZ') AS half FROM (
    SELECT * FROM fuel_halfhourly QUALIFY row_number() OVER (PARTITION BY settlementDate, settlementPeriod, startTime, fuelType
                                                             ORDER BY publishTime DESC, landed_at DESC, generation DESC NULLS LAST) = 1)
  WHERE generation IS NOT NULL AND fuelType IN ({_CODES})),
expected AS (SELECT fuelType, unnest(generate_series(min(half), max(half), INTERVAL 30 MINUTE)) AS half FROM present GROUP BY fuelType),
missing AS (SELECT * FROM expected ANTI JOIN present USING (fuelType, half)),
numbered AS (SELECT *, half - INTERVAL 30 MINUTE * dense_rank() OVER (ORDER BY half) AS gap FROM missing)
SELECT min(half) AS gap_start, max(half) + INTERVAL 30 MINUTE AS gap_end, count(DISTINCT half) AS half_hours,
       count(DISTINCT fuelType) AS fuels, count(*) AS missing_values
FROM numbered GROUP BY gap"""

READINGS_CTE = f"""sites AS (SELECT * FROM ({CLEAN_WIND_SITES_SQL}) WHERE installed_capacity_mw > 0),
final AS (SELECT * FROM site_output WHERE quantity IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ref_id, settlementDate, settlementPeriod ORDER BY landed_at DESC, quantity DESC) = 1),
readings AS (SELECT f.settlementDate, f.startTime, f.quantity, s.* FROM final f JOIN sites s USING (ref_id)
             WHERE s.date_operational <= f.settlementDate)"""

CLUSTER_CAPACITY_FACTOR_SQL = f"""WITH {SETTLED_CTE}, {READINGS_CTE},
labels AS ({ASSIGN_CLUSTERS_SQL}),
capacity AS (SELECT d.settlementDate, l.cluster, sum(s.installed_capacity_mw) AS mw
             FROM (SELECT DISTINCT settlementDate FROM readings) d JOIN sites s ON s.date_operational <= d.settlementDate
             JOIN labels l USING (ref_id) GROUP BY 1, 2),
output AS (SELECT settlementDate, cluster, round(sum(quantity), 3) AS mwh, sum(installed_capacity_mw * 0.5) AS possible
           FROM readings JOIN labels USING (ref_id) GROUP BY 1, 2),
wind AS (SELECT settlementDate, avg(generation) AS mw FROM settled WHERE fuelType = 'WIND' GROUP BY 1)
SELECT c.settlementDate, c.cluster, c.mw AS installed_capacity_mw, c.mw / sum(c.mw) OVER (PARTITION BY c.settlementDate) AS capacity_share,
       o.mwh AS output_mwh, o.mwh / o.possible AS capacity_factor, w.mw AS national_wind_mw
FROM capacity c LEFT JOIN output o USING (settlementDate, cluster) LEFT JOIN wind w USING (settlementDate)"""

NEAREST_CTE = f"""observed AS (SELECT latitude, longitude, time, arg_max(windSpeed, response_id) AS speed
             FROM ({WEATHER_HISTORY_SQL}) WHERE windSpeed IS NOT NULL GROUP BY 1, 2, 3),
distances AS (SELECT s.ref_id, p.latitude, p.longitude,
                     2 * 6371 * asin(sqrt(pow(sin(radians(s.latitude - p.latitude) / 2), 2) + cos(radians(s.latitude))
                       * cos(radians(p.latitude)) * pow(sin(radians(s.longitude - p.longitude) / 2), 2))) AS km
              FROM sites s, (SELECT DISTINCT latitude, longitude FROM observed) p),
nearest AS (SELECT * FROM distances WHERE km <= 50 QUALIFY row_number() OVER (PARTITION BY ref_id ORDER BY km, latitude, longitude) = 1)"""

WIND_POWER_CURVE_SQL = f"""WITH {READINGS_CTE}, {NEAREST_CTE},
pairs AS (SELECT r.technology_type, r.ref_id, CAST(floor(o.speed) AS INTEGER) AS wind_speed_ms, r.quantity / (r.installed_capacity_mw * 0.5) AS load
          FROM readings r JOIN nearest n USING (ref_id)
          JOIN observed o ON o.latitude = n.latitude AND o.longitude = n.longitude AND o.time = date_trunc('hour', r.startTime))
SELECT technology_type, wind_speed_ms, count(DISTINCT ref_id) AS sites, count(*) AS readings, avg(load) AS mean_load, median(load) AS median_load
FROM pairs GROUP BY 1, 2"""

WEATHER_EXPECTED_OUTPUT_SQL = f"""WITH {READINGS_CTE}, {NEAREST_CTE},
curve AS ({WIND_POWER_CURVE_SQL}),
halves AS (SELECT strptime(startTime, '%Y-%m-%dT%H:%M:%SZ') AS half, generation FROM fuel_halfhourly WHERE fuelType = 'WIND'
           QUALIFY row_number() OVER (PARTITION BY settlementDate, settlementPeriod, startTime
                                      ORDER BY publishTime DESC, landed_at DESC, generation DESC NULLS LAST) = 1),
wind AS (SELECT date_trunc('hour', half) AS hour, avg(generation) AS wind_mw FROM halves WHERE generation IS NOT NULL GROUP BY 1),
expected AS (SELECT o.time AS hour, count(*) AS sites, sum(s.installed_capacity_mw) AS covered_mw,
                    sum(s.installed_capacity_mw * c.mean_load) / sum(s.installed_capacity_mw) AS expected_load
             FROM sites s JOIN nearest n USING (ref_id) JOIN observed o ON o.latitude = n.latitude AND o.longitude = n.longitude
             JOIN curve c ON c.technology_type = s.technology_type AND c.wind_speed_ms = floor(o.speed)
             WHERE s.date_operational <= CAST(o.time AS DATE) GROUP BY 1)
SELECT hour, sites, covered_mw, expected_load, wind_mw, wind_mw / nullif(k.cumulative_installed_capacity_mw, 0) AS actual_load
FROM expected JOIN wind USING (hour) LEFT JOIN ({CUMULATIVE_CAPACITY_SQL}) k ON k.date = CAST(hour AS DATE)"""

WIND_COMPLEMENTARITY_SQL = f"""WITH factors AS (SELECT settlementDate, cluster, capacity_factor AS f FROM ({CLUSTER_CAPACITY_FACTOR_SQL}) WHERE capacity_factor IS NOT NULL),
centres AS ({CLUSTER_CENTERS_SQL}),
pairs AS (SELECT a.cluster AS cluster_a, b.cluster AS cluster_b, count(*) AS days,
                 CASE WHEN min(a.f) < max(a.f) AND min(b.f) < max(b.f) THEN greatest(-1, least(1, corr(a.f, b.f))) END AS correlation,
                 count(*) FILTER (a.f < 0.1 OR b.f < 0.1) AS calm_days, count(*) FILTER (a.f < 0.1 AND b.f < 0.1) AS both_calm_days
          FROM factors a JOIN factors b ON a.settlementDate = b.settlementDate AND a.cluster < b.cluster GROUP BY 1, 2)
SELECT cluster_a, cluster_b,
       round(2 * 6371 * asin(sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2) + cos(radians(a.latitude))
             * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))), 3) AS distance_km,
       days, correlation, calm_days, both_calm_days
FROM pairs JOIN centres a ON a.cluster = cluster_a JOIN centres b ON b.cluster = cluster_b"""
