"""DuckDB SQL stating what the generation queries return.

Each constant is a complete query over views named ``fuel_readings``,
``site_register`` and ``weather_responses``; the test suite runs it in
DuckDB and compares the result with the Spark job of the same name.
"""

from __future__ import annotations

from gridspark.functions.fuel import FUEL_MAPPING

_FUEL_VALUES = ",\n    ".join(f"('{code}', '{group}', '{name}')" for code, group, name in FUEL_MAPPING)

FUEL_DIMENSION_CTE = f"""fuel_dimension(fuelType, "group", name) AS (
  VALUES
    {_FUEL_VALUES}
)"""

SNAPSHOT = "publishTime, startTime, settlementDate, settlementPeriod"

_SHARE_SELECT = """
  SELECT dataset, publishTime, startTime, CAST(settlementDate AS DATE) AS settlementDate, settlementPeriod,
         fuelType, generation, landed_at, "group", name,
         CAST(coalesce(sum(generation) OVER (PARTITION BY publishTime, startTime, settlementDate, settlementPeriod), 0)
              AS BIGINT) AS total_generation,
         CASE WHEN coalesce(sum(generation) OVER (PARTITION BY publishTime, startTime, settlementDate,
                                                  settlementPeriod), 0) <> 0
              THEN CAST(generation AS DOUBLE) / sum(generation) OVER (PARTITION BY publishTime, startTime,
                                                                       settlementDate, settlementPeriod)
         END AS percentage_of_total_generation"""

ENRICHED_CTE = f"""{FUEL_DIMENSION_CTE},
enriched AS (
  SELECT r.dataset, r.publishTime, r.startTime, r.settlementDate, r.settlementPeriod, r.fuelType,
         r.generation, r.landed_at, d."group", d.name
  FROM fuel_readings r JOIN fuel_dimension d ON r.fuelType = d.fuelType
)"""

ENRICH_FUEL_SQL = f"""WITH {ENRICHED_CTE}
SELECT * FROM enriched"""

GENERATION_SHARE_CTE = f"""{ENRICHED_CTE},
generation_share AS ({_SHARE_SELECT}
  FROM enriched
)"""

GENERATION_SHARE_SQL = f"""WITH {GENERATION_SHARE_CTE}
SELECT * FROM generation_share"""

# Publish-time bounds covering the whole history.
GENERATION_MIX_CTE = f"""{ENRICHED_CTE},
published AS (
  SELECT * FROM enriched
  WHERE strptime(publishTime, '%Y-%m-%dT%H:%M:%SZ')
        BETWEEN TIMESTAMP '2014-12-31 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
),
generation_mix AS (
  SELECT * FROM ({_SHARE_SELECT}
    FROM published) s
  WHERE "group" <> 'Interconnector' AND name <> 'Pumped Storage'
)"""

GENERATION_MIX_SQL = f"""WITH {GENERATION_MIX_CTE}
SELECT * FROM generation_mix"""


def domestic_share_cte(source: str = "enriched") -> str:
    """CTE ``domestic_share`` over a CTE of enriched readings named ``source``."""
    return f"""domestic AS (
  SELECT * FROM {source} WHERE "group" <> 'Interconnector' AND name <> 'Pumped Storage'
),
domestic_share AS ({_SHARE_SELECT}
  FROM domestic
)"""


DOMESTIC_SHARE_CTE = f"""{ENRICHED_CTE},
{domestic_share_cte()}"""

DOMESTIC_GENERATION_SHARE_SQL = f"""WITH {DOMESTIC_SHARE_CTE}
SELECT * FROM domestic_share"""


def stats_select(source: str) -> str:
    """Daily fuel statistics over a share table ``source`` (exact, interpolated medians)."""
    return f"""SELECT settlementDate, "group", name,
         max(generation) AS max_generation,
         quantile_cont(generation, 0.5) AS median_generation,
         min(generation) AS min_generation,
         min(percentage_of_total_generation) AS min_percentage_of_total_generation,
         max(percentage_of_total_generation) AS max_percentage_of_total_generation,
         quantile_cont(percentage_of_total_generation, 0.5) AS median_percentage_of_total_generation,
         CAST(count(*) AS BIGINT) AS row_count
  FROM {source}
  GROUP BY settlementDate, "group", name"""


DAILY_FUEL_STATS_SQL = f"""WITH {GENERATION_MIX_CTE}
{stats_select("generation_mix")}"""

DOMESTIC_DAILY_FUEL_STATS_CTE = f"""{DOMESTIC_SHARE_CTE},
domestic_daily_fuel_stats AS (
  {stats_select("domestic_share")}
)"""

DOMESTIC_DAILY_FUEL_STATS_SQL = f"""WITH {DOMESTIC_DAILY_FUEL_STATS_CTE}
SELECT * FROM domestic_daily_fuel_stats"""

SCAN_GENERATION_SQL = """SELECT * FROM fuel_readings
WHERE strptime(publishTime, '%Y-%m-%dT%H:%M:%SZ')
      BETWEEN TIMESTAMP '2015-01-01 00:20:00' AND TIMESTAMP '2019-12-31 23:59:59'"""

# Stacking order of fuel names; unlisted names follow by name.
FUEL_MIX_STACK_SQL = f"""WITH {GENERATION_MIX_CTE},
per_name AS (
  SELECT strptime(startTime, '%Y-%m-%dT%H:%M:%SZ') AS startTime, name,
         CAST(coalesce(sum(generation), 0) AS BIGINT) AS generation
  FROM generation_mix GROUP BY 1, 2
),
ordered AS (
  SELECT *, CAST(list_position(['Nuclear', 'Hydro', 'Pumped Storage', 'Biomass', 'Other',
                                'OCGT', 'Coal', 'Oil', 'CCGT', 'Wind'], name) AS INTEGER) AS stack_order,
         CASE WHEN sum(generation) OVER (PARTITION BY startTime) <> 0
              THEN generation / sum(generation) OVER (PARTITION BY startTime) END AS fraction
  FROM per_name
)
SELECT startTime, name, stack_order, generation, fraction,
       CASE WHEN fraction IS NOT NULL THEN
         sum(fraction) OVER (PARTITION BY startTime ORDER BY stack_order, name
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumulative_fraction
FROM ordered"""

GENERATION_ENVELOPE_SERIES_SQL = f"""WITH {DOMESTIC_DAILY_FUEL_STATS_CTE}
SELECT settlementDate, name || ' max_generation' AS series, CAST(max_generation AS DOUBLE) AS value
FROM domestic_daily_fuel_stats WHERE name IN ('Wind', 'CCGT', 'Nuclear')
UNION ALL
SELECT settlementDate, name || ' median_generation', CAST(median_generation AS DOUBLE)
FROM domestic_daily_fuel_stats WHERE name IN ('Wind', 'CCGT', 'Nuclear')
UNION ALL
SELECT settlementDate, name || ' min_generation', CAST(min_generation AS DOUBLE)
FROM domestic_daily_fuel_stats WHERE name IN ('Wind', 'CCGT', 'Nuclear')"""

INGEST_GENERATION_READINGS_SQL = """SELECT dataset,
       strptime(publishTime, '%Y-%m-%dT%H:%M:%SZ') AS publishTime,
       strptime(startTime, '%Y-%m-%dT%H:%M:%SZ') AS startTime,
       CAST(settlementDate AS DATE) AS settlementDate, settlementPeriod, fuelType, generation, landed_at
FROM fuel_readings
WHERE regexp_full_match(publishTime, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
  AND regexp_full_match(startTime, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
  AND regexp_full_match(settlementDate, '\\d{4}-\\d{2}-\\d{2}')
  AND try_strptime(publishTime, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
  AND try_strptime(startTime, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
  AND try_strptime(settlementDate, '%Y-%m-%d') IS NOT NULL
  AND settlementPeriod IS NOT NULL"""
