"""DuckDB SQL stating what the utilisation report queries return."""

from __future__ import annotations

from gridspark.plans.generation_sql import (
    ENRICHED_CTE, GENERATION_MIX_CTE, domestic_share_cte, stats_select,
)
from gridspark.plans.sites_sql import CUMULATIVE_CAPACITY_CTE

_UTIL_COLUMNS = """s.*, c.cumulative_installed_capacity_mw,
       CASE WHEN c.cumulative_installed_capacity_mw <> 0
            THEN s.max_generation / c.cumulative_installed_capacity_mw END
         AS max_generation_as_percentage_of_installed_capacity"""


def _report(stats_cte: str) -> str:
    return f"""{stats_cte},
{CUMULATIVE_CAPACITY_CTE},
report AS (
  SELECT {_UTIL_COLUMNS}
  FROM stats s LEFT JOIN cumulative_capacity c ON s.settlementDate = c.date
  WHERE s.name = 'Wind'
)"""


_DOMESTIC_STATS = f"""{ENRICHED_CTE},
{domestic_share_cte()},
stats AS (
  {stats_select("domestic_share")}
)"""

_ALL_BASIS_STATS = f"""{GENERATION_MIX_CTE},
stats AS (
  {stats_select("generation_mix")}
)"""

WIND_UTILISATION_CTE = _report(_DOMESTIC_STATS)

WIND_UTILISATION_SQL = f"""WITH {WIND_UTILISATION_CTE}
SELECT * FROM report ORDER BY settlementDate"""

WIND_UTILISATION_ALL_BASIS_SQL = f"""WITH {_report(_ALL_BASIS_STATS)}
SELECT * FROM report ORDER BY settlementDate"""

# Look-back: readings published from 2024-10-02T00:00:00Z to 2024-12-31T23:59:59Z.
_RECENT_STATS = f"""{ENRICHED_CTE},
recent AS (
  SELECT * FROM enriched
  WHERE strptime(publishTime, '%Y-%m-%dT%H:%M:%SZ')
        BETWEEN TIMESTAMP '2024-10-02 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59'
),
{domestic_share_cte("recent")},
stats AS (
  {stats_select("domestic_share")}
)"""

WIND_UTILISATION_RECENT_SQL = f"""WITH {_report(_RECENT_STATS)}
SELECT * FROM report ORDER BY settlementDate"""

ATTACH_CAPACITY_SQL = f"""WITH {_DOMESTIC_STATS},
{CUMULATIVE_CAPACITY_CTE}
SELECT s.*, c.cumulative_installed_capacity_mw
FROM stats s LEFT JOIN cumulative_capacity c ON s.settlementDate = c.date"""

LOW_SHARE_DAYS_SQL = f"""WITH {WIND_UTILISATION_CTE}
SELECT * FROM report WHERE max_percentage_of_total_generation < 0.1 ORDER BY settlementDate"""

# Spells: low days numbered in date order; date minus number is constant along a run of consecutive days.
LOW_WIND_SPELLS_SQL = f"""WITH {WIND_UTILISATION_CTE},
low AS (
  SELECT settlementDate, max_percentage_of_total_generation AS share,
         max_generation_as_percentage_of_installed_capacity AS utilisation,
         settlementDate - CAST(row_number() OVER (ORDER BY settlementDate) AS INTEGER) AS spell
  FROM report
  WHERE settlementDate IS NOT NULL AND max_percentage_of_total_generation < 0.1
)
SELECT min(settlementDate) AS spell_start, max(settlementDate) AS spell_end,
       CAST(count(*) AS BIGINT) AS spell_days, min(share) AS lowest_max_share,
       avg(share) AS mean_max_share, avg(utilisation) AS mean_max_utilisation
FROM low GROUP BY spell ORDER BY spell_start"""

COUNT_LOW_SHARE_DAYS_SQL = f"""WITH {WIND_UTILISATION_CTE}
SELECT CAST(count(*) AS BIGINT) AS low_share_days FROM report WHERE max_percentage_of_total_generation < 0.1"""

COUNT_LOW_SHARE_DAYS_ALL_BASIS_SQL = f"""WITH {_report(_ALL_BASIS_STATS)}
SELECT CAST(count(*) AS BIGINT) AS low_share_days FROM report WHERE max_percentage_of_total_generation < 0.1"""

WIND_RATIO_SERIES_SQL = f"""WITH {WIND_UTILISATION_CTE}
SELECT settlementDate, 'max_generation_as_percentage_of_installed_capacity' AS series,
       max_generation_as_percentage_of_installed_capacity AS value
FROM report
UNION ALL
SELECT settlementDate, 'max_percentage_of_total_generation', max_percentage_of_total_generation FROM report"""
