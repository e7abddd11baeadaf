"""DuckDB SQL stating what the weather queries return.

The payload rules are re-expressed with DuckDB's JSON functions, which read
the raw text independently of Spark's JSON parser.
"""

from __future__ import annotations

from gridspark.sources.schemas import FORECAST_PARAMETERS, HISTORY_PARAMETERS

_TIME_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+00:00"


def _element_code() -> str:
    lines = [f"WHEN NOT coalesce(regexp_full_match(t, '{_TIME_RE}') "
             f"AND try_strptime(t, '%Y-%m-%dT%H:%M:%S+00:00') IS NOT NULL, false) THEN 0"]
    for i, p in enumerate(FORECAST_PARAMETERS):
        applies = "true" if i < len(HISTORY_PARAMETERS) else "kind = 'forecast'"
        lines.append(f"WHEN {applies} AND coalesce(json_type(h, '$.{p}'), 'NULL') <> 'OBJECT' THEN {100 + i}")
    for i, p in enumerate(FORECAST_PARAMETERS):
        applies = "true" if i < len(HISTORY_PARAMETERS) else "kind = 'forecast'"
        lines.append(f"WHEN {applies} AND json_type(h, '$.{p}.sg') IS NULL THEN {200 + i}")
    return "CASE " + "\n              ".join(lines) + " ELSE 999 END"


_PARAM_NAMES = "[" + ", ".join(f"'{p}'" for p in FORECAST_PARAMETERS) + "]"

CHECKED_CTE = f"""distinct_responses AS (
  SELECT * FROM weather_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at) = 1
),
shaped AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                 THEN json_type(payload, '$.hours') = 'ARRAY' ELSE false END AS has_hours
  FROM distinct_responses
),
elements AS (
  SELECT response_id, kind, latitude, longitude, requested_at, h,
         json_extract_string(h, '$.time') AS t
  FROM (SELECT *, unnest(json_extract(payload, '$.hours[*]')) AS h FROM shaped WHERE coalesce(has_hours, false))
),
codes AS (
  SELECT response_id, min({_element_code()}) AS code
  FROM elements GROUP BY response_id
),
checked AS (
  SELECT s.*, CASE WHEN NOT coalesce(s.has_hours, false) THEN 'no hours'
                   WHEN c.code = 0 THEN 'bad time'
                   WHEN c.code < 200 THEN 'missing parameter'
                   WHEN c.code < 999 THEN 'missing sg' END AS reason,
         CASE WHEN coalesce(s.has_hours, false) AND c.code > 0 AND c.code < 999
              THEN {_PARAM_NAMES}[c.code % 100 + 1] END AS parameter
  FROM shaped s LEFT JOIN codes c USING (response_id)
)"""

VALIDATE_WEATHER_SQL = f"""WITH {CHECKED_CTE}
SELECT response_id, kind, reason, parameter FROM checked WHERE reason IS NOT NULL"""


def _values(params: list[str]) -> str:
    return ", ".join(f"TRY_CAST(json_extract_string(h, '$.{p}.sg') AS DOUBLE) AS {p}" for p in params)


VALID_HOURS_CTE = f"""{CHECKED_CTE},
valid_hours AS (
  SELECT e.response_id, e.kind, e.latitude, e.longitude, e.requested_at,
         try_strptime(e.t, '%Y-%m-%dT%H:%M:%S+00:00') AS time, {_values(FORECAST_PARAMETERS)}
  FROM elements e JOIN checked c USING (response_id)
  WHERE c.reason IS NULL
)"""

_HISTORY_COLS = "response_id, latitude, longitude, time, " + ", ".join(HISTORY_PARAMETERS)
_FORECAST_COLS = "response_id, latitude, longitude, requested_at, time, " + ", ".join(FORECAST_PARAMETERS)

FLATTEN_WEATHER_SQL = f"""WITH {CHECKED_CTE}
SELECT response_id, kind, latitude, longitude, t AS time_text, {_values(HISTORY_PARAMETERS)}
FROM elements"""

WEATHER_HISTORY_SQL = f"""WITH {VALID_HOURS_CTE}
SELECT {_HISTORY_COLS}, TIMESTAMP '2025-01-01 00:00:00' AS timestamp
FROM valid_hours WHERE kind = 'history'"""

SCAN_WEATHER_HISTORY_SQL = f"""WITH {VALID_HOURS_CTE}
SELECT {_HISTORY_COLS}
FROM valid_hours
WHERE kind = 'history' AND time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'"""

SCAN_WEATHER_FORECAST_SQL = f"""WITH {VALID_HOURS_CTE}
SELECT {_FORECAST_COLS}
FROM valid_hours
WHERE kind = 'forecast' AND latitude = 57.31207 AND longitude = -1.48316
  AND time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-30 23:00:00'"""

INGEST_WEATHER_FORECASTS_SQL = f"""WITH {VALID_HOURS_CTE}
SELECT {_FORECAST_COLS}, TIMESTAMP '2025-01-01 00:00:00' AS timestamp
FROM valid_hours WHERE kind = 'forecast'"""

LATEST_FORECAST_SQL = f"""WITH {VALID_HOURS_CTE}
SELECT {_FORECAST_COLS}
FROM valid_hours WHERE kind = 'forecast'
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, time
                           ORDER BY requested_at DESC, response_id ASC) = 1"""

_PARAMETER_COLS = _FORECAST_COLS.split("time, ", 1)[1]
FORECAST_TIMELINE_SQL = f"""WITH {VALID_HOURS_CTE},
asked AS (
  SELECT * FROM valid_hours WHERE kind = 'forecast'
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude, time, requested_at ORDER BY response_id) = 1
)
SELECT response_id, latitude, longitude, time, requested_at AS valid_from,
  lead(requested_at) OVER (PARTITION BY latitude, longitude, time ORDER BY requested_at) AS valid_to, {_PARAMETER_COLS}
FROM asked"""

# Now 2024-06-15T10:20:00, horizon 6 hours: target hour 2024-06-15T16:00:00.
FORECAST_AT_HORIZON_SQL = f"""WITH {VALID_HOURS_CTE}
SELECT {_FORECAST_COLS}
FROM valid_hours
WHERE kind = 'forecast' AND requested_at <= TIMESTAMP '2024-06-15 10:20:00'
  AND time = TIMESTAMP '2024-06-15 16:00:00'
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY requested_at DESC, response_id ASC) = 1"""

# Wind speed: forecast hours joined to the mean observation of the same point and hour.
FORECAST_SKILL_SQL = f"""WITH {VALID_HOURS_CTE},
observed AS (
  SELECT latitude, longitude, time, avg(windSpeed) AS observed
  FROM valid_hours WHERE kind = 'history' AND windSpeed IS NOT NULL
  GROUP BY latitude, longitude, time
),
pairs AS (
  SELECT f.latitude, f.longitude,
         CAST(floor(date_diff('second', f.requested_at, f.time) / 3600.0) AS INTEGER) AS lead_hours,
         f.windSpeed - o.observed AS error
  FROM valid_hours f JOIN observed o USING (latitude, longitude, time)
  WHERE f.kind = 'forecast' AND f.windSpeed IS NOT NULL AND f.requested_at IS NOT NULL
)
SELECT latitude, longitude, lead_hours, CAST(count(*) AS BIGINT) AS pairs, avg(error) AS mean_error,
       avg(abs(error)) AS mean_absolute_error, sqrt(avg(error * error)) AS rmse
FROM pairs GROUP BY latitude, longitude, lead_hours ORDER BY latitude, longitude, lead_hours"""
