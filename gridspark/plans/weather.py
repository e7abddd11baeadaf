"""Weather pipelines over landed point-weather responses."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridspark.functions.payload import FORECAST, HISTORY
from gridspark.functions.times import ingest_time, utc_literal
from gridspark.operators import reports, weather as w
from gridspark.sources.schemas import FORECAST_PARAMETERS, HISTORY_PARAMETERS

HISTORY_COLUMNS = ["response_id", "latitude", "longitude", "time", *HISTORY_PARAMETERS]
FORECAST_COLUMNS = ["response_id", "latitude", "longitude", "requested_at", "time", *FORECAST_PARAMETERS]


def weather_history(responses: DataFrame, ingested_at=None) -> tuple[DataFrame, DataFrame]:
    """Valid history responses flattened to hours, and the rejects table.

    Returns ``(hours, rejects)``.  ``hours`` carries ``timestamp``, the
    ingest time (one value for the whole load).  Both outputs derive from one
    parse; callers writing both should persist or checkpoint
    :func:`gridspark.operators.weather.checked_responses` first.
    """
    checked = w.checked_responses(responses, HISTORY)
    return history_from_checked(checked, ingested_at), w.rejected(checked)


def history_from_checked(checked: DataFrame, ingested_at=None) -> DataFrame:
    """Hour rows (once each) of the valid history responses in ``checked``, stamped with the ingest time."""
    return hours_to_store(checked, HISTORY, ingested_at).drop(w.POSITION)


def hours_to_store(checked: DataFrame, kind: str, ingested_at=None) -> DataFrame:
    """Hour rows of valid responses, with the position by which copies in other loads are told."""
    return _stamped(w.valid_hours(checked, kind, keep=_carried(kind)), kind, ingested_at)


def load_rows(responses: DataFrame, kind: str) -> DataFrame:
    """What a load stores of its responses, hours and rejects, from one parse; to be written before it is used."""
    return w.hours_and_rejects(w.checked_responses(responses, kind), kind, keep=_carried(kind))


def hours_of_load(rows: DataFrame, kind: str, ingested_at=None) -> DataFrame:
    """:func:`hours_to_store` from the written :func:`load_rows`."""
    return _stamped(rows.where(F.col("_check.reason").isNull()), kind, ingested_at)


def _columns(kind: str) -> list[str]:
    return HISTORY_COLUMNS if kind == HISTORY else FORECAST_COLUMNS


def _carried(kind: str) -> list[str]:
    """The response's own columns on its hour rows."""
    return _columns(kind)[:_columns(kind).index("time")]


def _stamped(hours: DataFrame, kind: str, ingested_at) -> DataFrame:
    return (hours.dropDuplicates(["response_id", w.POSITION]).select(*_columns(kind), w.POSITION)
            .withColumn("timestamp", ingest_time(ingested_at)))


def forecast_from_checked(checked: DataFrame, ingested_at=None) -> DataFrame:
    """Hour rows (once each) of the valid forecast responses in ``checked``, stamped with the ingest time."""
    return hours_to_store(checked, FORECAST, ingested_at).drop(w.POSITION)


def scan_weather_history(responses: DataFrame, start, end) -> DataFrame:
    """Hourly observed weather of all points for hours in ``[start, end]`` (valid responses only)."""
    return w.history_hours(responses, start, end).select(*HISTORY_COLUMNS)


def scan_weather_forecast(responses: DataFrame, latitude: float, longitude: float, start, end) -> DataFrame:
    """Forecast hours for one point (exact coordinates) in ``[start, end]``; overlapping forecasts all kept.

    The point filter reaches the Parquet scan; the time range is applied
    before copies are removed.
    """
    at_point = responses.where((F.col("latitude") == F.lit(latitude)) & (F.col("longitude") == F.lit(longitude)))
    in_range = w.filter_time_range(w.forecast_hours(at_point, distinct=False), start, end)
    return w.distinct_hours(in_range).select(*FORECAST_COLUMNS)


def latest_forecast(responses: DataFrame) -> DataFrame:
    """The freshest valid forecast row for every (latitude, longitude, time)."""
    return w.freshest(w.forecast_hours(responses, distinct=False), ["latitude", "longitude", "time"],
                      FORECAST_COLUMNS)


def forecast_target_hour(now, horizon_hours: int) -> _dt.datetime:
    """The start of the hour containing ``now + horizon_hours`` (naive UTC)."""
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is not None:
        now = now.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    target = now + _dt.timedelta(hours=horizon_hours)
    return target.replace(minute=0, second=0, microsecond=0)


def forecast_at_horizon(responses: DataFrame, now, horizon_hours: int) -> DataFrame:
    """Per point, the latest forecast requested by ``now`` for the hour ``horizon_hours`` ahead.

    Only responses requested at or before ``now`` count (the filter reaches
    the scan); among those holding the target hour, the latest request wins,
    ties to the smallest response id.
    """
    target = forecast_target_hour(now, horizon_hours)
    available = responses.where(F.col("requested_at") <= utc_literal(now))
    at_target = w.forecast_hours(available, distinct=False).where(F.col("time") == utc_literal(target))
    return w.freshest(at_target, ["latitude", "longitude"], FORECAST_COLUMNS)


def forecast_timeline(responses: DataFrame) -> DataFrame:
    """Every forecast that was ever the freshest for its point and hour, with the time it stayed so.

    ``valid_from`` is the time of its request and ``valid_to`` that of the next
    one, null for the last.  Of forecasts requested at the same time the one of
    the smallest response id counts.
    """
    keys = ["latitude", "longitude", "time"]
    asked = w.freshest(w.forecast_hours(responses, distinct=False), [*keys, "requested_at"], FORECAST_COLUMNS)
    # a group holds the requests for one hour at one point, however long the table's history is
    following = F.lead("requested_at").over(Window.partitionBy(*keys).orderBy("requested_at"))
    return asked.withColumns({"valid_from": F.col("requested_at"), "valid_to": following}).select(
        "response_id", *keys, "valid_from", "valid_to", *FORECAST_PARAMETERS)


def forecasts_at_moments(timeline: DataFrame, moments: DataFrame, horizon_hours: int) -> DataFrame:
    """What :func:`forecast_at_horizon` gives for each ``now`` in ``moments``, from a stored timeline in one pass.

    Each moment asks for one hour, so the join is on hours and only then compares times.
    """
    asked = moments.select("now").distinct().withColumn(
        "time", F.date_trunc("hour", F.col("now") + F.make_dt_interval(hours=F.lit(horizon_hours))).cast("timestamp_ntz"))
    current = (F.col("valid_from") <= F.col("now")) & (F.col("valid_to").isNull() | (F.col("now") < F.col("valid_to")))
    return timeline.join(asked, "time").where(current).select("now", *timeline.columns)


def forecast_skill(responses: DataFrame, parameter: str = "windSpeed") -> DataFrame:
    """Forecast against observed ``parameter`` per point and lead time, from valid responses of both kinds."""
    return reports.forecast_skill(w.forecast_hours(responses), w.history_hours(responses), parameter)
