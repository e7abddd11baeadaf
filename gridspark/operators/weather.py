"""Relational steps on landed point-weather responses.

Copies of a response (rows sharing a ``response_id``) are identical rows.
Rather than de-duplicating whole responses, which would shuffle every raw
JSON body, each row is parsed and checked where it lies (a narrow step) and
only the outputs are de-duplicated: hour rows on (``response_id``, element
position), rejects on ``response_id``.  Outputs are much smaller than the
bodies, a time-range filter runs before the de-duplication shuffle, and
aggregates that keep the freshest row need no de-duplication at all, since
a repeated copy cannot change a maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.payload import (
    FORECAST, HISTORY, parameters_for, parse_payload, provider_value, rule_check,
)
from gridspark.functions.times import try_parse_weather_time, utc_literal
from gridspark.sources.schemas import FORECAST_PARAMETERS, HISTORY_PARAMETERS

POSITION = "_pos"


def checked_responses(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """Responses (of ``kind`` if given) with the parsed body and its rule check, row by row.

    Adds ``_hours`` (the parsed array) and ``_check`` (first broken rule,
    nulls when valid).  The kind filter reaches the Parquet scan.  Copies
    are kept; de-duplicate the outputs (:func:`rejected`, :func:`valid_hours`).
    """
    if kind is not None:
        responses = responses.where(F.col("kind") == F.lit(kind))
    body = parse_payload("payload")
    return (responses
            .withColumn("_hours", body["hours"])
            .withColumn("_check", rule_check(F.col("_hours"), F.col("kind"))))


def rejected(checked: DataFrame) -> DataFrame:
    """Responses that break a rule, once each: ``response_id``, ``kind``, ``reason``, ``parameter``.

    Rows are selected with a generator over a conditional array rather than
    a filter: Catalyst would push a filter on ``_check`` below the projection
    by copying the whole parse-and-check expression into it, evaluating the
    JSON parse twice per row.
    """
    bad = F.when(F.col("_check.reason").isNotNull(), F.array(F.struct(
        F.col("response_id").alias("response_id"), F.col("kind").alias("kind"),
        F.col("_check.reason").alias("reason"), F.col("_check.parameter").alias("parameter"))))
    return checked.select(F.inline(bad)).dropDuplicates(["response_id"])


def valid_hours(checked: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
    """One row per hour element of each valid response, with ``time`` and the provider values.

    ``keep`` lists response columns carried onto every hour row.  The
    element position is kept in ``_pos`` so copies can be removed later
    with :func:`distinct_hours`.  Invalid responses explode to no rows (a
    generator, not a filter, so the parse is evaluated once per row).
    """
    keep = keep if keep is not None else ["response_id", "latitude", "longitude"]
    usable = F.when(F.col("_check.reason").isNull(), F.col("_hours"))
    return _with_values(checked.select(*keep, F.posexplode(usable).alias(POSITION, "_h")), kind)


def _with_values(hours: DataFrame, kind: str) -> DataFrame:
    """``hours`` with ``time`` and the provider values of the hour element ``_h`` in its place."""
    return hours.select(
        *[c for c in hours.columns if c != "_h"],
        try_parse_weather_time(F.col("_h.time")).alias("time"),
        *[provider_value(F.col("_h"), p).alias(p) for p in parameters_for(kind)])


def hours_and_rejects(checked: DataFrame, kind: str, keep: list[str]) -> DataFrame:
    """The rows of :func:`valid_hours`, and one row without values for each rejected response.

    The fields of ``_check`` are null on hour rows.  Written once, this
    gives both outputs of a load from a single parse; :func:`rejected` takes
    the rejects from it as from ``checked``.
    """
    element = checked.schema["_hours"].dataType.elementType
    elements = F.when(F.col("_check.reason").isNull(), F.col("_hours")).otherwise(F.array(F.lit(None).cast(element)))
    return _with_values(checked.select(*keep, "kind", "_check", F.posexplode(elements).alias(POSITION, "_h")), kind)


def distinct_hours(hours: DataFrame) -> DataFrame:
    """Drop copies of hour rows (same response and element position) and the position column."""
    return hours.dropDuplicates(["response_id", POSITION]).drop(POSITION)


def flatten_weather(responses: DataFrame) -> DataFrame:
    """Every response of both kinds, one row per ``hours`` element, without validation.

    Bodies that are not an object with an ``hours`` array give no rows.
    Values are the ``sg`` provider's, null when the parameter or entry is
    absent.  ``time_text`` is the element's time text as given.  Copies of a
    response give their rows once.
    """
    body = parse_payload("payload")
    rows = (responses
            .select("response_id", "kind", "latitude", "longitude",
                    F.posexplode(body["hours"]).alias(POSITION, "_h"))
            .select("response_id", "kind", "latitude", "longitude", POSITION,
                    F.col("_h.time").alias("time_text"),
                    *[provider_value(F.col("_h"), p).alias(p) for p in HISTORY_PARAMETERS]))
    return distinct_hours(rows)


def validate_weather(responses: DataFrame) -> DataFrame:
    """Responses that break the payload rules, once each, with the first reason and parameter."""
    return rejected(checked_responses(responses))


def history_hours(responses: DataFrame, start=None, end=None, keep: list[str] | None = None) -> DataFrame:
    """Hour rows of valid history responses, once each, optionally within ``[start, end]``.

    The time range is applied before copies are removed, so only hours in
    range are shuffled.  ``keep`` lists the response columns on the rows, as in
    :func:`valid_hours`.
    """
    hours = valid_hours(checked_responses(responses, HISTORY), HISTORY, keep)
    if start is not None or end is not None:
        hours = filter_time_range(hours, start, end)
    return distinct_hours(hours)


def forecast_hours(responses: DataFrame, distinct: bool = True) -> DataFrame:
    """Hour rows of valid forecast responses, with ``requested_at``.

    With ``distinct=False`` copies are kept (for aggregates that a repeated
    row cannot change) and the ``_pos`` column is kept too.
    """
    hours = valid_hours(checked_responses(responses, FORECAST), FORECAST,
                        keep=["response_id", "latitude", "longitude", "requested_at"])
    hours = hours.select("response_id", "latitude", "longitude", "requested_at", POSITION, "time",
                         *FORECAST_PARAMETERS)
    return distinct_hours(hours) if distinct else hours


def filter_time_range(hours: DataFrame, start, end, col: str = "time") -> DataFrame:
    """Hour rows whose ``col`` lies in ``[start, end]`` (naive UTC, both ends included when given)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= utc_literal(start))
    if end is not None:
        cond = cond & (F.col(col) <= utc_literal(end))
    return hours.where(cond)


def freshest(hours: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per ``keys``, the row with the latest ``requested_at``, ties to the smallest ``response_id``.

    A ``max`` over a struct whose leading fields are the ranking, computed as
    a partial aggregate: a hot key (one point polled far more often than
    others) is reduced on the map side before the shuffle, and no key's rows
    are ever gathered in one place.  Copies of a row do not change the result.
    """
    payload_cols = [c for c in columns if c not in keys]
    best = F.max(F.struct(
        F.col("requested_at").alias("_r"),
        (-F.col("response_id")).alias("_neg_id"),
        *[F.col(c).alias(c) for c in payload_cols])).alias("_best")
    return hours.groupBy(*keys).agg(best) \
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload_cols]) \
        .select(*columns)
