"""Column expressions for point-weather response bodies.

A body is ``{"hours": [{"time": ..., P: {provider: value, ...}, ...}, ...]}``.
The rules below decide whether a body is usable and, if not, the first
reason it fails.  They are higher-order array expressions (``exists``,
``filter``) evaluated on the JVM, one body at a time, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspark.functions.times import try_parse_weather_time
from gridspark.sources.schemas import FORECAST_PARAMETERS, HISTORY_PARAMETERS, PAYLOAD

# The provider whose value is used for every parameter.
PROVIDER = "sg"

HISTORY = "history"
FORECAST = "forecast"

# Reasons, in the order they are tested.
NO_HOURS = "no hours"
BAD_TIME = "bad time"
MISSING_PARAMETER = "missing parameter"
MISSING_SG = "missing sg"


def parameters_for(kind: str) -> list[str]:
    """The parameters a response of ``kind`` must carry."""
    return FORECAST_PARAMETERS if kind == FORECAST else HISTORY_PARAMETERS


def parse_payload(payload="payload") -> Column:
    """Parse the raw body text with the declared payload schema.

    Malformed JSON, a non-object body or a body without an ``hours`` array
    all give a null ``hours`` field.
    """
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(c, PAYLOAD, {"mode": "PERMISSIVE"})


# Per-element failure codes; the smallest code over all elements decides the
# response's reason: a bad time anywhere wins, then the first missing
# parameter in list order, then the first parameter without the provider key.
_OK = 999
_BAD_TIME_CODE = 0
_MISSING_PARAMETER_BASE = 100
_MISSING_SG_BASE = 200


def _element_code(hour: Column, n_params: Column) -> Column:
    """Failure code of one ``hours`` element (``_OK`` when it passes every rule).

    ``n_params`` is how many leading parameters of the forecast list apply:
    the history list is the first four of them.
    """
    code = F.when(try_parse_weather_time(hour["time"]).isNull(), F.lit(_BAD_TIME_CODE))
    for i, p in enumerate(FORECAST_PARAMETERS):
        code = code.when((F.lit(i) < n_params) & hour[p].isNull(), F.lit(_MISSING_PARAMETER_BASE + i))
    for i, p in enumerate(FORECAST_PARAMETERS):
        code = code.when((F.lit(i) < n_params) & ~F.map_contains_key(hour[p], F.lit(PROVIDER)),
                         F.lit(_MISSING_SG_BASE + i))
    return code.otherwise(F.lit(_OK))


def rule_check(hours: Column, kind: Column) -> Column:
    """``struct<reason, parameter>`` of the first broken rule, or nulls when the body is valid.

    ``hours`` is the parsed array; ``kind`` selects the parameter list.  One
    pass over the array computes each element's failure code, and the
    minimum over the array is the response's.
    """
    n_params = F.when(kind == F.lit(FORECAST), F.lit(len(FORECAST_PARAMETERS))) \
        .otherwise(F.lit(len(HISTORY_PARAMETERS)))
    worst = F.array_min(F.transform(hours, lambda h: _element_code(h, n_params)))
    names = F.array(*[F.lit(p) for p in FORECAST_PARAMETERS])
    reason = (F.when(hours.isNull(), F.lit(NO_HOURS))
              .when(worst == F.lit(_BAD_TIME_CODE), F.lit(BAD_TIME))
              .when(worst < F.lit(_MISSING_SG_BASE), F.lit(MISSING_PARAMETER))
              .when(worst < F.lit(_OK), F.lit(MISSING_SG)))
    parameter = (F.when(hours.isNull() | (worst == F.lit(_BAD_TIME_CODE)) | (worst >= F.lit(_OK)), F.lit(None))
                 .otherwise(F.element_at(names, (worst % F.lit(100)).cast("int") + 1)))
    return F.struct(reason.alias("reason"), parameter.cast("string").alias("parameter"))


def provider_value(hour: Column, parameter: str) -> Column:
    """The chosen provider's value of one parameter in an hour element (null if absent or not a number)."""
    return F.try_element_at(hour[parameter], F.lit(PROVIDER)).try_cast("double")
