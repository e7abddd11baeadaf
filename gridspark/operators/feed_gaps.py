"""What a feed still lacks: spans of half-hours in which expected fuels are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.times import parse_start_time
from gridspark.operators.calendar import running_total
from gridspark.operators.generation import enrich_fuel


def feed_gaps(settled: DataFrame, fuel_dim: DataFrame) -> DataFrame:
    """Unbroken runs of half-hours in which at least one expected fuel has no value, as long as possible.

    A fuel is expected from its first half-hour to its last.  Returns
    ``gap_start``, ``gap_end``, ``half_hours``, ``fuels`` (different ones missing)
    and ``missing_values`` (missing pairs of fuel and half-hour).

    Only what is missing is numbered: along a run of successive half-hours the
    time less the running number of half-hours stays the same.
    """
    step = F.expr("INTERVAL 30 MINUTES")
    present = (enrich_fuel(settled.where("generation is not null"), fuel_dim)
               .select("fuelType", parse_start_time("startTime").alias("half")).distinct())
    expected = (present.groupBy("fuelType").agg(F.min("half").alias("first"), F.max("half").alias("last"))
                .select("fuelType", F.explode(F.sequence("first", "last", step)).alias("half")))
    missing = expected.join(present, ["fuelType", "half"], "left_anti").checkpoint()
    halves = missing.select("half").distinct().withColumn("one", F.lit(1.0))
    number = running_total(halves, "half", "one", "number")
    gap = F.unix_seconds(F.col("half").cast("timestamp")) - 1800 * F.col("number")
    return (missing.join(number.select("half", gap.alias("gap")), "half").groupBy("gap")
            .agg(F.min("half").alias("gap_start"), (F.max("half") + step).alias("gap_end"), F.count_distinct("half").alias("half_hours"),
                 F.count_distinct("fuelType").alias("fuels"), F.count("*").alias("missing_values")).drop("gap"))
