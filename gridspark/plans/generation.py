"""Generation pipelines: fuel mix shares on two bases and daily fuel statistics.

Two share bases exist and give different answers:

* whole-snapshot (``generation_mix``): the total includes interconnectors
  and pumped storage, which can be negative, and those rows are removed
  *after* the shares are taken, so surviving shares need not sum to 1;
* domestic (``domestic_generation_share``): interconnectors and pumped
  storage are removed *first*, so shares in a snapshot sum to 1.  This is
  the basis of the utilisation report.

Plan shape: scan -> broadcast join to the 20-row fuel dimension -> snapshot
totals (partial aggregate + join) -> filters -> daily aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridspark.operators import generation as gen

SHARE_COLUMNS = [
    "dataset", "publishTime", "startTime", "settlementDate", "settlementPeriod", "fuelType",
    "generation", "landed_at", "group", "name", "total_generation", "percentage_of_total_generation",
]


def scan_generation(readings: DataFrame, start, end, strict: bool = True) -> DataFrame:
    """Readings whose publish time lies in ``[start, end]``; all columns unchanged."""
    return gen.filter_publish_time(readings, start, end, strict=strict)


def generation_share(readings: DataFrame, fuel_dim: DataFrame) -> DataFrame:
    """Mapped readings with shares of the whole snapshot total (nothing excluded)."""
    return (readings
            .transform(lambda df: gen.enrich_fuel(df, fuel_dim))
            .transform(gen.with_snapshot_share)
            .transform(gen.with_settlement_date)
            .select(*SHARE_COLUMNS))


def generation_mix(readings: DataFrame, fuel_dim: DataFrame, start=None, end=None) -> DataFrame:
    """Domestic readings with whole-snapshot shares, taken before exclusions.

    Publish-time filter (none without bounds), fuel mapping, shares over every mapped fuel of the
    snapshot, settlement date parsed (malformed text fails the job), then
    interconnectors and pumped storage removed.
    """
    if start is not None or end is not None:
        readings = scan_generation(readings, start, end)
    return (readings
            .transform(lambda df: generation_share(df, fuel_dim))
            .transform(gen.exclude_interconnectors)
            .transform(gen.exclude_pumped_storage))


def domestic_generation_share(readings: DataFrame, fuel_dim: DataFrame) -> DataFrame:
    """Domestic readings with shares recomputed over domestic fuels only."""
    return (readings
            .transform(lambda df: gen.enrich_fuel(df, fuel_dim))
            .transform(gen.exclude_interconnectors)
            .transform(gen.exclude_pumped_storage)
            .transform(gen.with_snapshot_share)
            .transform(gen.with_settlement_date)
            .select(*SHARE_COLUMNS))


def daily_fuel_stats(mix: DataFrame) -> DataFrame:
    """Daily fuel statistics over any share table (exact medians)."""
    return gen.daily_fuel_stats(mix)


def daily_stats_of_counts(counts: DataFrame, fuel_dim: DataFrame) -> DataFrame:
    """Daily statistics on domestic shares, from how often (``n``) each value of a fuel occurred in a snapshot."""
    return (counts
            .transform(lambda df: gen.enrich_fuel(df, fuel_dim))
            .transform(gen.exclude_interconnectors)
            .transform(gen.exclude_pumped_storage)
            .transform(lambda df: gen.with_snapshot_share(df, weight="n"))
            .transform(gen.with_settlement_date)
            .transform(lambda df: gen.daily_fuel_stats(df, weight="n")))


def daily_fuel_stats_approx(mix: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily fuel statistics with approximate medians (rank error at most ``1 / accuracy``)."""
    return gen.daily_fuel_stats(mix, approx_accuracy=accuracy)
