"""The wind utilisation report: how far peak wind output reached installed wind capacity.

Per settlement day: wind's daily generation and share statistics, the
cumulative installed wind capacity of that day, and peak generation over
capacity.  Low-wind days are those whose peak share stays below a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators import reports
from gridspark.operators.generation import published_between, select_fuels
from gridspark.plans import generation as gen_plans

WIND = "Wind"
UTILISATION_COLUMNS = [
    "settlementDate", "group", "name", "max_generation", "median_generation", "min_generation",
    "min_percentage_of_total_generation", "max_percentage_of_total_generation",
    "median_percentage_of_total_generation", "row_count", "cumulative_installed_capacity_mw",
    reports.UTILISATION,
]


def attach_capacity(stats: DataFrame, capacity: DataFrame) -> DataFrame:
    """Daily statistics of every fuel joined to that day's cumulative wind capacity."""
    return reports.attach_capacity(stats, capacity)


def utilisation_from_stats(stats: DataFrame, capacity: DataFrame) -> DataFrame:
    """Wind rows of a daily statistics table with capacity and utilisation, by date.

    The ``name = 'Wind'`` filter is declared before the join; Catalyst pushes
    it through the daily aggregate to the readings, below the snapshot-total
    join, so only wind rows are aggregated while totals still see all fuels.
    """
    wind = select_fuels(stats, [WIND])
    return (reports.with_capacity_utilisation(reports.attach_capacity(wind, capacity))
            .select(*UTILISATION_COLUMNS)
            .orderBy("settlementDate"))


def wind_utilisation(readings: DataFrame, fuel_dim: DataFrame, capacity: DataFrame) -> DataFrame:
    """The report on domestic shares (interconnectors and pumped storage excluded first)."""
    stats = gen_plans.daily_fuel_stats(gen_plans.domestic_generation_share(readings, fuel_dim))
    return utilisation_from_stats(stats, capacity)


def wind_utilisation_all_basis(readings: DataFrame, fuel_dim: DataFrame, capacity: DataFrame) -> DataFrame:
    """The report on whole-snapshot shares (interconnectors and pumped storage in the total)."""
    stats = gen_plans.daily_fuel_stats(gen_plans.generation_mix(readings, fuel_dim))
    return utilisation_from_stats(stats, capacity)


def wind_utilisation_recent(readings: DataFrame, fuel_dim: DataFrame, capacity: DataFrame,
                            start, as_of) -> DataFrame:
    """The report over readings published in ``[start, as_of]`` only.

    The publish-time filter runs before shares are taken, so a day cut by the
    range has statistics over its kept readings only.
    """
    recent = published_between(readings, start, as_of)
    return wind_utilisation(recent, fuel_dim, capacity)


def low_share_days(utilisation: DataFrame, threshold: float = 0.1) -> DataFrame:
    return reports.low_share_days(utilisation, threshold)


def count_low_share_days(utilisation: DataFrame, threshold: float = 0.1) -> DataFrame:
    """One row: the number of days whose peak share is strictly below ``threshold``."""
    return reports.count_rows(utilisation.where(F.col(reports.MAX_SHARE) < F.lit(threshold)), "low_share_days")


def low_share_spells(utilisation: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Spells of consecutive low-share days (first day, last day, length, share and utilisation summary)."""
    return reports.low_share_spells(utilisation, threshold)
