"""Ready-to-run jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding ``fuel_readings``,
``site_register`` and ``weather_responses`` (Parquet), reads what it needs
with declared schemas and returns a lazy DataFrame.  Parameters are keyword
arguments; their defaults pin the report's standard settings (for example
capacity as of 2024-12-31) so repeated runs give the same answer.  Jobs that
write tables put them under a fresh folder in the shared checkpoint
location unless given ``out_dir``, and return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark.functions.fuel import FUEL_MAPPING, fuel_dimension
from gridspark.operators import asof, calendar, clustering, feed_gaps as gaps, generation as gen_ops, reports, site_output, sites as site_ops, weather as weather_ops
from gridspark.plans import generation as gen_plans
from gridspark.plans import sites as site_plans
from gridspark.plans import utilisation as util_plans
from gridspark.plans import weather as weather_plans
from gridspark.session import new_run_dir
from gridspark.sources.tables import FUEL_HALFHOURLY, SITE_OUTPUT, read_fuel_readings, read_site_register, read_table, read_weather_responses

# Standard report settings.
CAPACITY_AS_OF = "2024-12-31"
LOW_SHARE_THRESHOLD = 0.1
MIX_PUBLISHED_FROM, MIX_PUBLISHED_TO = "2014-12-31T00:00:00Z", "2025-12-31T00:00:00Z"
INGEST_TIME = "2025-01-01T00:00:00"


# --- generation -----------------------------------------------------------

def scan_generation(spark: SparkSession, tables_dir: str, start: str = "2015-01-01T00:20:00Z",
                    end: str = "2019-12-31T23:59:59Z") -> DataFrame:
    """Landed readings published in ``[start, end]``, columns unchanged."""
    return gen_plans.scan_generation(read_fuel_readings(spark, tables_dir), start, end)


def enrich_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with fuel group and name; unknown codes drop out."""
    from gridspark.operators.generation import enrich_fuel as enrich
    return enrich(read_fuel_readings(spark, tables_dir), fuel_dimension(spark))


def generation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped readings with shares of the whole snapshot total."""
    return gen_plans.generation_share(read_fuel_readings(spark, tables_dir), fuel_dimension(spark))


def generation_mix(spark: SparkSession, tables_dir: str, start: str | None = MIX_PUBLISHED_FROM,
                   end: str | None = MIX_PUBLISHED_TO) -> DataFrame:
    """Domestic readings with whole-snapshot shares taken before exclusions."""
    return gen_plans.generation_mix(read_fuel_readings(spark, tables_dir), fuel_dimension(spark), start, end)


def domestic_generation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domestic readings with shares over domestic fuels only."""
    return gen_plans.domestic_generation_share(read_fuel_readings(spark, tables_dir), fuel_dimension(spark))


def daily_fuel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fuel statistics on whole-snapshot shares."""
    return gen_plans.daily_fuel_stats(generation_mix(spark, tables_dir, start=None, end=None))


def domestic_daily_fuel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fuel statistics on domestic shares."""
    return gen_plans.daily_fuel_stats(domestic_generation_share(spark, tables_dir))


def daily_fuel_stats_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Daily domestic fuel statistics with approximate medians."""
    return gen_plans.daily_fuel_stats_approx(domestic_generation_share(spark, tables_dir), accuracy)


def fuel_mix_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuel-mix fractions per start time in stacking order."""
    names = [name for _, _, name in FUEL_MAPPING]
    return reports.fuel_mix_stack(generation_mix(spark, tables_dir, start=None, end=None), names)


def generation_envelope_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily max/median/min generation of Wind, CCGT and Nuclear in long format."""
    return reports.generation_envelope_series(domestic_daily_fuel_stats(spark, tables_dir))


# --- sites ------------------------------------------------------------------

def _clean_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_plans.clean_wind_sites(read_site_register(spark, tables_dir))


def clean_wind_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operational wind sites with complete coordinates and dates, geolocated."""
    return _clean_sites(spark, tables_dir)


def grid_to_wgs84(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register row's grid coordinates converted to WGS84."""
    return site_plans.grid_to_wgs84(read_site_register(spark, tables_dir))


def daily_capacity_additions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind capacity brought into operation per day."""
    return calendar.daily_capacity_additions(_clean_sites(spark, tables_dir))


def running_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of wind capacity over the days with additions."""
    return calendar.running_capacity(daily_capacity_additions(spark, tables_dir))


def date_spine(spark: SparkSession, tables_dir: str, as_of: str = CAPACITY_AS_OF) -> DataFrame:
    """Every day from the first wind site's operational date to ``as_of``."""
    return calendar.date_spine(_clean_sites(spark, tables_dir), as_of)


def cumulative_capacity(spark: SparkSession, tables_dir: str, as_of: str = CAPACITY_AS_OF) -> DataFrame:
    """Dense daily cumulative installed wind capacity up to ``as_of``."""
    return site_plans.cumulative_capacity(_clean_sites(spark, tables_dir), as_of)


def encode_technology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes of the wind technology types, in order of first appearance."""
    return clustering.technology_codes(_clean_sites(spark, tables_dir))


def standardize_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustering features per wind site."""
    return site_plans.clustering_features(_clean_sites(spark, tables_dir))


def cluster_sites(spark: SparkSession, tables_dir: str, k: int = site_plans.DEFAULT_CLUSTERS) -> DataFrame:
    """k-means centroids and sizes of the wind sites."""
    return site_plans.cluster_sites(_clean_sites(spark, tables_dir), k=k)


def assign_clusters(spark: SparkSession, tables_dir: str, k: int = site_plans.DEFAULT_CLUSTERS) -> DataFrame:
    """Each wind site labelled with the nearest stand-in centroid."""
    return site_plans.assign_stand_in_clusters(_clean_sites(spark, tables_dir), k)


def cluster_centers(spark: SparkSession, tables_dir: str, k: int = site_plans.DEFAULT_CLUSTERS) -> DataFrame:
    """Per stand-in cluster label: mean position of its sites and their count."""
    clean = _clean_sites(spark, tables_dir)
    return site_plans.cluster_centers(clean, site_plans.assign_stand_in_clusters(clean, k))


def wind_sites(spark: SparkSession, tables_dir: str, k: int = site_plans.DEFAULT_CLUSTERS) -> DataFrame:
    """Clean wind sites, technology-coded and clustered by k-means."""
    return site_plans.wind_sites(_clean_sites(spark, tables_dir), k=k)


def site_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latitude and longitude of the clean wind sites."""
    return site_ops.site_centroid(_clean_sites(spark, tables_dir))


def site_map_layer(spark: SparkSession, tables_dir: str, color_column: str = "technology_type") -> DataFrame:
    """Per wind site: position, label, size, colour and map centre; ``color_column`` may be ``cluster``."""
    sites = wind_sites(spark, tables_dir) if color_column == "cluster" else _clean_sites(spark, tables_dir)
    return site_ops.site_map_layer(sites, color_column)


# --- reports ----------------------------------------------------------------

def _capacity(spark: SparkSession, tables_dir: str, as_of: str = CAPACITY_AS_OF) -> DataFrame:
    return cumulative_capacity(spark, tables_dir, as_of)


def attach_capacity(spark: SparkSession, tables_dir: str, as_of: str = CAPACITY_AS_OF) -> DataFrame:
    """Daily domestic fuel statistics with the wind capacity installed at that time."""
    return asof.as_of_join(domestic_daily_fuel_stats(spark, tables_dir), asof.capacity_changes(_clean_sites(spark, tables_dir), as_of),
                           "settlementDate", "date", ["cumulative_installed_capacity_mw"])


def wind_utilisation(spark: SparkSession, tables_dir: str, as_of: str = CAPACITY_AS_OF) -> DataFrame:
    """The flagship report: daily wind peak over installed capacity, domestic shares."""
    return util_plans.wind_utilisation(read_fuel_readings(spark, tables_dir), fuel_dimension(spark),
                                       _capacity(spark, tables_dir, as_of))


def wind_utilisation_all_basis(spark: SparkSession, tables_dir: str, as_of: str = CAPACITY_AS_OF) -> DataFrame:
    """The report with whole-snapshot shares."""
    return util_plans.wind_utilisation_all_basis(read_fuel_readings(spark, tables_dir), fuel_dimension(spark),
                                                 _capacity(spark, tables_dir, as_of))


def wind_utilisation_recent(spark: SparkSession, tables_dir: str, start: str = "2024-10-02T00:00:00Z",
                            as_of: str = "2024-12-31T23:59:59Z",
                            capacity_as_of: str = CAPACITY_AS_OF) -> DataFrame:
    """The report over a 90-day look-back of published readings ending at ``as_of``."""
    return util_plans.wind_utilisation_recent(read_fuel_readings(spark, tables_dir), fuel_dimension(spark),
                                              _capacity(spark, tables_dir, capacity_as_of), start, as_of)


def low_share_days(spark: SparkSession, tables_dir: str, threshold: float = LOW_SHARE_THRESHOLD) -> DataFrame:
    """Days on which wind's peak domestic share stayed below ``threshold``."""
    return util_plans.low_share_days(wind_utilisation(spark, tables_dir), threshold)


def low_wind_spells(spark: SparkSession, tables_dir: str, threshold: float = LOW_SHARE_THRESHOLD) -> DataFrame:
    """Runs of consecutive days on which wind's peak domestic share stayed below ``threshold``.

    Where the low-day count says how often wind failed, the spells say for
    how long at a stretch: the longest run is what storage and backup
    capacity must cover.
    """
    return util_plans.low_share_spells(wind_utilisation(spark, tables_dir), threshold)


def count_low_share_days(spark: SparkSession, tables_dir: str, threshold: float = LOW_SHARE_THRESHOLD) -> DataFrame:
    """Number of low-wind days on domestic shares."""
    return util_plans.count_low_share_days(wind_utilisation(spark, tables_dir), threshold)


def count_low_share_days_all_basis(spark: SparkSession, tables_dir: str,
                                   threshold: float = LOW_SHARE_THRESHOLD) -> DataFrame:
    """Number of low-wind days on whole-snapshot shares."""
    return util_plans.count_low_share_days(wind_utilisation_all_basis(spark, tables_dir), threshold)


def wind_ratio_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak utilisation and peak share per day in long format."""
    return reports.wind_ratio_series(wind_utilisation(spark, tables_dir))


def settled_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One final value per interval and fuel, written partitioned by settlement day; returns the table."""
    from gridspark.sinks.tables import read_back, write_partitioned
    settled = gen_ops.settled_readings(read_fuel_readings(spark, tables_dir))
    path = f"{out_dir or new_run_dir(spark, 'settled_readings')}/settled_readings"
    write_partitioned(settled, path, ["settlementDate"])
    return read_back(spark, path, settled.schema)


def calm_day_cover(spark: SparkSession, tables_dir: str, threshold: float = LOW_SHARE_THRESHOLD) -> DataFrame:
    """Which fuels stand in for wind on calm days, from the half-hourly feed."""
    settled = gen_ops.settled_readings(read_table(spark, tables_dir, FUEL_HALFHOURLY))
    return reports.calm_day_cover(settled, fuel_dimension(spark), threshold)


def wind_only_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Could wind alone sustain the grid: daily balance and store level with wind scaled up to all demand."""
    settled = gen_ops.settled_readings(read_table(spark, tables_dir, FUEL_HALFHOURLY))
    return reports.wind_only_balance(settled, fuel_dimension(spark))


def wind_storage_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much storage wind alone would take to meet all demand, at different degrees of overbuilding it."""
    settled = gen_ops.settled_readings(read_table(spark, tables_dir, FUEL_HALFHOURLY))
    return reports.wind_storage_sizing(settled, fuel_dimension(spark))


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the half-hourly feed still lacks, as ranges to fetch again."""
    settled = gen_ops.settled_readings(read_table(spark, tables_dir, FUEL_HALFHOURLY))
    return gaps.feed_gaps(settled, fuel_dimension(spark))


def cluster_capacity_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which regions carry calm days: capacity share and measured output per wind-site cluster and day."""
    wind = read_table(spark, tables_dir, FUEL_HALFHOURLY).where("fuelType = 'WIND'")
    return site_output.cluster_capacity_factor(
        read_table(spark, tables_dir, SITE_OUTPUT), site_plans.stand_in_clustered_sites(_clean_sites(spark, tables_dir)),
        gen_ops.settled_readings(wind))


def wind_power_curve(spark: SparkSession, tables_dir: str, within_km: float = 50.0) -> DataFrame:
    """Load of the metered wind sites by technology and the wind speed observed nearby."""
    weather = weather_ops.history_hours(read_weather_responses(spark, tables_dir))
    return site_output.wind_power_curve(read_table(spark, tables_dir, SITE_OUTPUT), _clean_sites(spark, tables_dir), weather, within_km)


def weather_expected_output(spark: SparkSession, tables_dir: str, as_of: str = CAPACITY_AS_OF) -> DataFrame:
    """Did wind farms deliver what the weather allowed: expected against actual load, hour by hour."""
    wind = gen_ops.settled_readings(read_table(spark, tables_dir, FUEL_HALFHOURLY).where("fuelType = 'WIND'"))
    clean = _clean_sites(spark, tables_dir)
    weather = weather_ops.history_hours(read_weather_responses(spark, tables_dir))
    return site_output.weather_expected_output(read_table(spark, tables_dir, SITE_OUTPUT), clean, weather, wind, asof.capacity_changes(clean, as_of))


def wind_complementarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Is it calm everywhere at once: how wind-site clusters move together, against the distance between them."""
    sites = site_plans.stand_in_clustered_sites(_clean_sites(spark, tables_dir))
    return site_output.wind_complementarity(cluster_capacity_factor(spark, tables_dir), clustering.cluster_centers(sites))


# --- weather ----------------------------------------------------------------

def flatten_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response reshaped to one row per hour element, without validation."""
    return weather_ops.flatten_weather(read_weather_responses(spark, tables_dir))


def validate_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that break the payload rules, with the first reason."""
    return weather_ops.validate_weather(read_weather_responses(spark, tables_dir))


def scan_weather_history(spark: SparkSession, tables_dir: str, start: str = "2024-01-01T00:00:00",
                         end: str = "2024-03-31T00:00:00", latitude: float | None = None,
                         longitude: float | None = None) -> DataFrame:
    """Hourly observed weather within ``[start, end]``, of all points or of those at a latitude and longitude."""
    responses = read_weather_responses(spark, tables_dir)
    for column, value in (("latitude", latitude), ("longitude", longitude)):
        if value is not None:
            responses = responses.where(responses[column] == value)
    return weather_plans.scan_weather_history(responses, start, end)


def scan_weather_forecast(spark: SparkSession, tables_dir: str, latitude: float = 57.31207,
                          longitude: float = -1.48316, start: str = "2024-01-01T00:00:00",
                          end: str = "2024-06-30T23:00:00") -> DataFrame:
    """Hourly forecasts for one point within ``[start, end]``."""
    return weather_plans.scan_weather_forecast(read_weather_responses(spark, tables_dir),
                                               latitude, longitude, start, end)


def forecast_at_horizon(spark: SparkSession, tables_dir: str, now: str = "2024-06-15T10:20:00",
                        horizon_hours: int = 6) -> DataFrame:
    """Per point, the most recent forecast available at ``now`` for the hour ``horizon_hours`` ahead."""
    return weather_plans.forecast_at_horizon(read_weather_responses(spark, tables_dir), now, horizon_hours)


def forecast_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which forecast was current when, for every point and hour."""
    return weather_plans.forecast_timeline(read_weather_responses(spark, tables_dir))


def latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The freshest forecast for every point and hour."""
    return weather_plans.latest_forecast(read_weather_responses(spark, tables_dir))


def forecast_skill(spark: SparkSession, tables_dir: str, parameter: str = "windSpeed") -> DataFrame:
    """How well point forecasts of ``parameter`` matched the later observations, per point and lead time.

    The error growing with lead time says how far ahead the forecasts can be
    trusted for planning wind output.
    """
    return weather_plans.forecast_skill(read_weather_responses(spark, tables_dir), parameter)


def hourly_wind_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National wind output against mean observed wind speed, hour by hour."""
    wind = domestic_generation_share(spark, tables_dir).where("name = 'Wind'")
    hours, _ = weather_plans.weather_history(read_weather_responses(spark, tables_dir), INGEST_TIME)
    return reports.hourly_wind_weather(wind, hours)


def weather_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    ingested_at: str = INGEST_TIME) -> DataFrame:
    """Valid history responses flattened to hours and written with their rejects; returns the hours."""
    from gridspark.sinks.ingest import ingest_weather_history
    out_dir = out_dir or new_run_dir(spark, "weather_history")
    return ingest_weather_history(spark, read_weather_responses(spark, tables_dir), out_dir, ingested_at)


def ingest_weather_forecasts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             ingested_at: str = INGEST_TIME) -> DataFrame:
    """Valid forecast responses flattened to hours and written with their rejects; returns the hours."""
    from gridspark.sinks.ingest import ingest_weather_forecasts as ingest
    out_dir = out_dir or new_run_dir(spark, "ingest_weather_forecasts")
    return ingest(spark, read_weather_responses(spark, tables_dir), out_dir, ingested_at)


def ingest_generation_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings written partitioned by settlement day, rejects quarantined; returns the typed table."""
    from gridspark.sinks.ingest import ingest_generation_readings as ingest
    out_dir = out_dir or new_run_dir(spark, "ingest_generation_readings")
    return ingest(spark, read_fuel_readings(spark, tables_dir), out_dir)


def ingest_site_register(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The register's 17 working columns written as a typed table; returns it."""
    from gridspark.sinks.ingest import ingest_site_register as ingest
    out_dir = out_dir or new_run_dir(spark, "ingest_site_register")
    return ingest(spark, read_site_register(spark, tables_dir), out_dir)


def publish_daily_fuel_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             dates: list[str] | None = None) -> DataFrame:
    """Daily domestic fuel statistics published partitioned by settlement day; returns the table."""
    from gridspark.sinks.ingest import publish_daily_fuel_stats as publish
    out_dir = out_dir or new_run_dir(spark, "publish_daily_fuel_stats")
    return publish(spark, read_fuel_readings(spark, tables_dir), fuel_dimension(spark), out_dir, dates)


def write_layers(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 as_of: str = CAPACITY_AS_OF, ingested_at: str = INGEST_TIME) -> DataFrame:
    """All three storage layers written; returns the manifest of written tables and row counts."""
    from gridspark.sinks.layers import write_layers as write
    out_dir = out_dir or new_run_dir(spark, "write_layers")
    return write(spark, read_fuel_readings(spark, tables_dir), read_site_register(spark, tables_dir),
                 read_weather_responses(spark, tables_dir), out_dir, as_of, ingested_at)


# --- streaming --------------------------------------------------------------

def _landing(tables_dir: str, name: str) -> str:
    """Stream source path for a landed table: the table's files matched by a glob.

    A landing folder holding many files works the same way; each new file is
    picked up by the next micro-batch.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def generation_mix_incremental(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                               source: str | None = None,
                               files_per_trigger: int | None = 100) -> DataFrame:
    """Generation mix kept current from the landing stream; runs until caught up and returns the table."""
    from gridspark.streaming import generation as stream_gen
    state_dir = state_dir or new_run_dir(spark, "generation_mix_incremental")
    stream = stream_gen.read_landed_stream(spark, source or _landing(tables_dir, "fuel_readings"), files_per_trigger)
    stream_gen.start_generation_mix_incremental(stream, state_dir, fuel_dimension(spark)).awaitTermination()
    return stream_gen.read_generation_mix(spark, state_dir)


def daily_fuel_stats_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            source: str | None = None,
                            files_per_trigger: int | None = 100) -> DataFrame:
    """Domestic daily fuel statistics kept current from the landing stream; returns the table."""
    from gridspark.streaming import generation as stream_gen
    state_dir = state_dir or new_run_dir(spark, "daily_fuel_stats_stream")
    stream = stream_gen.read_landed_stream(spark, source or _landing(tables_dir, "fuel_readings"), files_per_trigger)
    stream_gen.start_daily_fuel_stats_stream(stream, state_dir, fuel_dimension(spark)).awaitTermination()
    return stream_gen.read_daily_fuel_stats(spark, state_dir)


def weather_history_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                           source: str | None = None, ingested_at: str = INGEST_TIME,
                           files_per_trigger: int | None = 100) -> DataFrame:
    """History responses flattened as they land; returns the hourly table."""
    from gridspark.streaming import weather as stream_weather
    state_dir = state_dir or new_run_dir(spark, "weather_history_stream")
    stream = stream_weather.read_response_stream(spark, source or _landing(tables_dir, "weather_responses"), files_per_trigger)
    stream_weather.start_weather_history_stream(stream, state_dir, ingested_at).awaitTermination()
    return stream_weather.read_weather_history(spark, state_dir)


def latest_forecast_merge(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          source: str | None = None,
                          files_per_trigger: int | None = 100) -> DataFrame:
    """Freshest forecast per point and hour, merged as responses land; returns the stored table."""
    from gridspark.streaming import weather as stream_weather
    state_dir = state_dir or new_run_dir(spark, "latest_forecast_merge")
    stream = stream_weather.read_response_stream(spark, source or _landing(tables_dir, "weather_responses"), files_per_trigger)
    stream_weather.start_latest_forecast_merge(stream, state_dir).awaitTermination()
    return stream_weather.read_latest_forecast(spark, state_dir)


def wind_weather_by_cluster(spark: SparkSession, tables_dir: str, k: int = site_plans.DEFAULT_CLUSTERS,
                            max_distance_km: float = 50.0) -> DataFrame:
    """Hourly wind conditions at each wind-site cluster against national wind output."""
    sites = wind_sites(spark, tables_dir, k=k).checkpoint()
    responses = reports.near_site_clusters(read_weather_responses(spark, tables_dir), sites, max_distance_km)
    weather = weather_ops.history_hours(responses, keep=["response_id", "latitude", "longitude", "cluster"])
    wind = domestic_generation_share(spark, tables_dir).where("name = 'Wind'")
    return reports.wind_weather_by_cluster(sites, weather, wind)
