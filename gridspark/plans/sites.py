"""Site pipelines: clean wind sites, clustering and cumulative capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators import calendar, clustering, sites
from gridspark.functions.geo import with_wgs84

DEFAULT_CLUSTERS = 80


def clean_wind_sites(register: DataFrame) -> DataFrame:
    """Register -> 17 working columns -> operational wind sites with both coordinates and a date."""
    return sites.clean_wind_sites(sites.project_site_columns(register))


def grid_to_wgs84(register: DataFrame) -> DataFrame:
    """Every register row's grid point as WGS84 degrees (null when a coordinate is null)."""
    points = register.select("ref_id", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"))
    return with_wgs84(points, "x", "y", "latitude", "longitude")


def clustering_features(clean: DataFrame) -> DataFrame:
    """Per clean site: z-scored position and technology code."""
    return clustering.standardize_coordinates(clustering.encode_technology(clean))


def cluster_sites(clean: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = 0) -> DataFrame:
    """k-means centroids (a Lloyd fixed point) of the clean sites, with cluster sizes.

    The features are checkpointed (reliably, to the shared checkpoint folder)
    before the iterative fit, so the fit and the summary read them back
    instead of recomputing the register cleaning and coordinate conversion.
    """
    features = clustering_features(clean).checkpoint()
    centroids = clustering.fit_kmeans(features, k=k, seed=seed)
    return clustering.cluster_summary(features, centroids)


def stand_in_clustered_sites(clean: DataFrame, k: int = DEFAULT_CLUSTERS) -> DataFrame:
    """Clean sites with ``cluster``, the nearest of the ``k`` lowest-``ref_id`` sites' feature vectors."""
    scaled = clustering.with_scaled_coordinates(clustering.encode_technology(clean)).checkpoint()
    return clustering.assign_clusters(scaled, clustering.stand_in_centroids(scaled, k)).select(*clean.columns, "cluster")


def assign_stand_in_clusters(clean: DataFrame, k: int = DEFAULT_CLUSTERS) -> DataFrame:
    """The label of each site by :func:`stand_in_clustered_sites`."""
    return stand_in_clustered_sites(clean, k).select("ref_id", "cluster")


def wind_sites(clean: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = 0) -> DataFrame:
    """Clean wind sites with ``technology_type_int`` and a k-means ``cluster`` label.

    Raises ``ValueError`` when fewer than ``k`` sites remain.  The label is
    computed on the site rows themselves (centroids as literals), so the
    full site columns never go through a join.
    """
    coded = clustering.encode_technology(clean).checkpoint()
    scaled = clustering.with_scaled_coordinates(coded)
    centroids = clustering.fit_kmeans(clustering.standardize_coordinates(coded), k=k, seed=seed)
    return scaled.withColumn("cluster", clustering.nearest_centroid(centroids)).select(*coded.columns, "cluster")


def cluster_centers(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Per cluster label: plain mean latitude/longitude of its sites and their count."""
    return clustering.cluster_centers(clean.join(labels, on="ref_id", how="inner"))


def cumulative_capacity(clean: DataFrame, as_of) -> DataFrame:
    """Dense daily cumulative installed capacity of the clean sites up to ``as_of``.

    Counts only sites operational in the register now, so past days also
    miss sites retired since.
    """
    return calendar.cumulative_capacity(clean, as_of)
