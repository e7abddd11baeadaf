"""gridspark: Spark-native analytics for electricity-grid data.

The library turns three raw feeds into reporting tables:

* generation readings by fuel (five-minute national output per fuel code)
  become fuel-mix shares, daily statistics and a wind-utilisation report;
* the renewable project register becomes cleaned, geolocated and clustered
  wind sites and a dense daily series of installed wind capacity;
* landed point-weather API responses become validated hourly tables, with the
  freshest forecast per point and hour.

Every step is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so steps compose with ``DataFrame.transform`` into one lazy plan
that Catalyst optimises as a whole.  Sub-packages:

``sources``    declared schemas and readers for the raw feeds
``functions``  column expressions (time parsing, coordinates, payload rules)
``operators``  single relational steps (filters, joins, aggregates, windows)
``plans``      end-to-end pipelines composed from operators
``sinks``      writers for the storage layers and ingest jobs
``streaming``  incremental versions of the pipelines on Structured Streaming
``jobs``       ready-to-run jobs over a folder of landed tables
"""

__version__ = "0.1.0"
