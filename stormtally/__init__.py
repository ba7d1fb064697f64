"""stormtally: incident-versus-weather counting on Apache Spark.

The library measures how often incidents happen under given weather
conditions (incidents per observed day in rain, fog, heat, ...).  It loads
incident records and daily weather observations, classifies observations
into flags and bands, joins the two by day and publishes yearly counters and
rates; Structured Streaming jobs keep the counters current between batch
rebuilds.

Every job is a DataFrame plan: Catalyst prunes columns and pushes filters to
the Parquet scan, the large incident table is pre-aggregated per day before
any join, and nothing is collected to the driver except bounded scalars.
"""

__all__ = ["session"]
