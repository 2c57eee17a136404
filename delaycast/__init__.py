"""delaycast: flight-delay feature preparation and regression modelling on Spark.

The package turns a raw flight feed and daily airport weather into per-aircraft
sequence features, a prepared training table, cross-validated MLlib regressors
and the report tables behind their evaluation. Everything is expressed as
DataFrame transformations so Catalyst plans it and the work scales with the
cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
