"""greenledger: cloud cost, usage and carbon analytics on Apache Spark.

The library turns a daily cloud billing and telemetry export into a
bronze -> silver -> gold star schema -> marts warehouse and offers spend,
utilisation, carbon, anomaly, savings and forecasting reports on top of it.
Every operator is a function from DataFrames to a DataFrame built from
Spark SQL expressions, joins, aggregates and windows.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
