"""mesoframe: weather-station observation analytics on Apache Spark.

The library turns raw GeoJSON responses of a station catalog service and an
observation service into typed tables, loads observations idempotently (in
batch or with Structured Streaming), and computes completeness, freshness and
time-series reports over the stored history.  Every operation is a function
from DataFrames to a DataFrame, so Catalyst plans whole reports end to end.
"""

__version__ = "0.1.0"
