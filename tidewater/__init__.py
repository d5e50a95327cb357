"""tidewater: event-time windows, stream joins, panes and keyed table merges on Spark.

Every operator is a plain function from DataFrame to DataFrame, composable with
``df.transform``.  Tables and streams share one code path wherever Spark allows it.
"""

__version__ = "0.1.0"
