"""tablekit: table wrangling, profiling, time-series and feature jobs on Spark DataFrames.

Every operator is a plain function from DataFrame (plus column names and parameters)
to DataFrame, built from the public DataFrame, SQL and MLlib APIs so that Catalyst
plans, prunes and pushes down the work.  Subpackages:

* ``functions``  -- column expressions (text cleaning, calendar labels, hashing).
* ``operators``  -- DataFrame -> DataFrame building blocks (aggregation, ordering,
  reshaping, statistics, chart data, features, models).
* ``sources``    -- typed file and JDBC scans and sinks.
* ``streaming``  -- Structured Streaming jobs.
* ``plans``      -- the analyses over the movie, retail, menu, wind, staff and
  contact tables, one function per report.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value, so pandas UDFs and
    grouped applies defined here run on executors that do not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
