"""ebbtide: daily contrarian trading analytics on Spark.

Every operator is a plain function from DataFrames to a DataFrame, keyed by
``symbol`` or ``account_id`` so that one job covers every series at once.
"""

__version__ = "0.1.0"
