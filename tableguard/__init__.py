"""tableguard: keep large tables recoverable, valid and accountable on Spark.

Operators are plain functions from DataFrames to DataFrames.  Snapshots are
ordinary Parquet writes plus a manifest written last; recovery replays an
append-only change log; integrity checks, row policies, column encryption,
audit trails and failed-login detection are all built from Spark's own
operators so Catalyst can push filters down and plan the shuffles.
"""

__version__ = "0.1.0"
