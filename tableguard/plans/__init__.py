"""Ready-made jobs: bind operators to a folder of tables with fixed parameters.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet dataset per
table (``<root>/<table>.parquet``) and returns a DataFrame.
"""
