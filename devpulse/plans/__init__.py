"""Ready-made jobs.

Each job takes a SparkSession and the folder holding the deployment's
tables (``{folder}/{table}.parquet``) and returns its result DataFrame.
"""
