"""Entry points that run each job against a directory of Parquet tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is never modified.
Jobs that write output create a new store in the cluster's shared directory and return the stored data.
Steps, checks, reports and models also accept any other ``Tables``, such as those of a live deployment.
"""
