"""Named queries. Each takes a SparkSession and an archive path and returns a DataFrame.

Queries that run a job write to a new scratch folder and return the job's output.
"""
