"""Runnable jobs: each takes a SparkSession and the root folder of the stored tables
and returns the job's result as a DataFrame. They read the tables, chain operators
and (for the stream and run jobs) write to the session's checkpoint folder."""
