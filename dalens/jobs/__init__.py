"""Named jobs.  Each takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``<name>.parquet``, and returns the job's result as a DataFrame.

Parameters that a dashboard or operator would choose (status, cut-off dates,
k) take the documented defaults here; the operators they call accept them as
arguments.
"""
