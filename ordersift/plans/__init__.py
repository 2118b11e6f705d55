"""Jobs that start from a data folder and return or write results.

Each function takes ``(spark, data_dir)`` plus keyword parameters with the standard
defaults, reads the tables it needs from ``data_dir`` and returns a DataFrame.
"""
