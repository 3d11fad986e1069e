"""Named jobs: each reads tables from a data folder and returns a DataFrame.

A job function takes ``(spark, data_dir)`` plus keyword parameters with
defaults, so it can be called directly or registered by name.
"""
