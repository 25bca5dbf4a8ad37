"""Predefined plans. Each takes a SparkSession and a data directory and returns a single DataFrame.

Plans that publish tables write them under `out_dir`. If it is omitted, they write to scratch storage that lasts
for the lifetime of the application, making the call a dry run.
"""
