"""Jobs: the operators composed into complete queries over a data folder.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""
