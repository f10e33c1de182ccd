"""Jobs: each reads the tables it needs from a folder and returns or writes its result.

Every job here takes ``(spark, tables_dir)`` and returns a DataFrame, so it
can be run on any copy of the tables.
"""
