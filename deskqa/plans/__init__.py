"""Runnable jobs over a folder of tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns the result DataFrame.
"""
