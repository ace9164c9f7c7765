"""Operators for preparing large text corpora as training data.

Each module holds one operator with its general interface, and a job of
``(spark, tables_dir)`` that applies it to a whole stored table.
"""

from txmon.functions.workers import pickle_package_by_value

pickle_package_by_value()
