"""The analyses, grouped by subject.

Each analysis comes in two forms: ``name(df, ...)`` over DataFrames, and
``name_from(spark, folder)`` that reads the tables it needs from a dataset
folder and runs it with default parameters.  Where an analysis can be stated
in SQL, the module holds that statement as a ``*_SQL`` constant (DuckDB
dialect, over the tables registered as views under their own names); the
tests run it as an independent check of the Spark plan.
"""
