"""Text preparation for language-model training, built on Spark DataFrames.

Each module holds one operator with a general interface and a job function
``(spark, tables_dir) -> DataFrame`` that applies it to whole tables.
Nothing outside this subpackage imports it.
"""
