"""Operators for preparing language-model training data on Spark.

One module per operator, each with a general function over DataFrames and a
``*_job(spark, data_dir)`` that applies it to a folder of Parquet tables.
Nothing else in the package depends on this subpackage.
"""
