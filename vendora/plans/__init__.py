"""Named reports and jobs over the store tables.

Each public job takes ``(spark, store_dir)``: the SparkSession and the folder
holding one Parquet file per store table.
"""
