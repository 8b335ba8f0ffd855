"""Jobs that transform captured responses into records, exports, work lists and post tables.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write output
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
