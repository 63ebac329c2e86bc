"""Ready-to-run jobs over the standard tables in a data directory.

Every plan takes a SparkSession and a data directory and returns a DataFrame. Plans that write output
also take `out_dir`, which defaults to a new directory under the session's spark.checkpoint.dir.
"""
