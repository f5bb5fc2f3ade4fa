"""Jobs: compositions of operators over one raw-data root, each callable as ``job(spark, root)``."""
