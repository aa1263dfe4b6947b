"""Queries and batch jobs over the feed's tables.

Every public function here takes ``(spark, tables_dir)``: the folder holding
the feed's Parquet tables.  Jobs that write outputs put them in a new folder
under the cluster's shared folder (``spark.checkpoint.dir``) unless given one.
"""
