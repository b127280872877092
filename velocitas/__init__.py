"""velocitas: card-fraud analytics on Spark.

Raw transactions are normalised, turned into per-card velocity features over
rolling time windows, used to train and tune a class-weighted boosted-tree
classifier, scored in batch or with Structured Streaming, and watched for data
drift, slow scoring and fraud spikes. Everything is expressed with DataFrames,
Spark SQL, MLlib and Structured Streaming.

Layout:

* ``sources``   - readers and writers for the stored tables and artifacts.
* ``functions`` - column expressions shared by operators (time, parsing, scores).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - jobs over stored tables: ``(spark, tables_dir, ...) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of the scoring and monitoring jobs.
"""

__all__ = ["columns", "session"]
