"""kiln: batch and streaming jobs for a game-catalogue data platform, written on PySpark.

The package is a set of DataFrame-in, DataFrame-out functions.  Spark plans and
distributes all of the work; Python code only declares it.

* ``kiln.sources``    readers and writers: text landing files, JSON, JDBC, search indexes
* ``kiln.functions``  column expressions shared by many jobs (splitting, links)
* ``kiln.operators``  reusable operators: joins, diffs, recommenders, shortest paths,
                      text classification and fuzzy c-means
* ``kiln.plans``      the jobs themselves, one function per job, reading a folder of tables
* ``kiln.streaming``  the same jobs fed by Structured Streaming
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "tables", "workspace"]
