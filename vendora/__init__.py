"""vendora: retail analytics and star-schema loading on Spark.

The package is organised by layer:

* ``sources``   -- typed scans of the store tables, write layouts, snapshots.
* ``functions`` -- Column builders (labels, bands, dates, money) and SQL functions.
* ``operators`` -- reusable DataFrame operators: skew-safe ordering, latest row
  per key, surrogate keys, integrity checks, bulk changes, dimension changes.
* ``plans``     -- the named reports and jobs, each a function of
  ``(spark, store_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
