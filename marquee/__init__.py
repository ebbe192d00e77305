"""marquee: batch and streaming ETL for a movie catalog and a user import, on Spark.

The package is plain functions over DataFrames:

* ``functions``  column expressions (text cleaning, number parsing, list splitting, JSON shapes)
* ``sources``    readers: warehouse tables, CSV exports, landed files, API pages, JDBC, REST
* ``sinks``      writers: CSV, text, object copies, replaced and versioned tables, JDBC
* ``operators``  reusable DataFrame operators (latest version per key, top-n per group,
                 distributed row numbering, profiling, hierarchy walks, change detection)
* ``plans``      the jobs themselves, one function per job taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
