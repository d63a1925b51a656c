"""kestrel: Spark-native preparation, analytics and scoring for car listings and taxi demand.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune, push down and pipeline it.  Packages:

* ``kestrel.sources``   -- table, CSV and model readers and writers
* ``kestrel.functions`` -- column expressions (strict parsing, calendar parts, forest scoring)
* ``kestrel.operators`` -- reusable operators (series windows, cleaning, scaling, profiling, requests)
* ``kestrel.plans``     -- the jobs and reports built from the operators
* ``kestrel.streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
