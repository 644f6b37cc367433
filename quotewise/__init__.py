"""quotewise: Spark jobs for market-data snapshots.

The package turns quote-provider replies, company profiles and watch lists
into per-instrument snapshot documents, lands them as files, standardizes
landed files into catalog tables and publishes keyed documents to a
key-value store. Every job is a DataFrame-to-DataFrame function; nothing is
collected to the driver and no session is created at import.

Subpackages:

* ``sources``   -- readers for the input tables, the landing folder and the
  remote services (provider, pair listings).
* ``functions`` -- column expressions: path parsing, document inspection,
  status packing, JSON rendering.
* ``operators`` -- reusable DataFrame operators (current bars, latest quotes,
  snapshot validation, reshaping, catalog and store operations).
* ``plans``     -- the named jobs, each taking ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming versions of the refresh jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

# Python tasks (the document inspector, provider fetches, store delivery)
# carry this package's code with them, so executors need not install it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
