"""quayside: move and clean delimited text data with Spark.

The package loads comma-delimited lines into typed tables, rewrites date
fields, copies and exports text files, and hashes or encrypts columns.
Every job is a composition of DataFrame transformations that Spark plans
and distributes; nothing is collected to the driver except tiny,
bounded lookups such as one encryption key.

Layout:
    functions/  Column expressions (field split, strict integers, lenient
                dates, digests, RSA encryption).
    operators/  DataFrame -> DataFrame steps built from those columns.
    sources/    Readers for line files, captured line tables and tables.
    sinks/      Writers for text shards, CSV/JSON exports and tables.
    plans/      End-to-end batch jobs (load, normalise, copy, export,
                protect, audit) with entry points.
    streaming/  The same jobs run incrementally with Structured Streaming.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python code that runs inside tasks (the RSA UDF, the hidden-file reader,
# per-line logging) is shipped with the task by value, so executors need
# only PySpark, pandas and pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
