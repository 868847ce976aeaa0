"""searchframe: search and analytics over document tables and log streams, on Spark alone.

The package is organised by role:

* ``functions`` - Column-level building blocks (tokeniser, predicates, scalar derivations).
* ``operators`` - DataFrame-level operators (aggregations, ranking, BM25, fuzzy and pattern
  matching, keyed change merges, log parsing, range joins).
* ``sources`` - reading and writing tables, JSON document loading, log inputs.
* ``plans`` - the named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming pipelines (log ingestion, catalog change feed).
"""

__version__ = "0.1.0"
