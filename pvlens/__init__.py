"""pvlens: page-view log parsing, enrichment and abnormal-traffic scoring on Spark.

The package turns raw page-view log messages into typed detail records, enriches
them from lookup tables, derives the eight model features, scores each view with
dated decision-tree or random-forest models and writes the results to topics or
partitioned tables.  Every step is a DataFrame-to-DataFrame function, so the same
code serves batch backfills and Structured Streaming micro-batches.

Layout:

* ``functions``  Column expressions (number parsing, URL and tracking-code
  splitting, feature formulas).
* ``operators``  DataFrame steps (parse, enrich, features, model scoring,
  de-duplication, graph and session operators, training).
* ``sources``    readers and writers (raw messages, lookup tables, saved models,
  topics, partitioned tables).
* ``plans``      the named jobs and reports, each a function of a session and the
  folder that holds the input tables.
* ``streaming``  the long-running jobs and streaming operators.
"""

__all__ = ["schemas"]
