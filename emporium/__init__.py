"""Retail analytics on Spark.

The package lands raw shop exports (customers, products, orders), cleans them into typed
tables, checks their quality and builds marts and analyses over them. Every transformation is a
function from DataFrames to a DataFrame, so Spark plans and distributes the whole job; reading
and writing happen only at the edges (``emporium.sources``).

Layout:

* ``emporium.functions`` - column expressions: casts, basket parsing, label recodes, time parts,
  distances.
* ``emporium.operators`` - reusable DataFrame operators: deduplication, consecutive keys,
  scalable ranks, top-k, connected components, itemset mining, upserts, quality checks.
* ``emporium.sources`` - raw export readers and table writers (overwrite, schema merge,
  publishing by name).
* ``emporium.plans`` - the shop's tables and reports, built from the operators.
* ``emporium.streaming`` - the incremental versions of the order jobs.
* ``emporium.jobs`` - one entry point per report, taking a session and an export folder.
"""

__version__ = "0.1.0"
