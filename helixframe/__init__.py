"""helixframe: omics run preparation, audit and analysis as Spark DataFrame jobs.

Every operator is a plain function over DataFrames that returns a lazy
DataFrame; Catalyst and AQE choose the physical plan.  The sub-packages are:

* ``sources``   – readers that turn raw tables (sheet lines, catalogue rows,
  listings, scheduler records, gene-set lines, annotation text) into typed
  DataFrames.
* ``functions`` – reusable column expressions (token sanitising, state
  mapping, path scope, sizes) and vectorised statistical helpers.
* ``operators`` – the table jobs: sheet and parameter checks, scheduler and
  storage audits, bulk and single-cell statistics, spatial and proteomics jobs.
* ``streaming`` – Structured Streaming versions of the scheduler monitors.
* ``plans``     – named end-to-end queries over a folder of parquet tables.
"""

__version__ = "0.1.0"
