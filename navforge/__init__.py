"""navforge: private-equity NAV analytics on Spark.

Raw fund and company ledgers arrive as spreadsheet exports. navforge cleans
them into typed tables, computes Net Asset Value per fund and per portfolio
company in exact decimal arithmetic, runs the declared data checks (keeping
their failing rows), and derives the dimensional model, data-quality reports
and dated report extracts. Every function takes and returns DataFrames so that
Catalyst plans the whole job; nothing passes through the Spark driver.

Layout:

* ``navforge.functions`` - Column expressions: parsing rules, keys, text normalisation.
* ``navforge.sources``   - Reading ledgers and exports, writing tables and reports.
* ``navforge.operators`` - The DataFrame transformations (cleaning, NAV, checks, quality, dimensions).
* ``navforge.plans``     - Jobs of ``(spark, folder)`` that read the ledgers and run an operator end to end.
* ``navforge.streaming`` - Structured Streaming versions of fund NAV and the source checks.
"""

__version__ = "0.1.0"
