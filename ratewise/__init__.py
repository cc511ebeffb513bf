"""ratewise: economic and financial time-series analytics on Spark.

The package turns raw feeds of exchange-rate quotes, monthly inflation
rates, a country-risk index and a central-bank series catalog into typed
staging tables, derived marts and a headline board.  Every transform is a
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code serves one series or millions of them.

Layout:

* ``functions``  Column expressions: rounding, percent change, instants,
  local business dates, strict date typing, text matching.
* ``sources``    Readers for landed tables, JSON record files and paged
  JSON responses.
* ``operators``  Reusable time-series operators (streaks, compounding,
  overlay, catalog resolution, latest values, comparisons, bars, smoothing,
  data-quality reports, simple models).
* ``plans``      The jobs: staging, marts, ingest, refresh, and one function
  per named query taking ``(spark, base_dir)``.
* ``sinks``      Versioned table writes that never expose half-written data.
* ``streaming``  Structured Streaming jobs over the live quote and page feeds.
"""

__version__ = "0.1.0"
