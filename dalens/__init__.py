"""dalens: batch analytics for development-application records on Spark.

The package turns paged JSON extracts of development applications into
typed staging tables, council and category marts, data-quality reports,
decision-timeline analyses and dashboard snapshots.  Every operator is a
plain ``DataFrame -> DataFrame`` function, so it composes with the rest of
a Spark job and lets Catalyst plan the whole chain.

Layout:
  functions/  column expressions (text cleaning, dates, staging casts, JSON pages)
  sources/    readers and writers (tables, landed page files, CSV snapshots)
  operators/  staging, marts, reports, quality checks, profiles, timelines, history
  plans/      multi-step flows: guarded ingest, build-and-test, snapshot publishing
  streaming/  Structured Streaming versions of the page and mart flows
  jobs        one function per named job, taking (spark, folder of tables)
"""

__version__ = "0.1.0"
