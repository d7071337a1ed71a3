"""fulltime: football match results analytics on Apache Spark.

Lands match-result CSV files into a typed landing table, cleans and
deduplicates the matches, restates them per team, and builds season
summaries, league tables, head-to-head records, referee statistics and a
family of reports, with data-quality checks that run as Spark jobs.

Layout:
  functions/  Column expressions (dates, keys, exact rounding, results).
  sources/    Table schemas, readers, CSV ingestion, sinks and merges.
  operators/  Reusable DataFrame operators (latest-per-key, unpivot,
              checks, graph components, approximate summaries).
  plans/      The models (staging, team rows, marts) and the reports.
  streaming/  Structured Streaming versions of the incremental jobs.
  jobs        One function per named job, taking (spark, tables_dir).
"""

__version__ = "0.1.0"
