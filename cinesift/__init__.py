"""cinesift: movie recommendation analytics as Spark DataFrame jobs.

The package turns a movie catalogue, ratings, tags, an application log and
API request logs into popularity tables, factor-model recommendations,
item and content similarity, ranked text search and blended personal feeds,
plus a Structured Streaming job that refreshes users' real-time lists.

Layout:

* ``functions``  - column expressions shared by the operators (strict number
  parsing, time units, tokenising, string hashing).
* ``sources``    - readers for the delimited loader files and the log, and a
  versioned table store for the outputs.
* ``operators``  - DataFrame-to-DataFrame operators (statistics, lookups,
  ranking, factor models, similarity, search, blending, maintenance).
* ``plans``      - jobs of ``(spark, data_dir)`` that read the stored tables,
  run the operators and write their outputs.
* ``streaming``  - Structured Streaming jobs over the application log.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
