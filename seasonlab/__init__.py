"""seasonlab: season analytics for head-to-head contests on Spark.

The package turns stored league pages, a results feed and exported league
tables into validated relational tables, mid-season team features, season
statistics and ratings, and a tuned gradient-boosted classifier that predicts
end-of-season qualification.

Layout:

* ``sources``   -- reading and writing tables, CSV, pages and the feed.
* ``functions`` -- column expressions (outcome codes, text helpers).
* ``operators`` -- reusable DataFrame building blocks (dedupe, ordered
  numbering, first-n per group, appearances, pairs).
* ``plans``     -- the batch jobs, one function per result table.
* ``streaming`` -- Structured Streaming jobs over the results feed.
* ``models``    -- training, tuning and scoring of boosted trees.
* ``llm``       -- preparation of text corpora; optional.
* ``jobs``      -- every job as ``job(spark, tables_dir)``, reading the
  parquet tables of one folder.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
