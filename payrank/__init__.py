"""Payment-fraud summaries and web link analysis on Spark DataFrames.

Subpackages:
  sources    readers for the landed tables (payments, CSV lines, key/value lines, pages)
  functions  column expressions shared by the jobs (amount parsing, number formatting,
             CSV field splitting) and the per-page HTML link helper
  operators  DataFrame-to-DataFrame building blocks (fraud aggregates, link graph,
             crawl, PageRank)
  plans      user-level jobs, each taking (spark, tables_dir) and returning a DataFrame
  streaming  Structured Streaming versions of the ingestion and running aggregates
"""
