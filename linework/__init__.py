"""linework: batch and streaming analytics over raw text lines, built on Spark DataFrames.

The library turns raw log, usage, order, friend-list and behaviour lines into typed tables and
answers questions about them: hits per client address, distinct dates, per-phone traffic totals,
order price maxima, mutual friends and co-occurrence recommendations. Every operator is a
DataFrame-to-DataFrame function built from Spark's built-in expressions, so Catalyst can push
filters into the scan, prune columns and plan partial aggregation.

Subpackages:
    functions  column expressions for line parsing (carriage returns, tokens, fields, stamps)
    sources    table readers, line parsers with quarantine, delimited text readers and writers
    operators  the analytic operators, grouped by domain
    plans      complete jobs that read tables and write results, incremental and resumable runs
    streaming  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
