"""Box-office analytics on Spark.

Captured ticketing feeds (venue-feed payloads, movie-feed pages and the flat
show rows landed from both) become deduplicated show tables, per-variant,
per-city and per-chain sales summaries, and maintained current, history,
session-log, movie, variant and venue tables.

Layout:

- ``functions``: column expressions (keys, titles, regions, chains, money,
  clocks). They take and return ``Column`` objects and never touch data.
- ``sources``: readers of landed tables and parsers of raw payload bodies.
- ``operators``: DataFrame transforms (normalise, dedupe, cutoff, summaries,
  identity, venue diffs, keyed merges).
- ``sinks``: table commits and file exports.
- ``plans``: end-to-end jobs with a ``(spark, folder)`` signature that read
  the landed tables in ``folder`` and return one result DataFrame.
- ``streaming``: Structured Streaming versions of the landing and ingest jobs.
"""

__version__ = "0.1.0"
