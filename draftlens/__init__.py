"""Hero-draft analytics for 5v5 games, built on Apache Spark.

Fetched statistics pages and match deliveries are ingested into two keyed tables, ``matchups`` and
``match_heroes``. These tables drive pick recommendations for a single draft, a table of drafts,
a log of prompt sessions or a live stream of session events.
"""

__version__ = "0.1.0"
