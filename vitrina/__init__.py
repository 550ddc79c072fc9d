"""vitrina: a Spark-native product catalogue built from captured shop pages and staged JSON feeds.

The package turns a table of captured HTTP responses into typed offers per shop, checks each shop's
data quality, and publishes every load run as Parquet tables (runs, shop snapshots, offers, issues).
Everything is expressed as DataFrame transforms; the only Python that runs inside tasks is the HTML
field extractor in :mod:`vitrina.operators.html`.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
