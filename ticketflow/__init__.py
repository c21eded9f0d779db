"""ticketflow: change-data-capture analytics for movie-ticket bookings on Apache Spark.

The library keeps a bookings table's change log (bronze), an enriched row-level table
(silver) and per-movie insights (gold), and reports on them. Every job is a
DataFrame plan, so the same code runs on a laptop and on a large cluster.

Subpackages:

- ``functions``: column expressions (categories, time parts, money and rates).
- ``sources``: table schemas, readers, mutations of a bookings snapshot, sinks.
- ``operators``: DataFrame-to-DataFrame steps (capture, enrichment, insights, reports).
- ``streaming``: Structured Streaming jobs (ingest, enrichment, running aggregates, merge).
- ``plans``: multi-step jobs (refresh cycles, dashboard request, lineage, alerts)
  and ready-made jobs over a folder of tables.
"""

__version__ = "0.1.0"
