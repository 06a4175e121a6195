"""Vessel-registry analytics as composable Spark DataFrame jobs.

The package turns stored ship-listing and ship-detail pages, registry and
detail exports, AIS position lines and vessel-info messages into typed,
cleaned tables and profiles.  Operators take DataFrames (or columns) and
return DataFrames (or columns).  Jobs that read pages or save tables run when
they are called.

Layout:

* ``sources``    - reading the stored tables, CSV exports and saved snapshots
* ``functions``  - column expressions (unit parsing, payload decoding, ...)
* ``operators``  - DataFrame-to-DataFrame building blocks
* ``plans``      - end-to-end jobs, one per named query, taking (spark, root)
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
