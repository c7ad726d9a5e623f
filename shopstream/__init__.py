"""shopstream: clickstream analytics for an online shop, built on Apache Spark.

Raw shop messages (page views, cart adds, orders) flow through three layers:

* Bronze  - every message decoded and parsed, bad rows kept (``operators.bronze``),
* Silver  - cleaned, deduplicated, typed tables kept current by upsert
  (``operators.cleaning``, ``operators.silver``, ``sources.tables``),
* Gold    - business marts rebuilt from Silver (``operators.staging``,
  ``operators.marts``), guarded by declarative checks (``operators.quality``).

Batch jobs live in ``plans``; Structured Streaming jobs in ``streaming``.
Every transform is a function from DataFrames to a DataFrame, so the same
code runs in batch, in a micro-batch and in tests.
"""

__version__ = "0.1.0"
