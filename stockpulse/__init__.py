"""stockpulse: daily inventory and sales metrics on Spark.

The library reads the landed responses of a paged inventory API (items, sales
orders, shipments, builds and raw work-order pages), flattens them into typed
line tables, computes the dashboard's daily metric series, and packs the
metric records into size-bounded JSON request bodies for delivery.

Layout:

* ``sources``   - declared schemas and readers for the landed tables and page bodies
* ``functions`` - column expressions (day parsing, defaults, amounts, JSON text)
* ``operators`` - DataFrame-to-DataFrame building blocks (flattening, joins,
  metric series, outbox packing, data-quality reports)
* ``plans``     - whole jobs over a folder of landed tables, one per query name
* ``streaming`` - Structured Streaming versions of the incremental metrics
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
