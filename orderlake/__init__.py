"""orderlake: a Spark-native retail order warehouse.

Daily order files are validated and upserted into a raw orders table, the
raw data is cleaned into staging views, and gold tables (customer and product
dimensions, an incrementally maintained order fact, daily-sales and
inventory-health marts) are published behind data-quality gates.  Every
transform is a ``DataFrame -> DataFrame`` function; I/O lives in
``orderlake.sources``, ``orderlake.sinks`` and ``orderlake.warehouse``.
"""

__version__ = "0.1.0"
