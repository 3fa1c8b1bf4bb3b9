"""sluice: Spark jobs for two ETL flows.

* Rental listings: a listing CSV is typed, nested and published to a message
  topic; the topic is drained into the flat ``car_rental_data`` table and
  reported on, in batch and as Structured Streaming queries.
* Shelter outcomes: paged JSON API responses become daily snapshots, which are
  cleaned into a star schema (one fact, three dimensions) and loaded into a
  database, with history queries over the snapshots.

Transforms are plain ``DataFrame -> DataFrame`` or ``Column -> Column``
functions, so batch and streaming share them.  Jobs in :mod:`sluice.plans`
take ``(spark, root)`` where ``root`` is a folder holding the input tables.
"""

__version__ = "0.1.0"
