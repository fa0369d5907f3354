"""evpulse: electric-vehicle telemetry analytics on Spark.

The package turns 10 Hz CAN-bus telemetry into driver profiles and clusters,
component health scores and trends, stress segments for accelerated durability
tests, and threshold alerts and sliding-window statistics, in batch and as
Structured Streaming jobs.

Layout:

- ``functions``: ``Column -> Column`` building blocks (rounding, time parsing,
  scores, flags).
- ``sources``: readers and writers (telemetry, snapshot listings, saved
  health reports, stored catalogue responses).
- ``operators``: ``DataFrame -> DataFrame`` operators.
- ``plans``: jobs and queries that read a folder of tables.
- ``streaming``: Structured Streaming versions of the monitoring operators.
"""

__all__ = ["config", "schema", "session"]
