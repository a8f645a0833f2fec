"""plantpulse: Spark operators for plant-fleet telemetry.

The library turns broker records of sensor readings into parsed readings,
threshold-breach anomalies and per-device window metrics, archives the raw
feed as hourly NDJSON with a manifest, and keeps result tables that are safe
to replay.  Every operator is a ``DataFrame -> DataFrame`` function that works
on batch and streaming DataFrames alike; sinks and stream jobs live in
``plantpulse.sinks`` and ``plantpulse.streaming``; ``plantpulse.plans`` holds
the ready-made jobs that read a folder of tables.
"""

__version__ = "0.1.0"
