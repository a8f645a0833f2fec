"""Settings of the telemetry jobs, with the defaults the jobs were designed for.

Every value can be overridden from the environment through
``TelemetrySettings.from_env`` so a deployment configures the jobs without
code changes.  No credentials have defaults.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, fields

# Breach limits: temperature in degrees Celsius, vibration in Hz.
TEMP_THRESHOLD_C = 85.0
VIBRATION_THRESHOLD_HZ = 90.0

# Labels written into the anomaly table.
ANOMALY_TYPE = "ANOMALY_DETECTED"
SEVERITY_CRITICAL = "CRITICAL"
SEVERITY_HIGH = "HIGH"

# Window lengths as they are stored in window_duration, and the watermark delay.
WINDOW_30S = "30 seconds"
WINDOW_1M = "1 minute"
WATERMARK_DELAY = "2 minutes"

# Defaults the store fills in for omitted columns.
DEFAULT_DEVICE_TYPE = "generic-sensor"
FILE_FORMAT_JSON = "json"

# Longest device id the result tables accept.
MAX_DEVICE_ID_LENGTH = 64

# Topic the device gateway publishes to, and the broker topic of the feed.
GATEWAY_TOPIC = "iot/sensors/telemetry"
BROKER_TOPIC = "iot-sensor-telemetry"


@dataclass(frozen=True)
class TelemetrySettings:
    """Everything a telemetry service needs to start its jobs."""

    kafka_bootstrap_servers: str = "localhost:9092"
    kafka_topic: str = BROKER_TOPIC
    starting_offsets: str = "latest"
    archive_root: str = ""
    archive_bucket: str = "iot-telemetry-raw"
    store_root: str = ""
    checkpoint_root: str = ""
    reading_log: str = ""  # where to keep a log of parsed readings for all jobs; each parses the feed itself without one
    log_trigger: str = "10 seconds"
    temp_threshold: float = TEMP_THRESHOLD_C
    vibration_threshold: float = VIBRATION_THRESHOLD_HZ
    watermark_delay: str = WATERMARK_DELAY
    anomaly_trigger: str = "10 seconds"
    archive_trigger: str = "15 seconds"
    metrics_30s_trigger: str = "30 seconds"
    metrics_1m_trigger: str = "60 seconds"
    console_rows: int = 20
    max_offsets_per_trigger: int = 0
    extra: dict = field(default_factory=dict)

    @classmethod
    def from_env(cls, environ: dict | None = None, prefix: str = "PLANTPULSE_") -> "TelemetrySettings":
        """Read settings from variables named ``<prefix><FIELD>`` (upper case)."""
        env = os.environ if environ is None else environ
        values = {}
        for f in fields(cls):
            if f.name == "extra":
                continue
            raw = env.get(prefix + f.name.upper())
            if raw is None:
                continue
            if f.type in ("float", float):
                values[f.name] = float(raw)
            elif f.type in ("int", int):
                values[f.name] = int(raw)
            else:
                values[f.name] = raw
        return cls(**values)
