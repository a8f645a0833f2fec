"""Plain-Python statements of the parsing and window rules, used as test oracles.

They process rows one at a time with the standard library, independently of
the Spark operators under test.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

STRINGS = ("device_id", "device_type", "location", "timestamp", "reading_id")
DOUBLES = ("temperature", "humidity", "pressure", "vibration")
FIELDS = ("device_id", "device_type", "location", "timestamp", "temperature", "humidity", "pressure",
          "vibration", "simulated_anomaly", "reading_id")

_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
UTC = dt.timezone.utc


def parse_instant(text):
    """ISO 8601 with 'T', optional fraction and offset; naive result in UTC, or None."""
    if not isinstance(text, str):
        return None
    m = _ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        micro = int((frac[1:] + "000000")[:6]) if frac else 0
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro)
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        hh, mm = int(off[1:3]), int(off[4:6])
        if mm > 59 or hh * 60 + mm > 18 * 60:
            return None
        t = t - sign * dt.timedelta(hours=hh, minutes=mm)
    return t


class Number(float):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _text(v):
    """(text, mistyped) of a value in a text field."""
    if v is None or isinstance(v, str):
        return v, False
    return (v.text, False) if isinstance(v, Number) else (None, True)


def parse_payload(text):
    """(fields dict, is_corrupt, is_object) for one payload text."""
    empty = {f: None for f in FIELDS}
    if text is None or text == "":
        return empty, True, False
    try:
        obj = json.loads(text, parse_int=Number, parse_float=Number, parse_constant=Number)
    except ValueError:
        return empty, True, False
    if not isinstance(obj, dict):
        return empty, True, False
    out, corrupt = {}, False
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif f in DOUBLES:
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                out[f], corrupt = None, True
            else:
                out[f] = float(v)
        elif f == "simulated_anomaly":
            if isinstance(v, bool):
                out[f] = v
            else:
                out[f], corrupt = None, True
        else:
            out[f], mistyped = _text(v)
            corrupt = corrupt or mistyped
    return out, corrupt, True


def reason(fields, is_object):
    if not is_object:
        return "unparsable"
    d = fields["device_id"]
    if d is None or d == "":
        return "missing_device_id"
    if len(d) > 64:
        return "device_id_too_long"
    return None


def event_time(fields, broker_time):
    t = parse_instant(fields["timestamp"])
    return (t, "payload") if t is not None else (broker_time, "broker")


def same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
