import datetime as dt

from pyspark.sql import functions as F

from plantpulse.operators import ingest
from plantpulse.operators.ordering import late_readings
from tests.conftest import data_path


def brute_late(rows, delay=dt.timedelta(minutes=2)):
    rows = sorted(rows, key=lambda r: (r["kafka_timestamp"], r["partition"], r["offset"]))
    out = []
    i = 0
    high = None
    while i < len(rows):
        j = i
        key = (rows[i]["kafka_timestamp"], rows[i]["partition"], rows[i]["offset"])
        while j < len(rows) and (rows[j]["kafka_timestamp"], rows[j]["partition"], rows[j]["offset"]) == key:
            j += 1
        group = rows[i:j]
        for k, r in enumerate(group):
            peers = [g["event_time"] for n, g in enumerate(group) if n != k]
            hw = max([x for x in [high] + peers if x is not None], default=None)
            if hw is not None and r["event_time"] <= hw - delay:
                out.append((r["device_id"], r["reading_id"], r["event_time"], r["kafka_timestamp"], hw))
        for r in group:
            high = r["event_time"] if high is None else max(high, r["event_time"])
        i = j
    return sorted(out, key=repr)


def test_late_readings_match_sequential_scan(spark):
    msgs = spark.read.parquet(data_path("odd") + "/telemetry_messages.parquet")
    acc = ingest.accepted_readings(ingest.parse_readings(msgs))
    rows = [r.asDict() for r in acc.select("device_id", "reading_id", "event_time", "kafka_timestamp",
                                           "partition", "offset").collect()]
    expected = brute_late(rows)
    for seconds in (1, 600, 10**6):
        got = late_readings(acc, bucket_seconds=seconds).collect()
        assert sorted([tuple(r[:5]) for r in got], key=repr) == expected
        for r in got:
            assert abs(r["behind_seconds"] - (r["high_water"] - r["event_time"]).total_seconds()) < 1e-6


def test_copies_count_as_before_each_other(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [
        ("a", "r1", t0, t0, 0, 1),
        ("a", "r2", t0 - dt.timedelta(minutes=5), t0 + dt.timedelta(seconds=1), 0, 2),
        ("a", "r2", t0 - dt.timedelta(minutes=5), t0 + dt.timedelta(seconds=1), 0, 2),
        ("b", "r3", t0 + dt.timedelta(minutes=1), t0 + dt.timedelta(seconds=2), 0, 3),
        ("b", "r3", t0 + dt.timedelta(minutes=1), t0 + dt.timedelta(seconds=2), 0, 3),
    ]
    df = spark.createDataFrame(rows, "device_id string, reading_id string, event_time timestamp, "
                                     "kafka_timestamp timestamp, partition int, offset long")
    got = late_readings(df, bucket_seconds=1).orderBy("reading_id").collect()
    assert [r["reading_id"] for r in got] == ["r2", "r2"]
    assert all(r["high_water"] == t0 for r in got)
    assert late_readings(df.filter(F.col("reading_id") == "r1")).count() == 0


def test_expand_copies_in_chunks(spark):
    from plantpulse.operators.ordering import expand_copies
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(t0, 0, 1, 3), (t0, 0, 2, 25), (t0, 1, 1, 1)],
                               "kafka_timestamp timestamp, partition int, offset long, copies long")
    out = expand_copies(df, chunk=10)
    got = {(r["partition"], r["offset"]): r["count"] for r in out.groupBy("partition", "offset").count().collect()}
    assert got == {(0, 1): 3, (0, 2): 25, (1, 1): 1}
    assert out.columns == df.columns


def test_late_readings_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    record = st.tuples(st.integers(0, 5), st.integers(0, 2), st.integers(0, 30), st.integers(-600, 3000),
                       st.integers(1, 3))
    cases = []

    @settings(max_examples=15, deadline=None)
    @given(st.lists(record, min_size=1, max_size=25, unique_by=lambda r: (r[1], r[2])))
    def collect(records):
        cases.append(records)

    collect()
    t0 = dt.datetime(2024, 1, 1)
    for n, records in enumerate(cases):
        rows = []
        for ts, part, off, et, copies in records:
            for _ in range(copies):
                rows.append({"device_id": f"d{part}", "reading_id": f"r{part}-{off}",
                             "event_time": t0 + dt.timedelta(seconds=et),
                             "kafka_timestamp": t0 + dt.timedelta(seconds=ts), "partition": part, "offset": off})
        df = spark.createDataFrame(rows, "device_id string, reading_id string, event_time timestamp, "
                                         "kafka_timestamp timestamp, partition int, offset long")
        got = sorted([tuple(r[:5]) for r in late_readings(df, bucket_seconds=1 + n % 4).collect()], key=repr)
        assert got == brute_late(rows), records
