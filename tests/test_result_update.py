"""The three result tables brought up to date together."""

import collections

import pytest

from plantpulse.plans import feed, result_update
from plantpulse.plans.result_update import TABLES, ResultTables, update_results
from plantpulse.operators.registry import dated_registry, merge_registry
from plantpulse.schemas import ANOMALY_COLUMNS, METRIC_KEY
from plantpulse.sources.tables import read_table


def rows(df, *columns):
    return collections.Counter(map(repr, df.select(*columns or df.columns).collect()))


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_one_update_of_all_tables(spark, odd_dir, small_dir, tmp_dir, monkeypatch, folder):
    source = odd_dir if folder == "odd" else small_dir
    base = {name: read_table(spark, source, name) for name in TABLES}
    messages = read_table(spark, source, "telemetry_messages")
    stored = ResultTables(spark, f"{tmp_dir}/{folder}", base)
    before = {name: rows(stored.read(name)) for name in TABLES}
    with monkeypatch.context() as m:  # an update that stops before it publishes changes no table
        m.setattr(result_update, "write_text", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update_results(messages, stored)
    assert before == {name: rows(ResultTables(spark, f"{tmp_dir}/{folder}", base).read(name)) for name in TABLES}

    after, report = update_results(messages, stored)
    anomalies, metrics, registry = (after.read(name) for name in TABLES)
    assert rows(anomalies, *ANOMALY_COLUMNS) == rows(base["anomaly_events"], *ANOMALY_COLUMNS) + rows(feed.detect_anomalies(spark, source))
    added = [r.id for r in anomalies.collect()][base["anomaly_events"].count():]
    assert len(set(added)) == len(added)
    newest = {tuple(r[k] for k in METRIC_KEY): r for r in sorted(base["aggregated_metrics"].collect(), key=lambda r: r.id)}
    computed = {tuple(r[k] for k in METRIC_KEY): r.reading_count for r in feed.metrics_all_durations(spark, source).collect()}
    found = {tuple(r[k] for k in METRIC_KEY): r for r in metrics.collect()}
    assert {k: r.reading_count for k, r in found.items()} == {k: r.reading_count for k, r in newest.items()} | computed
    assert metrics.count() == len(found) == len({r.id for r in found.values()})
    assert all(found[k].id == r.id for k, r in newest.items())

    accepted = feed.accepted(spark, source)
    seen = {r.device_id for r in accepted.select("device_id").distinct().collect()}
    old = {r.device_id: r for r in base["stored_registry"].collect()}
    merged = {r.device_id: r for r in merge_registry(base["stored_registry"], dated_registry(accepted)).collect()}
    aside = {d for d in seen if len(merged[d].device_type) > 64 or len(merged[d].location or "") > 128}
    expected = old | {d: merged[d] for d in seen - aside}
    assert {r.device_id: r.asDict() for r in registry.collect()} == {d: r.asDict() for d, r in expected.items()}

    lines = {(r.table_name, r.device_id): r for r in report.collect()}
    assert {d for (t, d), r in lines.items() if t == "stored_registry" and r.set_aside} == aside
    assert {d for (t, d), r in lines.items() if t == "stored_registry" and r.added} == seen - aside - set(old)
    replaced = collections.Counter(k[0] for k in computed if k in newest)
    assert {d: r.replaced for (t, d), r in lines.items() if t == "aggregated_metrics" and r.replaced} == replaced
    assert all(r.rows_after == r.rows_before + r.added for (t, _), r in lines.items() if t != "aggregated_metrics")

    again, report = update_results(messages, ResultTables(spark, f"{tmp_dir}/{folder}", base))
    assert again.listed == after.listed and all(r.rows_before == r.rows_after for r in report.collect())


def test_a_second_feed_adds_to_the_first(spark, small_dir, tmp_dir):
    base = {name: read_table(spark, small_dir, name) for name in TABLES}
    messages = read_table(spark, small_dir, "telemetry_messages")
    tables = ResultTables(spark, tmp_dir, base)
    for part in ("partition % 2 = 0", "partition % 2 = 1", "false"):
        tables, _ = update_results(messages.filter(part), tables)
    whole, _ = update_results(messages, ResultTables(spark, f"{tmp_dir}/whole", base))
    assert rows(tables.read("stored_registry")) == rows(whole.read("stored_registry"))
    assert rows(tables.read("anomaly_events"), *ANOMALY_COLUMNS) == rows(whole.read("anomaly_events"), *ANOMALY_COLUMNS)
    ids = [r.id for r in tables.read("aggregated_metrics").collect()]
    assert len(ids) == len(set(ids))
