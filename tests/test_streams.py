"""Streaming jobs equal their batch answers, also across a restart."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal as D

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercato.operators import lifecycle
from mercato.plans import reference_sql, streams
from mercato.sources.tables import Tables
from mercato.streaming import commands, jobs, keys, prices, retries, stock_cover
from mercato.streaming.sources import read_table_stream
from tests import fixture as fx
from tests.compare import assert_same_rows, duck_connection
from tests.conftest import data_dir

CASES = {
    "stream_stock_levels": ["product_id"],
    "stream_outbox_relay": ["event_id"],
    "stream_daily_sales": ["snapshot_date", "tenant_id"],
    "stream_key_reuse": ["tenant_id", "idempotency_key"],
    "stream_price_deviations": ["order_item_id"],
    "stream_stock_alerts": ["product_id", "day"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, tmp_path, name, folder):
    root = data_dir(folder)
    result = getattr(streams, name)(spark, root, work=str(tmp_path))
    assert_same_rows(result, duck_connection(root).sql(reference_sql(name)), CASES[name])


def _split(root: str, name: str, out: str, column: str, cut) -> None:
    """Write table ``name`` as two files: rows after ``cut`` in column first, the rest (late rows) second."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    mask = pc.greater(table[column], cut)
    os.makedirs(out, exist_ok=True)
    pq.write_table(table.filter(mask), os.path.join(out, f"{name}-1.parquet"))
    pq.write_table(table.filter(pc.invert(mask)), os.path.join(out, f"{name}-2-late.parquet"))


def _stage(src: str, name: str, dst: str, part: str) -> None:
    """Add one file to the folder that holds table ``name``."""
    folder = os.path.join(dst, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    os.link(os.path.join(src, f"{name}-{part}.parquet"), os.path.join(folder, f"{part}.parquet"))


def test_daily_sales_stream_survives_restart_with_late_rows(spark, tmp_path):
    root = data_dir("odd")
    parts, live = str(tmp_path / "parts"), str(tmp_path / "live")
    _split(root, "sales_order", parts, "order_id", 3000)
    _split(root, "order_item", parts, "order_id", 3000)
    work = str(tmp_path / "work")
    for part in ("1", "2-late"):
        for name in ("sales_order", "order_item"):
            _stage(parts, name, live, part)
        jobs.run_daily_sales(read_table_stream(spark, live, "sales_order"),
                             read_table_stream(spark, live, "order_item"),
                             f"{work}/snapshot", f"{work}/bronze", f"{work}/checkpoint")
    result = jobs.read_daily_snapshot(spark, f"{work}/snapshot")
    assert_same_rows(result, duck_connection(root).sql(reference_sql("stream_daily_sales")),
                     CASES["stream_daily_sales"])


def test_outbox_relay_restart_delivers_each_event_once(spark, tmp_path):
    root = data_dir("odd")
    parts, live = str(tmp_path / "parts"), str(tmp_path / "live")
    _split(root, "outbox_event", parts, "event_id", "8")
    work = str(tmp_path / "work")
    for part in ("1", "2-late"):
        _stage(parts, "outbox_event", live, part)
        jobs.run_outbox_relay(read_table_stream(spark, live, "outbox_event"), f"{work}/out", f"{work}/checkpoint")
    outcomes = jobs.read_outcomes(spark, f"{work}/out")
    assert_same_rows(outcomes, duck_connection(root).sql(reference_sql("stream_outbox_relay")), ["event_id"])
    raw = spark.read.parquet(f"{work}/out/outcomes")
    assert raw.count() == raw.select("event_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_idempotency_equals_batch_labels_without_stored_keys(spark, tmp_path, folder):
    root = data_dir(folder)
    t = Tables(spark, root)
    no_keys = t.idempotency_key.limit(0)
    batch = {r.request_seq: r.label for r in lifecycle.resolve_idempotency(t.order_command, no_keys).collect()}
    stream = {r.request_seq: r.label for r in streams.stream_idempotency(spark, root, work=str(tmp_path)).collect()}
    assert stream == batch


def test_command_stream_creations_equal_batch_creations(spark, tmp_path):
    root = data_dir("odd")
    t = Tables(spark, root)
    batch = lifecycle.create_orders_idempotent(t.order_command, t.shopper, t.product, t.idempotency_key,
                                               t.sales_order, t.order_item, t.stock_movement)
    expected = {r.request_seq: (r.outcome, r.error_code, r.order_id) for r in batch.decisions.collect()}
    got = {r.request_seq: (r.outcome, r.error_code, r.order_id)
           for r in streams.stream_order_commands(spark, root, work=str(tmp_path)).filter(
               "command_type = 'CREATE'").collect()}
    assert got == expected


def test_daily_sales_stream_follows_an_order_through_its_states(spark, tmp_path):
    # A made-up order that is paid and later cancelled.
    live, work = str(tmp_path / "live"), str(tmp_path / "work")
    day = dt.datetime(2026, 2, 4, 9)
    fx.items(spark, [(1, 1, 4)]).write.parquet(f"{live}/order_item.parquet")
    revenue = []
    for status in ("PENDING", "PAID", "CANCELLED"):
        fx.orders(spark, [(1, 3, day, status, D("5"))]).write.mode("append").parquet(f"{live}/sales_order.parquet")
        jobs.run_daily_sales(read_table_stream(spark, live, "sales_order"), read_table_stream(spark, live, "order_item"),
                             f"{work}/snapshot", f"{work}/bronze", f"{work}/checkpoint")
        revenue.append([r.net_revenue for r in jobs.read_daily_snapshot(spark, f"{work}/snapshot").collect()])
    assert revenue == [[], [D("45")], []]


def test_daily_sales_stream_starts_with_orders_alone(spark, tmp_path):
    # A made-up order whose lines arrive after it.
    live, work = str(tmp_path / "live"), str(tmp_path / "work")
    fx.orders(spark, fx.ORDERS[:1]).write.parquet(f"{live}/sales_order.parquet")
    revenue = []
    for lines in ([], fx.LINES[:2]):
        fx.items(spark, lines).write.mode("append").parquet(f"{live}/order_item.parquet")
        jobs.run_daily_sales(read_table_stream(spark, live, "sales_order"), read_table_stream(spark, live, "order_item"),
                             f"{work}/snapshot", f"{work}/bronze", f"{work}/checkpoint")
        revenue.append([r.net_revenue for r in jobs.read_daily_snapshot(spark, f"{work}/snapshot").collect()])
    assert revenue == [[], [D("85")]]


def test_expired_keys_leave_the_state_and_stay_known(spark, tmp_path):
    # Made-up requests: each round brings new keys and uses the first one again, as if two days had passed.
    live, work = str(tmp_path / "live"), str(tmp_path / "work")
    start, kept = dt.datetime(2026, 12, 1), []
    for n in range(4):
        at = start + dt.timedelta(days=2 * n)
        rows = [(n * 10 + i, at, "CREATE", 1, f"key-{n}-{i}", b"a") for i in range(5)]
        rows += [(n * 10 + 8, at, "CREATE", 1, "key-0-0", b"a"), (n * 10 + 9, at, "CREATE", 1, f"key-{n}-1", b"b")]
        spark.createDataFrame(rows * 2, "request_seq long, requested_at timestamp_ntz, command_type string, tenant_id long, "
                              "idempotency_key string, request_hash binary").write.mode("append").parquet(f"{live}/order_command.parquet")
        keys.run_key_labels(read_table_stream(spark, live, "order_command"), None, f"{work}/keys", f"{work}/checkpoint",
                            kept_for=dt.timedelta(seconds=1))
        time.sleep(1.5)
        state = spark.read.format("statestore").option("stateVarName", "first").load(f"{work}/checkpoint")
        kept.append(state.count())
    assert max(kept) <= 7
    got = {tuple(r)[1:5] for r in keys.key_reuse(keys.read_labels(spark, f"{work}/keys")).collect()}
    assert got == {("key-0-0", 1, 0, 3)} | {(f"key-{n}-1", 0, 1, 0) for n in range(4)}


@pytest.mark.parametrize("late", ["sales_order", "order_item", "product_price_history"])
def test_late_rows_change_price_deviations(spark, tmp_path, late):
    root, live, work = data_dir("odd"), str(tmp_path / "live"), str(tmp_path / "work")
    names = {"sales_order": "order_id", "order_item": "order_id", "product_price_history": "price_history_id"}
    for name, column in names.items():
        _split(root, name, str(tmp_path), column, 10**9 if name == late else 400)
        _stage(str(tmp_path), name, live, "1")
    for part in ("1", "2-late"):
        if part != "1":
            for name in names:
                _stage(str(tmp_path), name, live, part)
        prices.run_price_deviations(*[read_table_stream(spark, live, name) for name in names], f"{work}/prices", f"{work}/checkpoint")
    assert_same_rows(prices.read_price_deviations(spark, f"{work}/prices"), duck_connection(root).sql(
        reference_sql("stream_price_deviations")), ["order_item_id"])


def test_late_movements_correct_stock_alerts(spark, tmp_path):
    root, live, work = data_dir("odd"), str(tmp_path / "live"), str(tmp_path / "work")
    _split(root, "stock_movement", str(tmp_path), "movement_id", 9000)
    for part in ("1", "2-late"):
        _stage(str(tmp_path), "stock_movement", live, part)
        stock_cover.run_stock_alerts(read_table_stream(spark, live, "stock_movement"), Tables(spark, root).product, f"{work}/cover",
                                     f"{work}/checkpoint", dt.date(2023, 1, 1), dt.date(2026, 12, 31))
    assert_same_rows(stock_cover.read_stock_alerts(spark, f"{work}/cover"), duck_connection(root).sql(
        reference_sql("stream_stock_alerts")), ["product_id", "day"])


def test_refused_events_are_offered_again_after_a_restart(spark, tmp_path):
    # Made-up events and a receiver that is down for a day and never takes the event "bad".
    day = dt.datetime(2026, 12, 1)
    down_until = day + dt.timedelta(days=1)
    events = [(f"e{i}", day + dt.timedelta(hours=5 * i), None, i % 4) for i in range(12)]
    events += [("bad", day, None, 0), ("spent", day, None, 12), ("negative", day, None, -3), ("done", day, day, 1)]

    def deliver(offered):
        return offered.withColumn("accepted", (F.col("offered_at") >= F.lit(down_until)) & (F.col("event_id") != "bad"))

    expected = {}
    for name, at, processed, tries in events:
        tries, offered = max(tries, 0), None
        while processed is None and tries < 10:
            offered, tries = at, tries + 1
            if offered >= down_until and name != "bad":
                expected[name] = ("DELIVERED", tries, offered)
                break
            at = offered + dt.timedelta(minutes=10 * 2 ** (tries - 1))
        if processed is None:
            expected.setdefault(name, ("EXHAUSTED", tries, offered))

    live, work = str(tmp_path / "live"), str(tmp_path / "work")
    schema = "event_id string, occurred_at timestamp_ntz, processed_at timestamp_ntz, retry_count int"
    for part, clock in ((events[:8] * 2, day + dt.timedelta(hours=12)), (events[4:], None)):
        spark.createDataFrame(part, schema).withColumns({"tenant_id": F.lit(1), "payload": F.lit("{}")}).write.mode("append").parquet(
            f"{live}/outbox_event.parquet")
        retries.run_outbox_retries(read_table_stream(spark, live, "outbox_event"), deliver, f"{work}/out", f"{work}/checkpoint", clock)
    rows = retries.read_retry_outcomes(spark, f"{work}/out").collect()
    assert {r.event_id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)
    assert spark.read.parquet(f"{work}/out/waiting/batch_id=0").count() > 0


def test_replayed_command_batch_changes_nothing(spark, tmp_path):
    root, state = data_dir("odd"), str(tmp_path / "state")
    batch = Tables(spark, root).order_command

    def written() -> dict:
        return {name: sorted(map(str, spark.read.parquet(f"{state}/{name}").collect()))
                for name in ("decisions", "sales_order", "order_item", "payment", "stock_movement")}

    commands.apply_commands(batch, 0, root, state)
    once = written()
    commands.apply_commands(batch, 0, root, state)
    assert written() == once
