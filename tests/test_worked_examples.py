"""Worked examples: the small fixture's expected results and the edge cases of each rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from mercato.operators import governance, lifecycle, quality
from mercato.functions.columns import is_json_document
from tests import fixture as fx


def _by(rows, key):
    return {getattr(r, key): r for r in rows}


COMMAND_SCHEMA = ("request_seq bigint, requested_at timestamp_ntz, command_type string, tenant_id bigint, "
                  "customer_id bigint, lines array<struct<product_id:bigint,quantity:int>>, "
                  "discount_amount decimal(19,4), idempotency_key string, request_hash binary, order_id bigint, "
                  "amount decimal(19,4), method string, external_reference string, reason string")
KEY_SCHEMA = ("idempotency_key string, tenant_id bigint, operation string, resource_id string, request_hash binary, "
              "created_at timestamp_ntz, expires_at timestamp_ntz")
T0 = dt.datetime(2026, 9, 1, 8)


def _create(seq, lines, key=None, digest=b"h", customer=1, at=T0, discount=D("0")):
    return (seq, at, "CREATE", 1, customer, [{"product_id": p, "quantity": q} for p, q in lines], discount, key,
            bytearray(digest), None, None, None, None, None)


def test_reservation_is_all_or_nothing_in_order(spark):
    # Made-up requests on product 1 with stock 10: 6, 6, 3; then a two-line request with one line short.
    p = spark.createDataFrame([(1, 1, "S1", "P1", D("5"), 10, 1, 1), (2, 1, "S2", "P2", D("5"), 5, 1, 1)],
                              fx.PRODUCT_SCHEMA)
    cmds = spark.createDataFrame([_create(1, [(1, 6)]), _create(2, [(1, 6)]), _create(3, [(1, 3)]),
                                  _create(4, [(1, 1), (2, 9)])], COMMAND_SCHEMA)
    accepted, remaining = lifecycle.reserve_stock(cmds, fx.customers(spark), p)
    assert {r.request_seq: r.accepted for r in accepted.collect()} == {1: True, 2: False, 3: True, 4: False}
    assert {r.product_id: r.stock_remaining for r in remaining.collect()} == {1: 1, 2: 5}


def test_idempotent_creation_scenarios(spark):
    # Made-up requests: a repeat with the same key and hash, a conflicting hash, a rejected request
    # whose key is then used by a valid one, and a request 24 hours after its key was stored.
    p = fx.products(spark, stock_after_sales=True)
    existing = fx.orders(spark)
    keys = spark.createDataFrame([("old", 1, "CREATE_ORDER", "5", bytearray(b"h"), T0 - dt.timedelta(hours=24),
                                   T0)], KEY_SCHEMA)
    cmds = spark.createDataFrame([
        _create(1, [(1, 1)], key="k1"), _create(2, [(1, 1)], key="k1"), _create(3, [(1, 1)], key="k1", digest=b"x"),
        _create(4, [(1, 999)], key="k2"), _create(5, [(1, 1)], key="k2"), _create(6, [(1, 1)], key="old"),
    ], COMMAND_SCHEMA)
    result = lifecycle.create_orders_idempotent(cmds, fx.customers(spark), p, keys, existing)
    got = {r.request_seq: (r.outcome, r.error_code, r.order_id) for r in result.decisions.collect()}
    assert got == {1: ("CREATED", None, 9), 2: ("REPLAY", None, 9), 3: ("REJECTED", "52001", None),
                   4: ("REJECTED", "52004", None), 5: ("CREATED", None, 10), 6: ("REJECTED", "EXPIRED", None)}
    stock = {r.product_id: r.stock_quantity for r in result.products.collect()}
    assert stock[1] == 34 - 2
    assert result.outbox.count() == 2 and result.history.count() == 2 and result.keys.count() == 2
    labels = {r.request_seq: r.label for r in lifecycle.resolve_idempotency(cmds, keys).collect()}
    assert labels == {1: "NEW", 2: "REPLAY", 3: "CONFLICT", 4: "NEW", 5: "REPLAY", 6: "EXPIRED"}


def test_create_then_cancel_restores_stock_with_two_events(spark):
    # Made-up: customer 1 orders one unit of product 1 (stock 34), then cancels it.
    p = fx.products(spark, stock_after_sales=True)
    cmds = spark.createDataFrame([_create(1, [(1, 1)], key="k")], COMMAND_SCHEMA)
    created = lifecycle.create_orders_idempotent(cmds, fx.customers(spark), p,
                                                 spark.createDataFrame([], KEY_SCHEMA), fx.orders(spark))
    assert {r.product_id: r.stock_quantity for r in created.products.collect()}[1] == 33
    new_order = created.orders
    orders = fx.orders(spark).unionByName(new_order)
    cancel = spark.createDataFrame([(2, T0, "CANCEL", 1, None, None, None, None, None, 9, None, None, None, "changed")],
                                   COMMAND_SCHEMA)
    cancelled = lifecycle.cancel_orders(cancel, orders, created.items, created.products)
    assert {r.product_id: r.stock_quantity for r in cancelled.products.collect()}[1] == 34
    events = created.outbox.unionByName(cancelled.outbox)
    assert quality.missing_lifecycle_events(cancelled.orders, events).count() == 0
    assert events.count() == 2


def test_payment_and_cancellation_rules(spark):
    # Made-up: order 9 is due 100 and gets 60, 60, 40; order 2 is shipped; order 6 is already cancelled.
    o = fx.orders(spark, fx.ORDERS + [(9, 1, T0, "PENDING", D("0"))])
    i = spark.createDataFrame([(99, 9, 4, 1, D("100"))], fx.ITEM_SCHEMA)
    pay = [(s, T0, "PAY", 1, None, None, None, None, None, 9, D(a), "PIX", None, None)
           for s, a in ((1, "60"), (2, "60"), (3, "40"))]
    payments = spark.createDataFrame([], "payment_id bigint, order_id bigint, paid_at timestamp_ntz, "
                                         "amount decimal(19,4), method string, external_reference string")
    result = lifecycle.register_payments(spark.createDataFrame(pay, COMMAND_SCHEMA), o, i, payments)
    got = {r.request_seq: (r.outcome, r.error_code, r.paid_after, r.status_after) for r in result.decisions.collect()}
    assert got == {1: ("ACCEPTED", None, D("60.0000"), "PENDING"), 2: ("REJECTED", "50011", D("60.0000"), "PENDING"),
                   3: ("ACCEPTED", None, D("100.0000"), "PAID")}
    cancel = [(s, T0, "CANCEL", t, None, None, None, None, None, oid, None, None, None, None)
              for s, t, oid in ((1, 1, 9), (2, 1, 9), (3, 1, 2), (4, 2, 1), (5, 1, 404))]
    decided = lifecycle.cancel_orders(spark.createDataFrame(cancel, COMMAND_SCHEMA), o, i, fx.products(spark))
    got = {r.request_seq: (r.outcome, r.error_code) for r in decided.decisions.collect()}
    assert got == {1: ("CANCELLED", None), 2: ("REJECTED", "52011"), 3: ("REJECTED", "52011"),
                   4: ("REJECTED", "52010"), 5: ("REJECTED", "52010")}


def test_outbox_claim_takes_under_ten_tries_only(spark):
    # Made-up events with 9 and 10 tries.
    schema = ("event_id string, tenant_id bigint, aggregate_type string, aggregate_id string, event_type string, "
              "payload string, occurred_at timestamp_ntz, processed_at timestamp_ntz, retry_count int, "
              "last_error string")
    ev = spark.createDataFrame([("a", 1, "Order", "1", "OrderCreated", "{}", T0, None, 9, None),
                                ("b", 1, "Order", "2", "OrderCreated", "{}", T0, None, 10, None)], schema)
    claimed, after = lifecycle.claim_outbox_batch(ev)
    assert [(r.event_id, r.retry_count) for r in claimed.collect()] == [("a", 10)]
    assert {r.event_id: r.retry_count for r in after.collect()} == {"a": 10, "b": 10}


def test_json_payload_rule(spark):
    df = spark.createDataFrame([("{}",), ("[1]",), ("1",), ("{",), ("{}{}",), ("{},{}",), ("[1] ",)], "p string")
    assert [r.ok for r in df.select(is_json_document("p").alias("ok")).collect()] == [
        True, True, False, False, False, False, True]


def test_price_at_a_change_is_the_new_price(spark):
    t1 = dt.datetime(2026, 6, 1)
    history = spark.createDataFrame([(1, 1, D("5"), dt.datetime(2026, 1, 1), t1), (2, 1, D("6"), t1, None)],
                                    "price_history_id bigint, product_id bigint, price decimal(19,4), "
                                    "valid_from timestamp_ntz, valid_to timestamp_ntz")
    lines = spark.createDataFrame([(1, 1, t1)], "order_item_id bigint, product_id bigint, order_date timestamp_ntz")
    assert governance.list_price_at(lines, history).collect()[0].list_price == D("6.0000")


def test_stock_rule_comes_before_discount_and_expiry_and_live_keys_win(spark):
    # Made-up requests on a stock of 8: too many with a negative discount, too many with an expired key,
    # and one whose live key is older than an expired record of the same key.
    p = spark.createDataFrame([(1, 1, "S1", "P1", D("5"), 8, 1, 1)], fx.PRODUCT_SCHEMA)
    day = dt.timedelta(days=1)
    keys = spark.createDataFrame([
        ("old", 1, "CREATE_ORDER", "5", bytearray(b"h"), T0 - 2 * day, T0 - day),
        ("two", 1, "CREATE_ORDER", "6", bytearray(b"h"), T0 - 2 * day, T0 + day),
        ("two", 1, "CREATE_ORDER", "7", bytearray(b"h"), T0 - day, T0 - day / 2)], KEY_SCHEMA)
    cmds = spark.createDataFrame([_create(1, [(1, 50)], discount=D("-1")), _create(2, [(1, 50)], key="old"),
                                  _create(3, [(1, 1)], key="two"), _create(4, [(1, 1)], discount=D("-1"))], COMMAND_SCHEMA)
    result = lifecycle.create_orders_idempotent(cmds, fx.customers(spark), p, keys, fx.orders(spark))
    got = {r.request_seq: (r.outcome, r.error_code, r.order_id) for r in result.decisions.collect()}
    assert got == {1: ("REJECTED", "52004", None), 2: ("REJECTED", "52004", None), 3: ("REPLAY", None, 6),
                   4: ("REJECTED", "NEGATIVE_DISCOUNT", None)}


def test_two_price_changes_leave_one_open_version(spark):
    # Made-up price changes of one product.
    t1, t2 = dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1)
    history = spark.createDataFrame([(1, 1, D("5"), dt.datetime(2026, 1, 1), None)],
                                    "price_history_id bigint, product_id bigint, price decimal(19,4), "
                                    "valid_from timestamp_ntz, valid_to timestamp_ntz")
    changes = spark.createDataFrame([(1, D("6"), t1), (1, D("7"), t2)],
                                    "product_id bigint, new_price decimal(19,4), changed_at timestamp_ntz")
    got = {(r.price, r.valid_to) for r in governance.price_history_versions(history, changes).collect()}
    assert got == {(D("5"), t1), (D("6"), t2), (D("7"), None)}
