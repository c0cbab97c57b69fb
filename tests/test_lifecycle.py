"""Lifecycle jobs equal a plain loop that handles one request at a time."""

from __future__ import annotations

import pytest

from mercato.operators import lifecycle
from mercato.sources.tables import Tables
from tests import sequential
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("keyed", [False, True])
def test_creation_matches_sequential_model(spark, folder, keyed):
    root = data_dir(folder)
    t = Tables(spark, root)
    if keyed:
        result = lifecycle.create_orders_idempotent(t.order_command, t.shopper, t.product, t.idempotency_key,
                                                    t.sales_order, t.order_item, t.stock_movement)
    else:
        result = lifecycle.create_orders(t.order_command, t.shopper, t.product, t.sales_order, t.order_item,
                                         t.stock_movement)
    got = {r.request_seq: (r.outcome, r.error_code, r.order_id) for r in result.decisions.collect()}
    expected = sequential.create_model(root, keyed)
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_idempotency_labels_match_sequential_model(spark, folder):
    root = data_dir(folder)
    t = Tables(spark, root)
    got = {r.request_seq: r.label for r in lifecycle.resolve_idempotency(t.order_command, t.idempotency_key).collect()}
    assert got == sequential.idempotency_model(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payments_match_sequential_model(spark, folder):
    root = data_dir(folder)
    t = Tables(spark, root)
    result = lifecycle.register_payments(t.order_command, t.sales_order, t.order_item, t.payment)
    got = {r.request_seq: (r.outcome, r.error_code, r.paid_after, r.status_after)
           for r in result.decisions.collect()}
    assert got == sequential.payment_model(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cancellations_match_sequential_model(spark, folder):
    root = data_dir(folder)
    t = Tables(spark, root)
    result = lifecycle.cancel_orders(t.order_command, t.sales_order, t.order_item, t.product)
    got = {r.request_seq: (r.outcome, r.error_code, r.from_status) for r in result.decisions.collect()}
    assert got == sequential.cancel_model(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_validation_and_reservation_match_sequential_model(spark, folder):
    root = data_dir(folder)
    t = Tables(spark, root)
    errors = {r.request_seq: r.error_code
              for r in lifecycle.validate_order_requests(t.order_command, t.shopper, t.product).collect()}
    assert errors == sequential.validation_model(root)
    accepted, _ = lifecycle.reserve_stock(t.order_command, t.shopper, t.product)
    assert {r.request_seq: r.accepted for r in accepted.collect()} == sequential.reservation_model(root)
