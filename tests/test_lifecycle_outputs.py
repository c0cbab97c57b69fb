"""Values of the jobs around order creation: ids, expired keys, remaining stock and status history."""

from __future__ import annotations

from collections import Counter

import pytest

from mercato.plans import lifecycle
from tests import sequential
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


def test_new_orders_are_numbered_above_the_highest_in_request_order(spark, root):
    top = int(sequential.load(root, "sales_order").order_id.max())
    want = {int(r["request_seq"]): top + k for k, r in enumerate(sequential.commands(root, "CREATE"), 1)}
    assert {r.request_seq: r.order_id for r in lifecycle.assign_order_ids(spark, root).collect()} == want


def test_expired_keys_are_listed_and_leave_the_table(spark, root, tmp_path):
    keys = sequential.load(root, "idempotency_key")
    is_over = keys.expires_at <= lifecycle.AS_OF
    got = lifecycle.expired_idempotency_keys(spark, root, out_path=str(tmp_path / "keys")).collect()
    over = keys[is_over]
    assert Counter((r.idempotency_key, r.expires_at) for r in got) == Counter(
        (k, e.to_pydatetime()) for k, e in zip(over.idempotency_key, over.expires_at))
    assert spark.read.parquet(str(tmp_path / "keys")).count() == int((~is_over).sum())


def test_remaining_stock_lacks_what_accepted_requests_took(spark, root):
    accepted = sequential.reservation_model(root)
    left = {int(r.product_id): int(r.stock_quantity) for r in sequential.load(root, "product").itertuples()}
    for request in sequential.commands(root, "CREATE"):
        if accepted.get(int(request["request_seq"])):
            for line in request["lines"]:
                left[line["product_id"]] -= line["quantity"]
    assert {r.product_id: r.stock_remaining for r in lifecycle.reserve_stock_remaining(spark, root).collect()} == left


def test_history_has_every_created_cancelled_and_settled_order(spark, root):
    rows = lifecycle.status_transitions(spark, root).collect()
    created = {order for outcome, _, order in sequential.create_model(root, True).values() if outcome == "CREATED"}
    assert {r.order_id for r in rows if r.from_status is None} == created
    cancelled = Counter(before for outcome, _, before in sequential.cancel_model(root).values() if outcome == "CANCELLED")
    assert Counter(r.from_status for r in rows if r.to_status == "CANCELLED") == cancelled
    assert all(r.from_status != "PAID" for r in rows if r.to_status == "PAID")
