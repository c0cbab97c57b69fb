"""A batch of order commands against the plain loop, stage by stage, and the history and audit rows it leaves."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from mercato.plans import command_batches
from mercato.sources.tables import Tables
from mercato.streaming.commands import STAGES, OrderState
from tests import sequential
from tests.conftest import data_dir


def _written_state(state: OrderState, commands, folder: str) -> str:
    """The tables of ``state`` as files that the plain loop can read."""
    tables = {"sales_order": state.orders(), "order_item": state.items(), "payment": state.payments(),
              "product": state.products(), "idempotency_key": state.keys(), "shopper": state.base.shopper,
              "order_command": commands}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def applied(spark, request, tmp_path_factory):
    root, out = data_dir(request.param), str(tmp_path_factory.mktemp("batch"))
    return root, out, command_batches.order_state_after_commands(spark, root, out)


def test_each_stage_decides_on_the_state_left_by_the_one_before(spark, applied, tmp_path):
    root, out, _ = applied
    decisions = spark.read.parquet(f"{out}/changes/decisions").collect()
    commands = Tables(spark, root).order_command
    for stage, kind, model in ((STAGES[1], "PAY", sequential.payment_model), (STAGES[2], "CANCEL", sequential.cancel_model)):
        before = OrderState(spark, root, f"{out}/changes", before=f"{0:012d}-{stage}")
        expected = model(_written_state(before, commands, str(tmp_path / kind)))
        got = {r.request_seq: (r.outcome, r.error_code) for r in decisions if r.command_type == kind}
        assert got and got == {seq: row[:2] for seq, row in expected.items()}


def test_order_state_holds_given_and_new_rows_once(spark, applied):
    root, out, result = applied
    t = Tables(spark, root)
    counts = {r.table_name: r["count"] for r in result.groupBy("table_name").count().collect()}
    outcomes = {r.outcome: r["count"] for r in spark.read.parquet(f"{out}/changes/decisions").groupBy("outcome").count().collect()}
    assert counts["sales_order"] == t.sales_order.distinct().count() + outcomes["CREATED"]
    assert counts["payment"] == t.payment.distinct().count() + outcomes["ACCEPTED"]
    assert counts["product"] == t.product.distinct().count()


def test_audit_rows_of_an_order_follow_each_other_up_to_its_state(spark, applied):
    root, out, result = applied
    last: dict[str, dict] = {}
    changes = {r.request_seq: r for r in spark.read.parquet(f"{out}/changes/order_status_history").collect()}
    audit = spark.read.parquet(f"{out}/changes/order_audit").orderBy("batch_id", "request_seq").collect()
    for r in audit:
        before, after = r.before_json and json.loads(r.before_json), json.loads(r.after_json)
        assert (r.action_type == "INSERT") == (before is None) and after["order_id"] == int(r.entity_id)
        assert r.entity_id not in last or before == last[r.entity_id]
        last[r.entity_id] = after
        if r.request_seq in changes:
            assert (changes[r.request_seq].from_status, changes[r.request_seq].to_status) == (before and before["status"], after["status"])
        else:
            assert before["status"] == after["status"] == "PAID"
    assert set(changes) <= {r.request_seq for r in audit} and len({r.correlation_id for r in changes.values()}) == len(changes)
    final = {r.order_id: r.detail for r in result.where("table_name = 'sales_order'").collect()}
    assert last and all(final[int(order)] == image["status"] for order, image in last.items())


def test_repeated_creations_meet_the_stock_left_by_the_first_batch(spark, tmp_path):
    root = data_dir("sf0.01")
    rows = command_batches.resubmitted_creations(spark, root, str(tmp_path / "out")).collect()
    batches = [{r.request_seq: (r.outcome, r.error_code, r.order_id) for r in rows if r.batch == n} for n in (1, 2)]
    assert batches[0] == sequential.create_model(root, True)
    short = [seq for seq, row in batches[0].items() if row[1] == "52004"]
    commands = Tables(spark, root).order_command.where(F.col("request_seq").isin(short))
    state = OrderState(spark, root, f"{tmp_path}/out/changes", before=f"{1:012d}")
    assert short and batches[1] == sequential.create_model(_written_state(state, commands, str(tmp_path / "state")), True)
