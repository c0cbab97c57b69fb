"""Plain sequential models of the lifecycle rules: one request at a time.

They read the raw tables with pandas and apply each rule literally, so the
distributed jobs can be compared with a straightforward loop.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pandas as pd

TTL = dt.timedelta(hours=24)


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _tenant(v):
    v = _none(v)
    return 1 if v is None else int(v)


def commands(root: str, kind: str) -> list[dict]:
    df = load(root, "order_command")
    df = df[df.command_type == kind].drop_duplicates("request_seq").sort_values("request_seq")
    return df.to_dict("records")


def _lines(r):
    lines = r["lines"]
    if lines is None or (isinstance(lines, float) and pd.isna(lines)):
        return None
    return [None if ln is None else {"product_id": _none(ln["product_id"]), "quantity": _none(ln["quantity"])}
            for ln in lines]


def _invalid(lines) -> bool:
    if not lines:
        return False
    pids = [None if ln is None else ln["product_id"] for ln in lines]
    if len(set(pids)) < len(pids):
        return True
    return any(ln is None or ln["quantity"] is None or ln["quantity"] <= 0 for ln in lines)


def create_model(root: str, keyed: bool) -> dict[int, tuple]:
    """request_seq -> (outcome, error_code, order_id)."""
    shop = {int(r.customer_id): (bool(r.is_active), _tenant(r.tenant_id)) for r in load(root, "shopper").itertuples()}
    prods = load(root, "product")
    ptenant = {int(r.product_id): _tenant(r.tenant_id) for r in prods.itertuples()}
    stock = {int(r.product_id): int(r.stock_quantity) for r in prods.itertuples()}
    records: dict[tuple, list] = {}
    if keyed:
        for r in load(root, "idempotency_key").itertuples():
            rid = _none(r.resource_id)
            try:
                rid = int(rid) if rid is not None else None
            except ValueError:
                rid = None
            records.setdefault((int(r.tenant_id), r.idempotency_key), []).append(
                (r.created_at, r.expires_at, rid if rid is not None else "", bytes(r.request_hash), rid))
    next_id = int(load(root, "sales_order").order_id.max())
    out = {}
    for r in commands(root, "CREATE"):
        seq, tenant, lines = int(r["request_seq"]), int(r["tenant_id"]), _lines(r)
        disc = _none(r["discount_amount"])
        if _invalid(lines):
            out[seq] = ("REJECTED", "INVALID_LINES", None)
            continue
        rec = None
        key = _none(r["idempotency_key"]) if keyed else None
        if key is not None:
            recs = records.get((tenant, key), [])
            if recs:
                rec = max(recs, key=lambda x: (x[1] > r["requested_at"], x[0], x[1], x[2] if isinstance(x[2], int) else -1))
                if rec[1] > r["requested_at"]:
                    h = _none(r["request_hash"])
                    if h is not None and bytes(h) == rec[3]:
                        out[seq] = ("REPLAY", None, rec[4])
                    else:
                        out[seq] = ("REJECTED", "52001", None)
                    continue
        cust = shop.get(_none(r["customer_id"]))
        if keyed:
            if cust is None or not cust[0] or cust[1] != tenant:
                out[seq] = ("REJECTED", "52002", None)
                continue
            if not lines:
                out[seq] = ("REJECTED", "52003", None)
                continue
            if any(ptenant.get(ln["product_id"]) != tenant for ln in lines) or any(
                    ln["quantity"] > stock[ln["product_id"]] for ln in lines):
                out[seq] = ("REJECTED", "52004", None)
                continue
            if disc is not None and disc < 0:
                out[seq] = ("REJECTED", "NEGATIVE_DISCOUNT", None)
                continue
            if rec is not None:
                out[seq] = ("REJECTED", "EXPIRED", None)
                continue
        else:
            if cust is None or not cust[0]:
                out[seq] = ("REJECTED", "50001", None)
                continue
            if not lines:
                out[seq] = ("REJECTED", "50002", None)
                continue
            if disc is not None and disc < 0:
                out[seq] = ("REJECTED", "50003", None)
                continue
            if any(ln["product_id"] not in stock or ln["quantity"] > stock[ln["product_id"]] for ln in lines):
                out[seq] = ("REJECTED", "50004", None)
                continue
        for ln in lines:
            stock[ln["product_id"]] -= ln["quantity"]
        next_id += 1
        if key is not None:
            records.setdefault((tenant, key), []).append(
                (r["requested_at"], r["requested_at"] + TTL, next_id, bytes(r["request_hash"]) if _none(
                    r["request_hash"]) is not None else None, next_id))
        out[seq] = ("CREATED", None, next_id)
    return out


def idempotency_model(root: str) -> dict[int, str]:
    records: dict[tuple, list] = {}
    for r in load(root, "idempotency_key").itertuples():
        records.setdefault((int(r.tenant_id), r.idempotency_key), []).append(
            (r.created_at, r.expires_at, bytes(r.request_hash)))
    out = {}
    for r in commands(root, "CREATE"):
        seq, key = int(r["request_seq"]), _none(r["idempotency_key"])
        if key is None:
            out[seq] = "NEW"
            continue
        recs = records.get((int(r["tenant_id"]), key), [])
        if not recs:
            out[seq] = "NEW"
            h = _none(r["request_hash"])
            recs.append((r["requested_at"], r["requested_at"] + TTL, bytes(h) if h is not None else None))
            records[(int(r["tenant_id"]), key)] = recs
            continue
        rec = max(recs, key=lambda x: (x[0], x[1]))
        h = _none(r["request_hash"])
        if rec[1] > r["requested_at"]:
            out[seq] = "REPLAY" if h is not None and rec[2] == bytes(h) else "CONFLICT"
        else:
            out[seq] = "EXPIRED"
    return out


def _due(root: str) -> tuple[dict, dict]:
    items = load(root, "order_item").drop_duplicates("order_item_id")
    gross: dict[int, decimal.Decimal] = {}
    for r in items.itertuples():
        gross[int(r.order_id)] = gross.get(int(r.order_id), decimal.Decimal(0)) + r.quantity * r.unit_price
    orders = {int(r.order_id): r for r in load(root, "sales_order").itertuples()}
    return gross, orders


def payment_model(root: str) -> dict[int, tuple]:
    """request_seq -> (outcome, error_code, paid_after, status_after)."""
    gross, orders = _due(root)
    paid: dict[int, decimal.Decimal] = {}
    for r in load(root, "payment").drop_duplicates("payment_id").itertuples():
        paid[int(r.order_id)] = paid.get(int(r.order_id), decimal.Decimal(0)) + r.amount
    status = {k: o.status for k, o in orders.items()}
    out = {}
    for r in commands(root, "PAY"):
        seq, oid = int(r["request_seq"]), _none(r["order_id"])
        if oid is None or int(oid) not in orders:
            out[seq] = ("REJECTED", "50010", None, None)
            continue
        oid = int(oid)
        p = paid.get(oid, decimal.Decimal(0))
        due = gross[oid] - orders[oid].discount_amount if oid in gross else None
        amount = _none(r["amount"])
        if status[oid] == "CANCELLED" or due is None:
            err = "50010"
        elif amount is None or amount <= 0 or p + amount > due:
            err = "50011"
        elif r["method"] not in ("PIX", "CARD", "BOLETO", "TRANSFER"):
            err = "INVALID_METHOD"
        else:
            err = None
            p = p + amount
            paid[oid] = p
            if p == due:
                status[oid] = "PAID"
        out[seq] = ("ACCEPTED" if err is None else "REJECTED", err, p, status[oid])
    return out


def cancel_model(root: str) -> dict[int, tuple]:
    """request_seq -> (outcome, error_code, from_status)."""
    orders = {int(r.order_id): [r.status, _tenant(r.tenant_id)] for r in load(root, "sales_order").itertuples()}
    out = {}
    for r in commands(root, "CANCEL"):
        seq, oid = int(r["request_seq"]), _none(r["order_id"])
        o = orders.get(int(oid)) if oid is not None else None
        if o is None or o[1] != int(r["tenant_id"]):
            out[seq] = ("REJECTED", "52010", None)
        elif o[0] in ("SHIPPED", "CANCELLED"):
            out[seq] = ("REJECTED", "52011", None)
        else:
            out[seq] = ("CANCELLED", None, o[0])
            o[0] = "CANCELLED"
    return out


def validation_model(root: str) -> dict[int, str | None]:
    """request_seq -> first failing request-independent rule (tenant-aware), or None."""
    shop = {int(r.customer_id): (bool(r.is_active), _tenant(r.tenant_id)) for r in load(root, "shopper").itertuples()}
    ptenant = {int(r.product_id): _tenant(r.tenant_id) for r in load(root, "product").itertuples()}
    out = {}
    for r in commands(root, "CREATE"):
        seq, tenant, lines = int(r["request_seq"]), int(r["tenant_id"]), _lines(r)
        cust = shop.get(_none(r["customer_id"]))
        disc = _none(r["discount_amount"])
        if _invalid(lines):
            out[seq] = "INVALID_LINES"
        elif cust is None or not cust[0] or cust[1] != tenant:
            out[seq] = "52002"
        elif not lines:
            out[seq] = "52003"
        elif any(ptenant.get(ln["product_id"]) != tenant for ln in lines):
            out[seq] = "52004"
        elif disc is not None and disc < 0:
            out[seq] = "NEGATIVE_DISCOUNT"
        else:
            out[seq] = None
    return out


def reservation_model(root: str) -> dict[int, bool]:
    """request_seq -> accepted, for requests passing validation, all or nothing in order."""
    stock = {int(r.product_id): int(r.stock_quantity) for r in load(root, "product").itertuples()}
    valid = validation_model(root)
    out = {}
    for r in commands(root, "CREATE"):
        seq = int(r["request_seq"])
        if valid[seq] is not None:
            continue
        lines = _lines(r)
        fits = all(ln["quantity"] <= stock[ln["product_id"]] for ln in lines)
        if fits:
            for ln in lines:
                stock[ln["product_id"]] -= ln["quantity"]
        out[seq] = fits
    return out
