"""Order lifecycle as batch jobs over request tables.

Each procedure of an order service -- create, pay, cancel -- becomes a job
over a table of requests with a unique ``request_seq``.  The result equals
calling the procedure once per request in that order; a failed request
becomes a rejection row with an error code and no effects.

Rules that do not depend on other requests are joins.  A product is
*contended* when the requests that could still succeed ask for more than its
stock; otherwise any subset of them fits, in any order.  Contended products, and
idempotency keys that several requests of a batch share, are shared out by
rounds of running sums (see ``allocation``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import MONEY, tenant_or_default
from mercato.functions.ids import stable_uuid
from mercato.operators.allocation import granted_requests, sums_before
from mercato.operators.ordering import global_order
from mercato.operators.orders import distinct_lines, lines_of, lines_per_order

CREATED, REPLAY, REJECTED, ACCEPTED, CANCELLED = "CREATED", "REPLAY", "REJECTED", "ACCEPTED", "CANCELLED"
KEY_TTL_HOURS = 24
CREATE_OPERATION = "CREATE_ORDER"
PAYMENT_METHODS = ("PIX", "CARD", "BOLETO", "TRANSFER")
# Fixed movement reasons written by the jobs.
RESERVATION_REASON = "Order reservation"
CANCELLATION_PREFIX = "Cancellation: "


def requests_of(commands: DataFrame, kind: str) -> DataFrame:
    """Distinct command rows of one type (exact copies share request_seq)."""
    return commands.filter(F.col("command_type") == kind).dropDuplicates(["request_seq"])


def _line_rules(requests: DataFrame) -> DataFrame:
    """Flag repeated products / non-positive quantities, and missing lines."""
    pids = F.transform("lines", lambda line: line["product_id"])
    repeated = F.size(F.array_distinct(pids)) < F.size("lines")
    bad_qty = F.exists("lines", lambda line: line.isNull() | line["quantity"].isNull() | (line["quantity"] <= 0))
    return requests.withColumn("_invalid_lines", F.coalesce(repeated | bad_qty, F.lit(False))).withColumn(
        "_empty_lines", F.coalesce(F.size("lines") == 0, F.lit(True)))


def request_lines(requests: DataFrame) -> DataFrame:
    """One row per request line: request_seq, tenant_id, product_id, quantity."""
    return requests.select("request_seq", "tenant_id", F.explode("lines").alias("_l")).select(
        "request_seq", "tenant_id", F.col("_l.product_id").alias("product_id"),
        F.col("_l.quantity").alias("quantity"))


def _with_customer_ok(requests: DataFrame, customers: DataFrame, same_tenant: bool) -> DataFrame:
    cust = customers.select(
        "customer_id", F.col("is_active").alias("_c_active"), tenant_or_default("tenant_id").alias("_c_tenant"))
    ok = F.coalesce(F.col("_c_active"), F.lit(False))
    if same_tenant:
        ok = ok & F.coalesce(F.col("_c_tenant") == F.col("tenant_id"), F.lit(False))
    return requests.join(cust, "customer_id", "left").withColumn("_customer_ok", ok).drop("_c_active", "_c_tenant")


def _with_products_ok(requests: DataFrame, products: DataFrame, same_tenant: bool) -> DataFrame:
    prod = products.select("product_id", tenant_or_default("tenant_id").alias("_p_tenant"))
    missing = F.col("_p_tenant").isNull()
    if same_tenant:
        missing = missing | (F.col("_p_tenant") != F.col("tenant_id"))
    bad = (
        request_lines(requests).join(prod, "product_id", "left")
        .groupBy("request_seq").agg(F.max(missing.cast("int")).alias("_bad_products"))
    )
    return requests.join(bad, "request_seq", "left").withColumn(
        "_products_ok", F.coalesce(F.col("_bad_products"), F.lit(0)) == 0).drop("_bad_products")


def validate_order_requests(commands: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """First failing rule of each creation request among rules independent of other requests.

    In order: INVALID_LINES (repeated product, quantity NULL or <= 0);
    52002 customer missing, inactive or in another tenant; 52003 no lines;
    52004 a product missing or in another tenant; NEGATIVE_DISCOUNT.
    """
    facts = _facts(requests_of(commands, "CREATE"), customers, products, same_tenant=True)
    error = (
        F.when(F.col("_invalid_lines"), "INVALID_LINES")
        .when(~F.col("_customer_ok"), "52002")
        .when(F.col("_empty_lines"), "52003")
        .when(~F.col("_products_ok"), "52004")
        .when(F.coalesce(F.col("discount_amount") < 0, F.lit(False)), "NEGATIVE_DISCOUNT")
    )
    return facts.select("request_seq", error.alias("error_code"))


def _facts(requests: DataFrame, customers: DataFrame, products: DataFrame, same_tenant: bool) -> DataFrame:
    return _with_products_ok(_with_customer_ok(_line_rules(requests), customers, same_tenant), products, same_tenant)


def contended_products(candidate_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose total demand by the candidate lines exceeds their stock, with that stock."""
    demand = candidate_lines.groupBy("product_id").agg(F.sum("quantity").alias("_demand"))
    return demand.join(products.select("product_id", "stock_quantity"), "product_id").filter(
        F.col("_demand") > F.coalesce("stock_quantity", F.lit(0))).select(
        "product_id", F.coalesce("stock_quantity", F.lit(0)).cast("long").alias("stock"))


# --------------------------------------------------------------------------
# Creation.

def latest_key_records(keys: DataFrame) -> DataFrame:
    """The stored record with the latest created_at per (tenant, key)."""
    # A grouped max_by (partially aggregated map-side) rather than a window,
    # so a key stored many times never lands whole in one task.
    latest = F.max_by(
        F.struct(F.col("created_at").alias("_t_created"), F.col("expires_at").alias("_t_expires"),
                 F.col("request_hash").alias("_t_hash"), F.col("resource_id").try_cast("bigint").alias("_t_order")),
        F.struct("created_at", "expires_at", F.coalesce(F.col("resource_id"), F.lit(""))))
    return keys.groupBy("tenant_id", "idempotency_key").agg(latest.alias("_rec")).select(
        "tenant_id", "idempotency_key", "_rec.*")


def stored_key_records(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """For each request, the stored record of its key: the latest one still live, or else the latest expired one."""
    k = keys.select("tenant_id", "idempotency_key", F.struct(
        F.col("created_at").alias("_t_created"), F.col("expires_at").alias("_t_expires"),
        F.col("request_hash").alias("_t_hash"), F.col("resource_id").try_cast("bigint").alias("_t_order")).alias("_rec"))
    live = F.col("_rec._t_expires") > F.col("requested_at")
    best = F.max_by("_rec", F.struct(live, "_rec._t_created", "_rec._t_expires", F.coalesce("_rec._t_order", F.lit(0))))
    return (requests.select("request_seq", "requested_at", "tenant_id", "idempotency_key")
            .join(k, ["tenant_id", "idempotency_key"]).groupBy("request_seq").agg(best.alias("_rec"))
            .select("request_seq", "_rec.*"))


@dataclass
class CreationResult:
    """Decisions of a creation batch and the rows it adds or changes."""

    decisions: DataFrame
    orders: DataFrame
    items: DataFrame
    movements: DataFrame
    products: DataFrame
    history: DataFrame
    keys: DataFrame
    outbox: DataFrame


def _decide_creation(requests: DataFrame, products: DataFrame, pre_error: Column, mid_error: Column,
                     neg_discount: Column, keyed: bool, stock_error: str, ttl_hours: int) -> DataFrame:
    """Decisions (request_seq, outcome, error_code, replay_of, replay_order_id).

    A stored key, live or expired, rules out a creation; so does an earlier
    creation with the same key in the batch.  A key is therefore claimed like
    a product of which there is one.
    """
    stored = F.col("_t_created").isNotNull() if keyed else F.lit(False)
    stored_live = F.coalesce(F.col("_t_expires") > F.col("requested_at"), F.lit(False)) if keyed else F.lit(False)
    reaches_stock = pre_error.isNull() & mid_error.isNull() & ~stored_live
    may_create = reaches_stock & ~stored & ~neg_discount
    # A request that fails a later rule takes no stock, but it must still ask for no more than is left.
    lines = request_lines(requests.filter(reaches_stock))
    scarce = lines.join(contended_products(lines, products), "product_id").select(
        "request_seq", F.concat(F.lit("p:"), F.col("product_id")).alias("resource"),
        F.col("quantity").cast("long").alias("amount"), F.col("stock").alias("available")).checkpoint()
    candidates = requests.filter(may_create)
    claims = scarce.join(candidates.select("request_seq"), "request_seq", "left_semi")
    if keyed:
        key = ["tenant_id", "idempotency_key"]
        shared = candidates.where("idempotency_key is not null").groupBy(key).count().where("count > 1")
        claims = claims.unionByName(candidates.join(shared, key, "left_semi").select(
            "request_seq", F.concat_ws(":", F.lit("k"), *key).alias("resource"),
            F.lit(1).cast("long").alias("amount"), F.lit(1).cast("long").alias("available")))
    claims = claims.checkpoint()
    granted = granted_requests(claims).withColumn("_granted", F.lit(True)).checkpoint()
    claimed = claims.select("request_seq").distinct().withColumn("_claims", F.lit(True))
    known = (requests.join(claimed, "request_seq", "left").join(granted, "request_seq", "left")
             .withColumn("_created", may_create & (F.col("_claims").isNull() | F.col("_granted").isNotNull())))

    # Who asked for more than the granted requests before them had left.
    taken = scarce.join(granted, "request_seq", "left").withColumn(
        "taken", F.when(F.col("_granted"), F.col("amount")).otherwise(0))
    short = (sums_before(taken, "taken").where(F.col("amount") > F.col("available") - F.col("taken_before"))
             .select("request_seq").distinct().withColumn("_short", F.lit(True)))
    known = known.join(short, "request_seq", "left")

    nothing = F.lit(None).cast("bigint")
    live, same_hash, expired, replay_of, replay_order = F.lit(False), F.lit(False), F.lit(False), nothing, nothing
    if keyed:
        # One creation per key at most, so the join adds no rows.
        creators = known.where("_created and idempotency_key is not null").select(
            *key, F.col("request_seq").alias("_c_seq"), F.col("request_hash").alias("_c_hash"),
            F.timestamp_add("HOUR", F.lit(ttl_hours), F.col("requested_at")).alias("_c_expires"))
        known = known.join(creators, key, "left")
        after = F.coalesce(F.col("_c_seq") < F.col("request_seq"), F.lit(False))
        live = stored_live | (after & (F.col("_c_expires") > F.col("requested_at")))
        same_hash = F.coalesce(F.when(stored, F.col("_t_hash")).otherwise(F.col("_c_hash")) == F.col("request_hash"), F.lit(False))
        expired, replay_of, replay_order = stored | after, F.when(~stored, F.col("_c_seq")), F.col("_t_order")
    error = (
        F.when(pre_error.isNotNull(), pre_error)
        .when(live & ~same_hash, "52001")
        .when(live | F.col("_created"), F.lit(None))
        .when(mid_error.isNotNull(), mid_error)
        .when(F.col("_short"), stock_error)
        .when(neg_discount, "NEGATIVE_DISCOUNT")
        .when(expired, "EXPIRED")
    )
    outcome = F.when(error.isNotNull(), REJECTED).when(live, REPLAY).otherwise(CREATED)
    return known.select("request_seq", outcome.alias("outcome"), error.alias("error_code"),
                        F.when(outcome == REPLAY, replay_of).alias("replay_of"),
                        F.when(outcome == REPLAY, replay_order).alias("replay_order_id"))


def _assign_order_ids(decisions: DataFrame, orders: DataFrame) -> DataFrame:
    """CREATED requests get highest existing order id + rank by request_seq."""
    top = _max_id(orders, "order_id")
    created = global_order(decisions.filter(F.col("outcome") == CREATED).select("request_seq"),
                           [("request_seq", False)])
    ids = created.select("request_seq", (F.lit(top) + F.col("_rn")).alias("_new_id"))
    creator = ids.select(F.col("request_seq").alias("replay_of"), F.col("_new_id").alias("_creator_id"))
    return (
        decisions.join(ids, "request_seq", "left").join(creator, "replay_of", "left")
        .withColumn("order_id", F.coalesce("_new_id", "replay_order_id", "_creator_id"))
        .select("request_seq", "outcome", "error_code", "order_id")
    )


def _max_id(df: DataFrame | None, column: str) -> int:
    """Highest id of a table, 0 when it is empty or absent (one number reaches the driver)."""
    if df is None:
        return 0
    return int(df.agg(F.max(column)).first()[0] or 0)


def _creation_effects(decided: DataFrame, requests: DataFrame, products: DataFrame, items: DataFrame | None,
                      movements_table: DataFrame | None, keyed: bool, actor: str, ttl_hours: int) -> CreationResult:
    created = decided.filter(F.col("outcome") == CREATED).join(requests.drop("order_id"), "request_seq")
    new_orders = created.select(
        "order_id", "customer_id", F.col("requested_at").alias("order_date"), F.lit("PENDING").alias("status"),
        F.coalesce(F.col("discount_amount"), F.lit(0)).cast(MONEY).alias("discount_amount"),
        F.lit(None).cast("string").alias("notes"), F.col("tenant_id").cast("bigint").alias("tenant_id"))
    lines = created.select("order_id", "requested_at", F.posexplode("lines").alias("_pos", "_l")).select(
        "order_id", "requested_at", "_pos", F.col("_l.product_id").alias("product_id"),
        F.col("_l.quantity").alias("quantity"))
    # Line and movement ids: unique and above every existing id, without a
    # global sort.  Each created order owns ``width`` consecutive slots.
    width = int(created.agg(F.max(F.size("lines"))).first()[0] or 1)
    first_order = decided.filter(F.col("outcome") == CREATED).agg(F.min("order_id")).first()[0] or 0
    top_item = _max_id(items, "order_item_id")
    top_move = _max_id(movements_table, "movement_id")
    slot = (F.col("order_id") - F.lit(first_order)) * F.lit(width) + F.col("_pos") + 1
    numbered = (
        lines.withColumn("order_item_id", F.lit(top_item) + slot)
        .withColumn("movement_id", F.lit(top_move) + slot)
    )
    new_items = numbered.join(products.select("product_id", "unit_price"), "product_id").select(
        "order_item_id", "order_id", "product_id", "quantity", F.col("unit_price").cast(MONEY).alias("unit_price"))
    movements = numbered.select(
        "movement_id", "product_id", "order_id", F.lit("OUT").alias("movement_type"), "quantity",
        F.col("requested_at").alias("occurred_at"), F.lit(RESERVATION_REASON).alias("reason"))
    taken = lines.groupBy("product_id").agg(F.sum("quantity").alias("_taken"))
    new_products = products.join(taken, "product_id", "left").withColumn(
        "stock_quantity", (F.col("stock_quantity") - F.coalesce(F.col("_taken"), F.lit(0))).cast("int")).drop("_taken")
    correlation = stable_uuid("order-created", "request_seq")
    history = created.select(
        stable_uuid("history-created", "request_seq").alias("history_id"), "request_seq", "order_id",
        F.lit(None).cast("string").alias("from_status"), F.lit("PENDING").alias("to_status"),
        F.col("requested_at").alias("changed_at"), F.lit(actor).alias("changed_by"),
        correlation.alias("correlation_id"), F.lit("Order created").alias("reason"))
    new_keys = created.filter(F.col("idempotency_key").isNotNull()).select(
        "idempotency_key", F.col("tenant_id").cast("bigint").alias("tenant_id"),
        F.lit(CREATE_OPERATION).alias("operation"), F.col("order_id").cast("string").alias("resource_id"),
        "request_hash", F.col("requested_at").alias("created_at"),
        F.timestamp_add("HOUR", F.lit(ttl_hours), F.col("requested_at")).alias("expires_at")) if keyed else None
    outbox = created.select(
        "order_id", "tenant_id", "customer_id", F.lit(None).cast("string").alias("reason"),
        F.lit("OrderCreated").alias("event_type"), F.col("requested_at").alias("occurred_at"),
        correlation.alias("correlation_id"))
    return CreationResult(
        decisions=decided, orders=new_orders, items=new_items, movements=movements, products=new_products,
        history=history, keys=new_keys, outbox=build_outbox_events(outbox) if keyed else None)


def create_orders(commands: DataFrame, customers: DataFrame, products: DataFrame, orders: DataFrame,
                  items: DataFrame | None = None, movements: DataFrame | None = None,
                  actor: str = "order-service") -> CreationResult:
    """Plain creation: stock reservation without idempotency keys.

    Rejections in order: INVALID_LINES; 50001 customer missing or inactive
    (any tenant); 50002 no lines; 50003 negative discount; 50004 product
    missing or short of the stock left by earlier created requests.
    """
    # The request facts feed contention, grouping, the fold, the direct path
    # and the effects: materialize them once, cutting their lineage.
    requests = _facts(requests_of(commands, "CREATE"), customers, products, same_tenant=False).checkpoint(eager=True)
    pre_error = (
        F.when(F.col("_invalid_lines"), "INVALID_LINES")
        .when(~F.col("_customer_ok"), "50001")
        .when(F.col("_empty_lines"), "50002")
        .when(F.coalesce(F.col("discount_amount") < 0, F.lit(False)), "50003")
        .when(~F.col("_products_ok"), "50004")
    )
    decisions = _decide_creation(requests, products, pre_error, F.lit(None).cast("string"), F.lit(False),
                                 keyed=False, stock_error="50004", ttl_hours=KEY_TTL_HOURS)
    # Decided once, then shared by every table the batch writes.
    decided = _assign_order_ids(decisions, orders).checkpoint(eager=True)
    return _creation_effects(decided, requests, products, items, movements, keyed=False, actor=actor,
                             ttl_hours=KEY_TTL_HOURS)


def create_orders_idempotent(commands: DataFrame, customers: DataFrame, products: DataFrame, keys: DataFrame,
                             orders: DataFrame, items: DataFrame | None = None, movements: DataFrame | None = None,
                             ttl_hours: int = KEY_TTL_HOURS, actor: str = "order-service") -> CreationResult:
    """Creation with idempotency keys, stock reservation and tenant checks.

    First failure wins: INVALID_LINES; a live stored key (latest created_at)
    gives REPLAY with its order id when the hash matches, else 52001; 52002
    no active customer in the tenant; 52003 no lines; 52004 a product outside
    the tenant or short of stock; NEGATIVE_DISCOUNT; EXPIRED for a stored
    key that has expired.  A created request stores its key for
    ``ttl_hours``; a rejected one stores nothing and takes no stock.
    """
    requests = _facts(requests_of(commands, "CREATE"), customers, products, same_tenant=True)
    requests = requests.join(stored_key_records(requests, keys), "request_seq", "left").checkpoint(eager=True)
    pre_error = F.when(F.col("_invalid_lines"), "INVALID_LINES")
    mid_error = (
        F.when(~F.col("_customer_ok"), "52002")
        .when(F.col("_empty_lines"), "52003")
        .when(~F.col("_products_ok"), "52004")
    )
    neg = F.coalesce(F.col("discount_amount") < 0, F.lit(False))
    decisions = _decide_creation(requests, products, pre_error, mid_error, neg, keyed=True, stock_error="52004",
                                 ttl_hours=ttl_hours)
    # Decided once, then shared by every table the batch writes.
    decided = _assign_order_ids(decisions, orders).checkpoint(eager=True)
    return _creation_effects(decided, requests, products, items, movements, keyed=True, actor=actor,
                             ttl_hours=ttl_hours)


def reserve_stock(commands: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accept valid creation requests whose every line fits the stock left, in order.

    Returns ``(decisions, remaining)``: request_seq and accepted for every
    request without a validation error, and the stock left per product.
    """
    validated = validate_order_requests(commands, customers, products).filter(F.col("error_code").isNull())
    requests = requests_of(commands, "CREATE").join(validated.select("request_seq"), "request_seq", "left_semi") \
        .checkpoint(eager=True)
    decisions = _decide_creation(requests, products, F.lit(None).cast("string"), F.lit(None).cast("string"),
                                 F.lit(False), keyed=False, stock_error="SHORT", ttl_hours=KEY_TTL_HOURS)
    accepted = decisions.select("request_seq", (F.col("outcome") == CREATED).alias("accepted"))
    taken = request_lines(requests.join(accepted.filter("accepted"), "request_seq", "left_semi")).groupBy(
        "product_id").agg(F.sum("quantity").alias("_taken"))
    remaining = products.join(taken, "product_id", "left").select(
        "product_id", (F.col("stock_quantity") - F.coalesce(F.col("_taken"), F.lit(0))).cast("bigint")
        .alias("stock_remaining"))
    return accepted, remaining


def assign_order_ids(commands: DataFrame, orders: DataFrame) -> DataFrame:
    """Ascending order ids above the highest existing one, in request order."""
    new = commands.filter(F.col("command_type") == "CREATE").select("request_seq").distinct()
    top = _max_id(orders, "order_id")
    ranked = global_order(new, [("request_seq", False)])
    return ranked.select("request_seq", (F.lit(top) + F.col("_rn")).alias("order_id"))


# --------------------------------------------------------------------------
# Idempotency labels.

def resolve_idempotency(commands: DataFrame, keys: DataFrame, ttl_hours: int = KEY_TTL_HOURS) -> DataFrame:
    """Label each creation request NEW, REPLAY, CONFLICT or EXPIRED.

    Records are the stored keys plus every earlier request labelled NEW
    (each first request is assumed to succeed).  The record with the latest
    created_at decides.  Since a request is NEW only when its key has no
    record at all, the deciding record is the stored one when it exists,
    otherwise the key's first request in the batch: no sequential pass is
    needed.
    """
    requests = requests_of(commands, "CREATE").select(
        "request_seq", "tenant_id", "idempotency_key", "request_hash", "requested_at")
    stored = latest_key_records(keys)
    first = (
        requests.filter(F.col("idempotency_key").isNotNull())
        .groupBy("tenant_id", "idempotency_key")
        .agg(F.min_by(F.struct("request_seq", "requested_at", "request_hash"), "request_seq").alias("_first"))
    )
    j = requests.join(stored, ["tenant_id", "idempotency_key"], "left").join(
        first, ["tenant_id", "idempotency_key"], "left")
    is_first = F.col("_first.request_seq") == F.col("request_seq")
    has_stored = F.col("_t_created").isNotNull()
    expires = F.when(has_stored, F.col("_t_expires")).otherwise(
        F.timestamp_add("HOUR", F.lit(ttl_hours), F.col("_first.requested_at")))
    rec_hash = F.when(has_stored, F.col("_t_hash")).otherwise(F.col("_first.request_hash"))
    label = (
        F.when(F.col("idempotency_key").isNull(), "NEW")
        .when(~has_stored & is_first, "NEW")
        .when(expires > F.col("requested_at"),
              F.when(F.coalesce(rec_hash == F.col("request_hash"), F.lit(False)), "REPLAY").otherwise("CONFLICT"))
        .otherwise("EXPIRED")
    )
    return j.select("request_seq", F.col("tenant_id").cast("bigint").alias("tenant_id"), "idempotency_key",
                    label.alias("label"))


# --------------------------------------------------------------------------
# Payments.

PAYMENT_FOLD_OUTPUT = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("paid_after", MONEY),
    T.StructField("status_after", T.StringType()),
])


def _fold_payments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Payments one by one per order; rows arrive sorted by (order_id, request_seq)."""
    order = object()
    paid = status = None
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if r.order_id != order or pd.isna(r.order_id):
                order, paid, status = r.order_id, r.paid_before, r.status_before
            seq = int(r.request_seq)
            if not r.order_found:
                out.append((seq, REJECTED, "50010", None, None))
                continue
            due = r.due
            if r.status_before == "CANCELLED" or due is None or (isinstance(due, float) and pd.isna(due)):
                error = "50010"
            elif r.amount is None or r.amount <= 0 or paid + r.amount > due:
                error = "50011"
            elif r.method not in PAYMENT_METHODS:
                error = "INVALID_METHOD"
            else:
                error = None
                paid = paid + r.amount
                if paid == due:
                    status = "PAID"
            out.append((seq, ACCEPTED if error is None else REJECTED, error, paid, status))
        yield pd.DataFrame(out, columns=[f.name for f in PAYMENT_FOLD_OUTPUT.fields])


@dataclass
class PaymentResult:
    decisions: DataFrame
    payments: DataFrame
    orders: DataFrame
    # Every payment that settled its order, also one that was PAID before; ``history`` leaves those out.
    settlements: DataFrame
    history: DataFrame


def register_payments(commands: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame,
                      actor: str = "payment-service") -> PaymentResult:
    """Apply payment attempts in request order per order.

    First failure wins: 50010 order missing, CANCELLED or without lines;
    50011 amount not positive or more than the amount still due;
    INVALID_METHOD.  An accepted payment that makes the payments equal the
    due amount exactly marks the order PAID (a SHIPPED one too); a rejected
    attempt changes nothing.  Attempts stream through the fold sorted by order, so a
    busy order is never collected into memory.
    """
    attempts = requests_of(commands, "PAY").select(
        "request_seq", "requested_at", "order_id", "amount", "method", "external_reference")
    # Only the orders this batch pays: their lines and payments, not all of them.
    paid_orders = attempts.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    due = lines_per_order(lines_of(items, paid_orders)).select("order_id", "gross")
    paid = lines_of(payments, paid_orders).dropDuplicates(["payment_id"]).groupBy("order_id").agg(
        F.sum("amount").alias("_p"))
    state = lines_of(orders, paid_orders).select(
        "order_id", F.col("status").alias("_status"), "discount_amount").join(
        due, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id", "_status", F.lit(True).alias("_exists"),
        (F.col("gross") - F.col("discount_amount")).cast(MONEY).alias("_due"),
        F.coalesce(F.col("_p"), F.lit(0)).cast(MONEY).alias("_paid"))
    rows = attempts.join(state, "order_id", "left").withColumn("_exists", F.coalesce("_exists", F.lit(False)))
    n = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    decided = (
        rows.repartition(n, "order_id").sortWithinPartitions("order_id", "request_seq")
        .select("request_seq", "order_id", "amount", "method", F.col("_exists").alias("order_found"),
                F.col("_status").alias("status_before"), F.col("_due").alias("due"),
                F.col("_paid").alias("paid_before"))
        .mapInPandas(_fold_payments, PAYMENT_FOLD_OUTPUT)
    )
    decisions = attempts.select("request_seq", "order_id").join(decided, "request_seq").select(
        "request_seq", "order_id", "outcome", "error_code", "paid_after", "status_after").checkpoint(eager=True)
    accepted = attempts.join(decisions.filter(F.col("outcome") == ACCEPTED).select("request_seq"), "request_seq")
    top_pay = _max_id(payments, "payment_id")
    new_payments = accepted.select(
        (F.lit(top_pay) + F.col("request_seq")).alias("payment_id"), "order_id",
        F.col("requested_at").alias("paid_at"), "amount", "method", "external_reference")
    final_status = decisions.filter(F.col("status_after").isNotNull()).groupBy("order_id").agg(
        F.max_by("status_after", "request_seq").alias("status_after"))
    new_orders = orders.join(final_status, "order_id", "left").withColumn(
        "status", F.coalesce(F.col("status_after"), F.col("status"))).drop("status_after")
    settled = decisions.filter(F.col("outcome") == ACCEPTED).join(state, "order_id").filter("paid_after = _due")
    settlements = settled.join(attempts.select("request_seq", "requested_at"), "request_seq").select(
        stable_uuid("history-paid", "request_seq").alias("history_id"), "request_seq", "order_id",
        F.col("_status").alias("from_status"), F.lit("PAID").alias("to_status"),
        F.col("requested_at").alias("changed_at"), F.lit(actor).alias("changed_by"),
        stable_uuid("order-paid", "request_seq").alias("correlation_id"), F.lit(None).cast("string").alias("reason"))
    return PaymentResult(decisions=decisions, payments=new_payments, orders=new_orders, settlements=settlements,
                         history=settlements.filter(~F.col("from_status").eqNullSafe("PAID")))


# --------------------------------------------------------------------------
# Cancellation.

@dataclass
class CancelResult:
    decisions: DataFrame
    orders: DataFrame
    movements: DataFrame
    products: DataFrame
    history: DataFrame
    outbox: DataFrame


def cancel_orders(commands: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                  movements: DataFrame | None = None, actor: str = "order-service") -> CancelResult:
    """Cancel eligible orders, return their stock, emit history and events.

    52010: order missing or in another tenant; 52011: SHIPPED or CANCELLED,
    including by an earlier request of the batch.  Only the first eligible
    request per order can cancel it, so this needs no sequential pass: a
    grouped minimum finds it.  Paid orders are cancelled without refund.
    """
    reqs = requests_of(commands, "CANCEL").select(
        "request_seq", "requested_at", F.col("tenant_id").cast("bigint").alias("tenant_id"), "order_id", "reason")
    state = orders.select("order_id", F.col("status").alias("_status"),
                          tenant_or_default("tenant_id").alias("_o_tenant"))
    j = reqs.join(state, "order_id", "left")
    found = F.coalesce(F.col("_o_tenant") == F.col("tenant_id"), F.lit(False))
    eligible = found & ~F.col("_status").isin("SHIPPED", "CANCELLED")
    first = j.filter(eligible).groupBy("order_id").agg(F.min("request_seq").alias("_first"))
    j = j.join(first, "order_id", "left")
    wins = eligible & (F.col("request_seq") == F.col("_first"))
    decisions = j.select(
        "request_seq", "order_id",
        F.when(wins, CANCELLED).otherwise(REJECTED).alias("outcome"),
        F.when(~found, "52010").when(~wins, "52011").alias("error_code"),
        F.when(wins, F.col("_status")).alias("from_status"))
    done = j.filter(wins).select("request_seq", "requested_at", "tenant_id", "order_id", "reason", "_status")
    lines = distinct_lines(lines_of(items, done)).join(done, "order_id")
    top_move = _max_id(movements, "movement_id")
    returned = lines.select(
        (F.lit(top_move) + F.col("order_item_id")).alias("movement_id"), "product_id", "order_id",
        F.lit("IN").alias("movement_type"), "quantity", F.col("requested_at").alias("occurred_at"),
        F.concat(F.lit(CANCELLATION_PREFIX), F.coalesce(F.col("reason"), F.lit(""))).alias("reason"))
    back = lines.groupBy("product_id").agg(F.sum("quantity").alias("_back"))
    new_products = products.join(back, "product_id", "left").withColumn(
        "stock_quantity", (F.col("stock_quantity") + F.coalesce(F.col("_back"), F.lit(0))).cast("int")).drop("_back")
    new_orders = orders.join(done.select("order_id", F.lit(True).alias("_c")), "order_id", "left").withColumn(
        "status", F.when(F.col("_c"), F.lit(CANCELLED)).otherwise(F.col("status"))).drop("_c")
    correlation = stable_uuid("order-cancelled", "request_seq")
    history = done.select(
        stable_uuid("history-cancelled", "request_seq").alias("history_id"), "request_seq", "order_id",
        F.col("_status").alias("from_status"), F.lit(CANCELLED).alias("to_status"),
        F.col("requested_at").alias("changed_at"), F.lit(actor).alias("changed_by"),
        correlation.alias("correlation_id"), "reason")
    events = done.select(
        "order_id", "tenant_id", F.lit(None).cast("bigint").alias("customer_id"), "reason",
        F.lit("OrderCancelled").alias("event_type"), F.col("requested_at").alias("occurred_at"),
        correlation.alias("correlation_id"))
    return CancelResult(decisions=decisions, orders=new_orders, movements=returned, products=new_products,
                        history=history, outbox=build_outbox_events(events))


# --------------------------------------------------------------------------
# Events and history.

def build_outbox_events(changes: DataFrame) -> DataFrame:
    """One integration event with a JSON payload per order change.

    ``changes`` has order_id, tenant_id, customer_id, reason, event_type
    ('OrderCreated' or 'OrderCancelled'), occurred_at and correlation_id.
    OrderCreated carries orderId, tenantId, customerId, correlationId;
    OrderCancelled carries orderId, tenantId, reason, correlationId.  NULL
    fields are omitted.
    """
    created = F.to_json(F.struct(
        F.col("order_id").alias("orderId"), F.col("tenant_id").alias("tenantId"),
        F.col("customer_id").alias("customerId"), F.col("correlation_id").alias("correlationId")))
    cancelled = F.to_json(F.struct(
        F.col("order_id").alias("orderId"), F.col("tenant_id").alias("tenantId"),
        F.col("reason").alias("reason"), F.col("correlation_id").alias("correlationId")))
    return changes.select(
        stable_uuid("event", "event_type", "order_id", "correlation_id").alias("event_id"),
        F.col("tenant_id").cast("bigint").alias("tenant_id"),
        F.lit("Order").alias("aggregate_type"),
        F.col("order_id").cast("string").alias("aggregate_id"),
        "event_type",
        F.when(F.col("event_type") == "OrderCancelled", cancelled).otherwise(created).alias("payload"),
        "occurred_at",
        F.lit(None).cast("timestamp_ntz").alias("processed_at"),
        F.lit(0).alias("retry_count"),
        F.lit(None).cast("string").alias("last_error"),
    )


def status_transitions(*histories: DataFrame) -> DataFrame:
    """Status history rows of several lifecycle jobs, as one table."""
    out = histories[0]
    for h in histories[1:]:
        out = out.unionByName(h)
    return out


def claim_outbox_batch(outbox: DataFrame, batch_size: int = 100, max_tries: int = 10) -> tuple[DataFrame, DataFrame]:
    """Claim the oldest unprocessed events with fewer than ``max_tries`` tries.

    Returns ``(claimed, outbox_after)``.  Candidates are ordered by
    occurred_at then event_id; the top ``batch_size`` is a distributed top-k
    (each task keeps its best ``batch_size``), and the claimed ids -- at most
    ``batch_size`` rows -- are broadcast back to raise their retry count.
    """
    events = outbox.dropDuplicates(["event_id"])
    pending = F.col("processed_at").isNull() & (F.col("retry_count") < max_tries)
    candidates = outbox.filter(pending).dropDuplicates(["event_id"])
    claimed = candidates.orderBy("occurred_at", "event_id").limit(batch_size).select(
        "event_id", F.col("tenant_id").cast("bigint").alias("tenant_id"), "event_type", "aggregate_type",
        "aggregate_id", "payload", (F.col("retry_count") + 1).alias("retry_count"))
    ids = claimed.select("event_id", F.lit(True).alias("_claimed"))
    after = events.join(F.broadcast(ids), "event_id", "left").withColumn(
        "retry_count", F.when(F.col("_claimed"), F.col("retry_count") + 1).otherwise(F.col("retry_count"))
    ).drop("_claimed")
    return claimed, after


def expired_keys(keys: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Stored keys expired at ``as_of`` (a key lives while expires_at > as_of), and the kept rest."""
    expired = F.col("expires_at") <= F.lit(as_of)
    return keys.filter(expired), keys.filter(~expired)
