"""Declared schemas of the shop's tables.

Each table has one explicit ``StructType``; nothing is inferred.  Money is
``decimal(19,4)``, times are ``timestamp_ntz`` in UTC, ids are ``bigint``.
Alongside the types, each table carries its column defaults, required
columns and text length limits, which the loaders and quality checks use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()

LINE_STRUCT = T.StructType([T.StructField("product_id", LONG), T.StructField("quantity", INT)])

# Sentinel default meaning "the time the row was loaded" (the job's as_of).
NOW = object()


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    optional: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.optional]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TABLES: dict[str, TableSpec] = {
    "tenant": TableSpec(
        "tenant",
        _schema(("tenant_id", LONG), ("tenant_key", STR), ("legal_name", STR), ("plan_code", STR),
                ("created_at", TS), ("is_active", BOOL)),
        max_length={"legal_name": 160, "plan_code": 20},
        defaults={"created_at": NOW, "is_active": True},
    ),
    "category": TableSpec(
        "category",
        _schema(("category_id", LONG), ("name", STR)),
        max_length={"name": 100},
    ),
    "shopper": TableSpec(
        "shopper",
        _schema(("customer_id", LONG), ("full_name", STR), ("email", STR), ("document_number", STR),
                ("created_at", TS), ("is_active", BOOL), ("tenant_id", LONG)),
        optional=("document_number",),
        max_length={"full_name": 150, "email": 254, "document_number": 20},
        defaults={"created_at": NOW, "is_active": True},
    ),
    "product": TableSpec(
        "product",
        _schema(("product_id", LONG), ("category_id", LONG), ("sku", STR), ("name", STR),
                ("unit_price", MONEY), ("stock_quantity", INT), ("reorder_level", INT), ("tenant_id", LONG)),
        max_length={"sku": 40, "name": 160},
        defaults={"stock_quantity": 0, "reorder_level": 5},
    ),
    "product_price_history": TableSpec(
        "product_price_history",
        _schema(("price_history_id", LONG), ("product_id", LONG), ("price", MONEY),
                ("valid_from", TS), ("valid_to", TS)),
        optional=("valid_to",),
    ),
    "sales_order": TableSpec(
        "sales_order",
        _schema(("order_id", LONG), ("customer_id", LONG), ("order_date", TS), ("status", STR),
                ("discount_amount", MONEY), ("notes", STR), ("tenant_id", LONG)),
        optional=("notes",),
        max_length={"status": 20, "notes": 500},
        defaults={"order_date": NOW, "status": "PENDING", "discount_amount": 0},
    ),
    "order_item": TableSpec(
        "order_item",
        _schema(("order_item_id", LONG), ("order_id", LONG), ("product_id", LONG), ("quantity", INT),
                ("unit_price", MONEY)),
    ),
    "payment": TableSpec(
        "payment",
        _schema(("payment_id", LONG), ("order_id", LONG), ("paid_at", TS), ("amount", MONEY),
                ("method", STR), ("external_reference", STR)),
        optional=("external_reference",),
        max_length={"method": 20, "external_reference": 100},
        defaults={"paid_at": NOW},
    ),
    "stock_movement": TableSpec(
        "stock_movement",
        _schema(("movement_id", LONG), ("product_id", LONG), ("order_id", LONG), ("movement_type", STR),
                ("quantity", INT), ("occurred_at", TS), ("reason", STR)),
        optional=("order_id", "reason"),
        max_length={"movement_type": 10, "reason": 200},
        defaults={"occurred_at": NOW},
    ),
    "order_command": TableSpec(
        "order_command",
        _schema(("request_seq", LONG), ("requested_at", TS), ("command_type", STR), ("tenant_id", LONG),
                ("customer_id", LONG), ("lines", T.ArrayType(LINE_STRUCT)), ("discount_amount", MONEY),
                ("idempotency_key", STR), ("request_hash", T.BinaryType()), ("order_id", LONG),
                ("amount", MONEY), ("method", STR), ("external_reference", STR), ("reason", STR)),
        optional=("customer_id", "lines", "discount_amount", "idempotency_key", "request_hash",
                  "order_id", "amount", "method", "external_reference", "reason"),
    ),
    "idempotency_key": TableSpec(
        "idempotency_key",
        _schema(("idempotency_key", STR), ("tenant_id", LONG), ("operation", STR), ("resource_id", STR),
                ("request_hash", T.BinaryType()), ("created_at", TS), ("expires_at", TS)),
        optional=("resource_id",),
        max_length={"operation": 80, "resource_id": 100},
        defaults={"created_at": NOW},
    ),
    "outbox_event": TableSpec(
        "outbox_event",
        _schema(("event_id", STR), ("tenant_id", LONG), ("aggregate_type", STR), ("aggregate_id", STR),
                ("event_type", STR), ("payload", STR), ("occurred_at", TS), ("processed_at", TS),
                ("retry_count", INT), ("last_error", STR)),
        optional=("processed_at", "last_error"),
        max_length={"aggregate_type": 60, "aggregate_id": 100, "event_type": 120, "last_error": 1000},
        defaults={"occurred_at": NOW, "retry_count": 0},
    ),
}

# Tables the lifecycle and snapshot jobs produce.
ORDER_STATUS_HISTORY = _schema(
    ("history_id", STR), ("order_id", LONG), ("from_status", STR), ("to_status", STR), ("changed_at", TS),
    ("changed_by", STR), ("correlation_id", STR), ("reason", STR))

CHANGE_EVENT = _schema(
    ("entity_name", STR), ("entity_id", STR), ("tenant_id", LONG), ("action_type", STR), ("changed_at", TS),
    ("changed_by", STR), ("correlation_id", STR), ("before_json", STR), ("after_json", STR))

DAILY_SALES_SNAPSHOT = _schema(
    ("snapshot_date", T.DateType()), ("tenant_id", LONG), ("gross_revenue", MONEY), ("discount_amount", MONEY),
    ("net_revenue", MONEY), ("orders", LONG), ("customers", LONG), ("units", LONG), ("loaded_at", TS))
