"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from mercato.functions.columns import (
    MONEY,
    RECOGNIZED_STATUSES,
    email_key,
    is_json_document,
    is_recognized,
    line_total,
    money,
    month_start,
    months_between_starts,
    ratio,
    tenant_or_default,
)
