"""Business definitions as Column expressions.

Keeping them here means every report uses the same meaning of "recognized
order", "line total" or "tenant of a legacy row".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)

# Order statuses whose revenue counts in every report, compared exactly.
RECOGNIZED_STATUSES = ("PAID", "SHIPPED")

# Tenant assigned to rows stored before the shop became multi-tenant.
DEFAULT_TENANT = 1


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_recognized(status: str | Column = "status") -> Column:
    """Status is exactly PAID or SHIPPED (case and blanks matter)."""
    return col(status).isin(*RECOGNIZED_STATUSES)


def tenant_or_default(c: str | Column = "tenant_id", default: int = DEFAULT_TENANT) -> Column:
    """A legacy row with no tenant belongs to the default tenant."""
    return F.coalesce(col(c).cast("bigint"), F.lit(default).cast("bigint"))


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def line_total(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Quantity times unit price, exact, as decimal(19,4)."""
    return (col(quantity).cast("decimal(10,0)") * col(unit_price)).cast(MONEY)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(col(ts)), "MM")


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Calendar months from ``earlier`` to ``later``: 12 x years + months."""
    return ((F.year(col(later)) - F.year(col(earlier))) * 12
            + F.month(col(later)) - F.month(col(earlier))).cast("int")


def email_key(c: str | Column = "email") -> Column:
    """Email compared lower-cased with trailing blanks removed."""
    return F.lower(F.regexp_replace(col(c), r" +$", ""))


def is_json_document(c: str | Column) -> Column:
    """Whole text, ignoring surrounding white space, is one JSON object or array.

    ``try_parse_json`` also accepts scalars, so the outer brackets are checked
    too.  The parser stops after the first document, so the text is parsed as
    the elements of a list, which must be one.  NULL text gives NULL (a rule on
    a NULL value passes).
    """
    text = F.regexp_replace(col(c), r"^\s+|\s+$", "")
    bracketed = (text.startswith("{") & text.endswith("}")) | (text.startswith("[") & text.endswith("]"))
    return F.when(col(c).isNull(), F.lit(None).cast("boolean")).otherwise(
        bracketed & F.coalesce(F.size(F.try_variant_get(
            F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")) == 1, F.lit(False))
    )


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0.

    Decimal division would shrink the scale of wide sums to six digits, so
    ratios are computed in double precision.
    """
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
