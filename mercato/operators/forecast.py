"""Daily demand per product learned from the movement log.

The forecast is an exponentially weighted average of daily OUT quantity,
computed as one aggregate over the movements (days without movements weigh
in as zeros through the closed-form weight total, so no per-day fill is
needed).  The half-life is chosen on a held-out horizon: each candidate is
fitted on the history before the horizon and scored by absolute error
against the demand that followed; the flat 30-day average of the stock cover
report is one of the candidates, so the chosen model never scores worse
than it on that horizon.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import ratio

FLAT = 0.0  # half-life 0 stands for the flat average over the last 30 days
CANDIDATE_HALF_LIVES = (FLAT, 7.0, 14.0, 28.0, 56.0)


def daily_out_demand(movements: DataFrame, end: dt.datetime) -> DataFrame:
    """OUT quantity per product and day over all distinct movements before ``end``."""
    return (
        movements.filter((F.col("movement_type") == "OUT") & (F.col("occurred_at") < F.lit(end)))
        .dropDuplicates(["movement_id"])
        .groupBy("product_id", F.to_date("occurred_at").alias("day"))
        .agg(F.sum("quantity").alias("quantity"))
    )


def weighted_forecast(daily: DataFrame, end: dt.datetime, half_life: float) -> DataFrame:
    """product_id, forecast: weighted average daily demand over all days before ``end``, or the last 30 if flat.

    Days before the first movement weigh in as days without demand.
    """
    total = 30.0 if half_life == FLAT else 1 / (1 - 0.5 ** (1 / half_life))
    age = F.datediff(F.lit(end.date()), F.col("day")) - 1
    weight = F.lit(1.0) if half_life == FLAT else F.pow(F.lit(0.5), age / F.lit(half_life))
    return (
        daily.filter((age >= 0) & (age < 30) if half_life == FLAT else age >= 0)
        .groupBy("product_id").agg((F.sum(weight * F.col("quantity")) / F.lit(total)).alias("forecast"))
    )


def choose_half_life(movements: DataFrame, as_of: dt.datetime, horizon_days: int = 30,
                     candidates: Sequence[float] = CANDIDATE_HALF_LIVES) -> tuple[float, dict[float, float]]:
    """Pick the half-life with the lowest absolute error on the last ``horizon_days`` before ``as_of``."""
    cut = as_of - dt.timedelta(days=horizon_days)
    daily = daily_out_demand(movements, as_of).cache()
    actual = daily.filter(F.col("day") >= F.lit(cut.date())).groupBy("product_id").agg(
        (F.sum("quantity") / F.lit(float(horizon_days))).alias("actual"))
    scored = None
    for h in candidates:
        pred = weighted_forecast(daily, cut, h).join(actual, "product_id", "full_outer").select(
            F.lit(h).alias("half_life"),
            F.abs(F.coalesce("forecast", F.lit(0.0)) - F.coalesce("actual", F.lit(0.0))).alias("error"))
        scored = pred if scored is None else scored.unionByName(pred)
    # One row per candidate: a handful of numbers reach the driver.
    errors = {r.half_life: r.error for r in scored.groupBy("half_life").agg(F.sum("error").alias("error")).collect()}
    daily.unpersist()
    errors = {h: errors.get(h, 0.0) or 0.0 for h in candidates}
    best = min(candidates, key=lambda h: (errors[h], h))
    return best, errors


def forecast_product_demand(products: DataFrame, movements: DataFrame, as_of: dt.datetime,
                            horizon_days: int = 30) -> DataFrame:
    """Per product: flat 30-day demand, learned daily demand, and cover and health from the latter."""
    best, _ = choose_half_life(movements, as_of, horizon_days)
    daily = daily_out_demand(movements, as_of)
    learned = weighted_forecast(daily, as_of, best)
    flat = weighted_forecast(daily, as_of, FLAT).withColumnRenamed("forecast", "flat")
    f = F.coalesce(F.col("forecast"), F.lit(0.0))
    stock = F.col("stock_quantity")
    return (
        products.select("product_id", "sku", "stock_quantity").join(learned, "product_id", "left")
        .join(flat, "product_id", "left")
        .select(
            "product_id", "sku", "stock_quantity",
            F.coalesce(F.col("flat"), F.lit(0.0)).alias("avg_daily_demand"),
            f.alias("forecast_daily_demand"),
            F.lit(best).alias("half_life_days"),
            F.when(f > 0, ratio(stock, f)).alias("days_of_cover"),
            F.when(f <= 0, "NO_DEMAND").when(stock < 7 * f, "CRITICAL").when(stock < 21 * f, "REORDER")
            .otherwise("HEALTHY").alias("inventory_health"),
        )
    )
