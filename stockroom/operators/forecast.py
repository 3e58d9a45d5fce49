"""Demand of the next 30 days, learned from the stock ledger."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import clock
from stockroom.sources import tables
from stockroom.sources.sinks import RunFolder

#: Days of a period, and earlier periods that a forecast looks at.
DAYS, PERIODS = 30, 12
#: Fits of the line; each after the first gives less weight to products far off the line before.
FITS = 2


def _units(first: int) -> list[Column]:
    """What a period's units are learned from: those of the period before it, and the mean of PERIODS
    with its square root, as slow products sell less steadily.

    ``first`` is the number of the period before; period 1 ends at the clock.
    """
    mean = sum(F.col(f"_p{k}") for k in range(first, first + PERIODS)) / PERIODS
    return [F.lit(1.0), F.col(f"_p{first}").cast("double"), F.sqrt(mean), mean.cast("double")]


def demand_forecast(spark: SparkSession, data_dir: str, *, as_of="2025-06-01 00:00:00") -> DataFrame:
    """Forecast the units of each active product that go out in the 30 days from ``as_of``.

    A weighted least-squares line tells a period's units from those of the periods before it.  It is
    fitted to the last whole period of all products, by sums over them, and then moved on by one
    period.  Busy products, and those whose last period was unlike the ones before, count less,
    so that they don't decide for all others.
    ``actual_units`` shows what did go out, where it is known; the forecast doesn't use it.
    """
    t = tables(spark, data_dir)
    now = clock.ts(clock.parse_as_of(as_of))
    # Period 0 starts at the clock, period 1 ends there.
    seconds = F.unix_timestamp(now.cast("timestamp")) - F.unix_timestamp(F.col("created_at").cast("timestamp"))
    period = F.ceil(seconds / (DAYS * 86_400)).cast("int")
    out = t.scoped("inventory_movements", where=(F.col("movement_type") == "salida") & F.col("created_at").isNotNull())
    units = out.groupBy("tenant_code", "product_id").agg(*(
        F.sum(F.when(period == k, F.abs(F.col("quantity").cast("bigint")))).alias(f"_p{k}") for k in range(PERIODS + 2)))
    products = t.scoped("products", where=F.col("active")).select("tenant_code", F.col("id").alias("product_id"))
    units = products.join(units, ["tenant_code", "product_id"], "left").fillna(0)

    units = RunFolder(spark, "demand_forecast").write(units, "periods", partition_by=())
    x, y = _units(2), F.col("_p1")
    weight, n = 1 / (1 + x[-1]), len(x)
    for _ in range(FITS):
        sums = units.agg(*(F.coalesce(F.sum(weight * a * b), F.lit(0.0)) for a in x for b in (*x, y))).first()
        sums = np.array(sums, float).reshape(n, n + 1)
        line = np.linalg.lstsq(sums[:, :n], sums[:, n], rcond=None)[0]
        off = F.abs(sum(F.lit(float(c)) * a for c, a in zip(line, x)) - y)
        weight = 1 / F.greatest(off, F.lit(1.0))
    forecast = sum(F.lit(float(c)) * a for c, a in zip(line, _units(1)))
    return units.select("tenant_code", "product_id", F.col("_p1").alias("units_before"), F.col("_p0").alias("actual_units"),
                        F.greatest(forecast, F.lit(0.0)).alias("forecast"))
