"""Demand forecasts: a level and twelve seasonal offsets per product, updated month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..operators.keys import tasks_for
from ..sources.store import Store, conform

LEVEL_RATE, SEASON_RATE = 0.2, 0.1


def forecast_months(units: str, months: int, level_rate: float, season_rate: float) -> str:
    """SQL for the forecasts of months 13 to ``months + 1`` from an array of monthly units.

    The first year gives the start; after each month its error corrects the level and
    that month's season, so a forecast only knows earlier months.
    """
    year = f"slice({units}, 1, 12)"
    mean = f"aggregate({year}, 0L, (a, u) -> a + u) / 12.0D"
    season = "element_at(s.season, CAST((t - 1) % 12 + 1 AS INT))"
    error = f"(coalesce(get({units}, t - 1), 0L) - (s.level + {season}))"
    return f"""aggregate(sequence(13, {months + 1}),
        named_struct('level', {mean}, 'season', transform({year}, u -> u - {mean}),
                     'forecasts', CAST(array() AS ARRAY<DOUBLE>)),
        (s, t) -> named_struct(
            'level', s.level + {level_rate}D * {error},
            'season', transform(s.season, (x, i) -> if(i = (t - 1) % 12, x + {season_rate}D * {error}, x)),
            'forecasts', concat(s.forecasts, array(s.level + {season}))),
        s -> s.forecasts)"""


def forecast_product_demand(spark: SparkSession, store_dir: str, first="2023-01-01", months: int = 36) -> DataFrame:
    """Units of every product and month after the first year, with what was forecast for it.

    The last row of a product is the month to come, without units.  Lines are summed per
    product and month before anything else, so a product's history has one number per
    month, however often it sells.
    """
    store, start = Store(spark, store_dir), as_date(first)
    tasks = tasks_for(store.items)
    orders = store.orders.where("status <> 'cancelled'").select("order_id", "order_date").repartition(tasks, "order_id")
    nth = ((F.year("order_date") - start.year) * 12 + F.month("order_date") - start.month + 1).alias("t")
    monthly = (store.items.select("order_id", "product_id", "quantity").repartition(tasks, "order_id")
               .join(orders, "order_id")
               .groupBy("product_id", nth).agg(F.sum("quantity").alias("units")))
    history = monthly.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("t", "units"))).alias("by_month")).select(
        "product_id", F.transform(F.sequence(F.lit(1), F.lit(months)), lambda t: F.coalesce(
            F.element_at("by_month", t), F.lit(0).cast("long"))).alias("units"))
    forecasts = F.expr(forecast_months("units", months, LEVEL_RATE, SEASON_RATE))
    rows = history.select("product_id", "units", F.posexplode(forecasts).alias("nth", "forecast"))
    month = F.date_format(F.add_months(F.lit(dt.date(start.year + 1, start.month, 1)), F.col("nth")), "yyyy-MM")
    return conform(rows.select("product_id", month.alias("month"), F.get("units", F.col("nth") + 12).alias("units"),
                               F.round("forecast", 9).alias("forecast")),
                   "product_id bigint, month string, units bigint, forecast double")
