"""The SQL forms (scalar and table functions, LATERAL) agree with the DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from vendora.functions.sql import register_functions, register_order_lines
from vendora.plans import joins, selections
from vendora.sources.store import Store


def test_lateral_table_function_matches_the_line_table(spark, odd_dir):
    register_order_lines(Store(spark, odd_dir))
    via_sql = spark.sql("""
        SELECT o.order_id, l.item_id, l.product_name, l.category, l.quantity, l.unit_price,
               l.subtotal
        FROM store_orders o, LATERAL order_lines(o.order_id) l
        WHERE o.order_date BETWEEN DATE'2025-12-01' AND DATE'2025-12-31'
    """)
    via_frames = joins.order_lines_apply(spark, odd_dir).drop("share_pct")
    assert via_sql.count() == via_frames.count() > 0
    assert via_sql.exceptAll(via_frames).count() == 0


def test_scalar_functions_match_the_column_builders(spark, odd_dir):
    register_functions(spark)
    Store(spark, odd_dir).orders.createOrReplaceTempView("orders_for_bands")
    via_sql = spark.sql("""
        SELECT order_id, total, ticket_band(total) AS band,
               discount_price(total, 5) AS discounted FROM orders_for_bands
    """)
    via_frames = selections.ticket_bands(spark, odd_dir)
    assert via_sql.exceptAll(via_frames).count() == 0
    assert via_sql.where(F.col("band").isNull()).count() == 0
