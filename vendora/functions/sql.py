"""SQL scalar functions for users who write Spark SQL.

They are SQL-bodied temporary functions, so they inline into the plan like
any built-in expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTIONS = {
    # Price less a percentage; unchanged when the percentage is outside 0..100 or NULL.
    "discount_price": """
        CREATE OR REPLACE TEMPORARY FUNCTION discount_price(v DECIMAL(10,2), pct INT)
        RETURNS DECIMAL(10,2)
        RETURN CASE WHEN pct BETWEEN 0 AND 100
                    THEN CAST(ROUND(v - v * pct / 100, 2) AS DECIMAL(10,2))
                    ELSE v END
    """,
    # Ticket-size label of an order total; NULL falls to the top band.
    "ticket_band": """
        CREATE OR REPLACE TEMPORARY FUNCTION ticket_band(v DECIMAL(10,2))
        RETURNS STRING
        RETURN CASE WHEN v < 100 THEN 'low' WHEN v < 500 THEN 'medium'
                    WHEN v < 2000 THEN 'high' ELSE 'premium' END
    """,
}


# Table function over the registered store views: the line table of one order.
ORDER_LINES = """
    CREATE OR REPLACE TEMPORARY FUNCTION order_lines(target BIGINT)
    RETURNS TABLE (item_id BIGINT, product_name STRING, category STRING, quantity INT,
                   unit_price DECIMAL(10,2), subtotal DECIMAL(21,2))
    RETURN SELECT i.item_id, p.name, c.name, i.quantity, i.unit_price,
                  i.quantity * i.unit_price
           FROM order_items i
           JOIN products p ON p.product_id = i.product_id
           LEFT JOIN categories c ON c.category_id = p.category_id
           WHERE i.order_id = target
"""


def register_functions(spark: SparkSession) -> list[str]:
    """Create the temporary SQL scalar functions on this session; returns their names."""
    for statement in FUNCTIONS.values():
        spark.sql(statement)
    return list(FUNCTIONS)


def register_store_views(store) -> list[str]:
    """Register every store table as a temporary view under its own name."""
    from ..sources.schemas import STORE_SCHEMAS

    for name in STORE_SCHEMAS:
        store.table(name).createOrReplaceTempView(name)
    return list(STORE_SCHEMAS)


def register_order_lines(store) -> str:
    """Register the store views and the ``order_lines(order_id)`` table function.

    Used with ``LATERAL``, e.g. ``FROM store_orders o, LATERAL order_lines(o.order_id) l``;
    the analyzer decorrelates the call into an equi-join on the order id.
    """
    register_store_views(store)
    store.spark.sql(ORDER_LINES)
    return "order_lines"
