"""Small hand-made raw tables for boundary cases.

The ids, cities and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tradelens.schemas import RAW_SCHEMAS, RAW_TABLES


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def write_raw(spark, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows (missing tables empty) as raw Parquet tables; returns the root."""
    root = tempfile.mkdtemp(prefix="tradelens-raw-")
    for name in RAW_TABLES:
        df = spark.createDataFrame(tables.get(name, []), RAW_SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def boundary_tables() -> dict[str, list[tuple]]:
    """Orders o1..o6 of three made-up people covering the boundary cases."""
    return {
        "shop_orders": [
            # o1: two items, two payments, reviews scoring 2 and 5.
            ("o1", "c1", " Delivered ", ts("2022-03-01 10:00:00"), ts("2022-03-01 11:00:00"),
             ts("2022-03-02 10:00:00"), ts("2022-03-05 10:00:00"), ts("2022-03-05 00:00:00")),
            # o2: sole line priced 0 with freight 5; delivered 3 days + 1 s late.
            ("o2", "c2", "delivered", ts("2022-03-20 23:59:59"), None, None,
             ts("2022-04-04 00:00:01"), ts("2022-04-01 00:00:00")),
            # o3: same person as o1 (another customer_id), delivered exactly 3 days late.
            ("o3", "c3", "delivered", ts("2022-04-10 08:00:00"), None, None,
             ts("2022-04-23 00:00:00"), ts("2022-04-20 00:00:00")),
            # o4: newest order, cancelled - still the recency anchor.
            ("o4", "c4", "canceled", ts("2022-06-30 12:00:00"), None, None, None, ts("2022-07-10 00:00:00")),
            # o5: no purchase time; o6: customer without a record.
            ("o5", "c5", "shipped", None, None, None, None, ts("2022-05-01 00:00:00")),
            ("o6", "c9", "delivered", ts("2022-03-15 09:00:00"), None, None, ts("2022-03-25 00:00:00"),
             ts("2022-03-25 00:00:00")),
        ],
        "customers": [
            ("c1", "u1", 1000, " São  Paulo ", "sp "),
            ("c1", "u1", 1000, " São  Paulo ", "sp "),  # exact repeat
            ("c2", "u2", 2000, "RIO", "RJ"),
            ("c3", "u1", 1000, "sao paulo", "SP"),
            ("c4", "u3", 3000, "Recife", "PE"),
            ("c5", "u3", 3000, "Recife", "PE"),
        ],
        "order_items": [
            ("o1", 1, "pA", "s1", ts("2022-03-03 00:00:00"), 60.0, 10.0),
            ("o1", 2, "pB", "s2", ts("2022-03-03 00:00:00"), 30.0, 0.0),
            ("o1", 2, "pB", "s2", ts("2022-03-03 00:00:00"), 30.0, 0.0),  # exact repeat
            ("o2", 1, "pC", "s1", ts("2022-03-22 00:00:00"), 0.0, 5.0),
            ("o3", 1, "pA", "s1", ts("2022-04-12 00:00:00"), 50.0, -1.0),
            ("o3", 2, "pA", "s1", ts("2022-04-12 00:00:00"), 50.0, 2.0),
            ("o4", 1, "pA", "s2", ts("2022-07-01 00:00:00"), 40.0, 5.0),
            ("o4", 2, "pB", "s2", ts("2022-07-01 00:00:00"), 20.0, 5.0),
            ("o4", 3, "pD", "s2", ts("2022-07-01 00:00:00"), 20.0, 5.0),
        ],
        "order_payments": [
            ("o1", 1, "voucher", 1, 10.0),
            ("o1", 2, "credit_card", 3, 90.0),
            ("o1", 2, "credit_card", 3, 90.0),  # exact repeat
            ("o2", 1, "boleto", 1, 5.0),
            ("o3", 1, "credit_card", 0, 0.0),
        ],
        "order_reviews": [
            ("r1", "o1", 2, None, "Ruim", "2022-03-06 00:00:00", "2022-03-07 10:00:00"),
            ("r2", "o1", 5, "Top", "  Muito\n\tbom  ", "2022-03-08 00:00:00", "2022-03-08 12:00:00"),
            ("r3", "o2", 0, None, None, "2022-04-05 00:00:00", "2022-04-06 00:00:00"),
            ("r4", "o3", 3, None, "   ", "N/A", None),
            ("r4", "o3", 4, None, "ok", "2022-04-24 00:00:00", "2022-04-25 00:00:00"),
            ("r5", "o6", 6, None, None, "2022-03-26 00:00:00", "bad date"),
        ],
        "products": [
            ("pA", "cama", 10.0, 100.0, 1.0, 500.0, 10.0, 10.0, 10.0),
            ("pB", "mesa", 12.0, 120.0, None, 0.0, 20.0, 0.0, 20.0),
            ("pC", None, None, None, None, 300.0, None, 5.0, 5.0),
            ("pD", "novo", 8.0, 80.0, 2.0, 700.0, 30.0, 30.0, 30.0),
        ],
        "sellers": [("s1", 1000, "São Paulo", "SP"), ("s2", 2000, "Rio", "RJ")],
        "geolocation": [
            (1000, -23.0, -46.0, "São Paulo", "SP"),
            (1000, -23.0, -46.0, "são paulo ", "sp"),  # same point after normalising
            (1000, -25.0, -48.0, "Guarulhos", "SP"),
            (2000, -22.0, -43.0, "Rio", "RJ"),
        ],
        "category_translation": [("cama", "bed"), ("cama", "bed"), ("mesa", "table")],
    }
