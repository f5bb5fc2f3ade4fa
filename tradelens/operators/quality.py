"""Profiling and data-quality audits of the raw tables and the fact table.

Each audit is one aggregate per table (``count_if`` per column or rule),
unpivoted to long form.  Distinct counts go through ``distinct`` then
``count`` so the de-duplication is a partitioned shuffle, never one task.
"""

from __future__ import annotations

from collections.abc import Container, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from tradelens.functions.quantiles import approx_quantile
from tradelens.schemas import RELATIONS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def semantic_group(name: str, dtype) -> str:
    lname = name.lower()
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)) or any(
        t in lname for t in ("timestamp", "_date", "_at")
    ):
        return "datetime"
    if isinstance(dtype, NumericType):
        return "numeric"
    if isinstance(dtype, StringType) and ("comment" in lname or "description" in lname):
        return "text"
    return "categorical"


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): type, semantic group, NULL count, rows and NULL ratio."""
    frames = []
    for table, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.lit(semantic_group(f.name, f.dataType)).alias("semantic_group"),
                    F.col(f"n{i}").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
        frames.append(
            counts.select(F.lit(table).alias("table_name"), "_rows", F.inline(entries)).select(
                "table_name",
                "column_name",
                "data_type",
                "semantic_group",
                "null_count",
                F.col("_rows").alias("row_count"),
                F.when(F.col("_rows") == 0, F.lit(0.0))
                .otherwise(F.col("null_count") / F.col("_rows"))
                .alias("null_ratio"),
            )
        )
    return _union(frames)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns, distinct rows, duplicate rows and NULL cells (one pass each)."""
    frames = []
    for table, df in tables.items():
        cols = [F.col(f"`{c}`") for c in df.columns]
        nulls = reduce(lambda a, b: a + b, [c.isNull().cast("long") for c in cols])
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), F.sum(nulls).alias("_nulls"))
        frames.append(
            grouped.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.coalesce(F.sum(F.col("_nulls")), F.lit(0)).cast("long").alias("null_cells"),
            ).select(
                F.lit(table).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).alias("column_count"),
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
                "null_cells",
            )
        )
    return _union(frames)


def _distinct_with_null(df: DataFrame, col: str) -> DataFrame:
    """One row: rows, distinct values (NULL counted as one value) and NULLs of a column."""
    per_value = df.groupBy(F.col(f"`{col}`").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
    )


def key_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for table, df in tables.items():
        for col in df.columns:
            if not (col.endswith("_id") or col.endswith("_zip_code_prefix")):
                continue
            s = _distinct_with_null(df, col)
            frames.append(
                s.select(
                    F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.col("rows").alias("row_count"),
                    F.col("distinct_keys").alias("distinct_values"),
                    F.col("nulls").alias("null_count"),
                    ((F.col("distinct_keys") == F.col("rows")) & (F.col("nulls") == 0)).alias("is_strong_key"),
                )
            )
    return _union(frames)


def relationship_profile(tables: Mapping[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Per relation: rows and distinct keys (NULL counted once) on both sides.

    Each side is a one-row aggregate tagged with its relation and side; the
    sides are stacked and folded into one row per relation (no join).
    """
    sides = []
    for lt, lc, rt, rc in relations:
        name = f"{lt}.{lc}->{rt}.{rc}"
        for side, table, col in (("left", lt, lc), ("right", rt, rc)):
            sides.append(_distinct_with_null(tables[table], col).select(
                F.lit(name).alias("relation"), F.lit(side).alias("side"), "rows", "distinct_keys"))
    stacked = _union(sides)

    return stacked.groupBy("relation").agg(
        F.max(F.when(F.col("side") == "left", F.col("rows"))).alias("left_rows"),
        F.max(F.when(F.col("side") == "left", F.col("distinct_keys"))).alias("left_distinct_keys"),
        F.max(F.when(F.col("side") == "right", F.col("rows"))).alias("right_rows"),
        F.max(F.when(F.col("side") == "right", F.col("distinct_keys"))).alias("right_distinct_keys"),
    )


# Business rules: (rule name, table, rule-breaking condition on a non-NULL value).
RULES = (
    ("review_score_out_of_range", "order_reviews", "review_score", lambda c: (c < 1) | (c > 5)),
    ("freight_negative", "order_items", "freight_value", lambda c: c < 0),
    ("price_non_positive", "order_items", "price", lambda c: c <= 0),
    ("payment_value_non_positive", "order_payments", "payment_value", lambda c: c <= 0),
    ("weight_non_positive", "products", "product_weight_g", lambda c: c <= 0),
    ("length_non_positive", "products", "product_length_cm", lambda c: c <= 0),
    ("height_non_positive", "products", "product_height_cm", lambda c: c <= 0),
    ("width_non_positive", "products", "product_width_cm", lambda c: c <= 0),
)


def rule_audit(tables: Mapping[str, DataFrame], rules=RULES) -> DataFrame:
    frames = []
    by_table: dict[str, list] = {}
    for rule in rules:
        by_table.setdefault(rule[1], []).append(rule)
    for table, table_rules in by_table.items():
        df = tables[table]
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.coalesce(cond(F.col(c)), F.lit(False))).alias(f"v{i}")
              for i, (_, _, c, cond) in enumerate(table_rules)],
        )
        entries = F.array(
            *[F.struct(F.lit(name).alias("rule_name"), F.col(f"v{i}").alias("violations"))
              for i, (name, _, _, _) in enumerate(table_rules)]
        )
        frames.append(
            counts.select("_rows", F.inline(entries)).select(
                "rule_name",
                F.lit(table).alias("table_name"),
                "violations",
                F.col("_rows").alias("total_rows"),
                F.when(F.col("_rows") == 0, F.lit(0.0))
                .otherwise(F.col("violations") / F.col("_rows"))
                .alias("violation_ratio"),
            )
        )
    return _union(frames)


QUANTILE_COLUMNS = (
    ("order_items", "price"),
    ("order_items", "freight_value"),
    ("order_payments", "payment_value"),
    ("products", "product_weight_g"),
)


def quantile_profile(tables: Mapping[str, DataFrame], columns=QUANTILE_COLUMNS) -> DataFrame:
    frames = []
    for table, col in columns:
        q = tables[table].agg(approx_quantile(F.col(col).cast("double"), [0.25, 0.5, 0.75, 0.99]).alias("q"))
        frames.append(
            q.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col("q")[0].alias("q1"),
                F.col("q")[1].alias("median"),
                F.col("q")[2].alias("q3"),
                F.col("q")[3].alias("p99"),
            )
        )
    return _union(frames)


def timeline_audit(orders: DataFrame) -> DataFrame:
    p = F.col("order_purchase_timestamp")
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_approved_at") < p).alias("approved_before_purchase"),
        F.count_if(F.col("order_delivered_carrier_date") < p).alias("carrier_before_purchase"),
        F.count_if(F.col("order_delivered_customer_date") < p).alias("delivered_before_purchase"),
        F.count_if(F.col("order_estimated_delivery_date") < p).alias("estimated_before_purchase"),
        F.count_if(F.col("order_delivered_customer_date") < F.col("order_delivered_carrier_date")).alias(
            "delivered_before_carrier"
        ),
    )


def join_integrity(before: DataFrame, after: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows and distinct keys before and after building the fact table, and its NULL money/score cells.

    The three one-row aggregates are stacked as (measure, value) pairs and
    folded into one row, so no join is needed.
    """
    b = _distinct_with_null(before, key)
    a = _distinct_with_null(after, key)
    nulls = after.agg(
        F.count_if(F.col("order_gmv").isNull()).alias("null_gmv"),
        F.count_if(F.col("payment_total_value").isNull()).alias("null_payment_total"),
        F.count_if(F.col("review_score").isNull()).alias("null_review_score"),
    )

    def pairs(df, mapping):
        return df.select(F.inline(F.array(*[F.struct(F.lit(k).alias("m"), v.cast("long").alias("v"))
                                             for k, v in mapping.items()])))

    def distinct():
        return F.col("distinct_keys") - (F.col("nulls") > 0).cast("long")

    stacked = _union([
        pairs(b, {"rows_before": F.col("rows"), "distinct_before": distinct()}),
        pairs(a, {"rows_after": F.col("rows"), "distinct_after": distinct()}),
        pairs(nulls, {c: F.col(c) for c in ("null_gmv", "null_payment_total", "null_review_score")}),
    ])
    names = ["rows_before", "rows_after", "distinct_before", "distinct_after",
             "null_gmv", "null_payment_total", "null_review_score"]
    return stacked.agg(*[F.max(F.when(F.col("m") == n, F.col("v"))).alias(n) for n in names])


# Dashboard facets: (facet, column, is an array column, cap on values or None).
FACETS = (
    ("state", "customer_state", False, None),
    ("city", "customer_city", False, 1000),
    ("payment_type", "payment_type_set", True, None),
    ("category", "category_set", True, 300),
)


def facet_values(master: DataFrame, facets=FACETS) -> DataFrame:
    """Sorted distinct non-NULL values per facet; capped facets take their first values in order."""
    frames = []
    for facet, col, is_array, cap in facets:
        values = master.select((F.explode(col) if is_array else F.col(col)).alias("value"))
        distinct = values.where(F.col("value").isNotNull()).distinct()
        if cap is not None:
            distinct = distinct.orderBy("value").limit(cap)
        frames.append(distinct.select(F.lit(facet).alias("facet"), "value"))
    return _union(frames)


def contract_audit(datasets: dict[str, tuple[DataFrame, list[str], str]]) -> DataFrame:
    """Per dataset ``name: (rows, key columns, critical column)``: rows, distinct keys and NULL share."""
    audits = []
    for name, (df, key, critical) in datasets.items():
        keys = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(critical).isNull().cast("long")).alias("_null"))
        share = F.coalesce(F.try_divide(F.sum("_null"), F.sum("_n")), F.lit(0.0))
        audits.append(keys.agg(
            F.lit(name).alias("dataset_name"), F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
            F.count(F.lit(1)).alias("distinct_key_count"), F.round(share, 4).alias("critical_null_ratio")))
    return reduce(DataFrame.unionByName, audits)


def text_profile(df: DataFrame, text: Container[str]) -> DataFrame:
    """Per column of an all-text table: rows, filled values and, for the columns in ``text``, their characters."""
    values = []
    for name in df.columns:
        value = F.col(f"`{name}`")
        length = F.coalesce(F.sum(F.char_length(value)), F.lit(0)) if name in text else F.lit(None)
        values.append(F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
            F.count_if(value != "").alias("filled"), length.cast("long").alias("characters")))
    return df.agg(F.array(*values).alias("_columns")).select(F.inline("_columns"))
