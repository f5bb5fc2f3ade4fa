"""Silver layer: cleaning each raw table.

Every step is a projection or a keyed de-duplication, so each table costs at
most one shuffle (on its own key).  Invalid values become NULL with a 0/1
flag; rows are never dropped for being dirty.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import missing_flag, normalize_place
from tradelens.functions.quantiles import approx_quantile

REVIEW_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
UNKNOWN_CATEGORY = "unknown"
# The six product measures that are flagged, nullified when <= 0 and imputed with medians.
PRODUCT_MEASURES = {
    "name_length": "product_name_length",
    "description_length": "product_description_length",
    "weight": "product_weight_g",
    "length": "product_length_cm",
    "height": "product_height_cm",
    "width": "product_width_cm",
}


def flag_and_fill(df: DataFrame, flags: Mapping[str, str], fills: Mapping[str, Column]) -> DataFrame:
    """Add ``flags[name] = is NULL`` (before filling), then ``coalesce`` each filled column."""
    out = df.withColumns({flag: missing_flag(c) for flag, c in flags.items()})
    return out.withColumns({c: F.coalesce(F.col(c), value) for c, value in fills.items()})


def nullify_invalid(df: DataFrame, rules: Mapping[str, tuple[Column, str | None]]) -> DataFrame:
    """Set ``column`` to NULL where its rule is broken; optional ``is_invalid`` flag (NULL input -> 0)."""
    out = df
    for column, (broken, flag) in rules.items():
        hit = F.coalesce(broken, F.lit(False))
        if flag:
            out = out.withColumn(flag, hit.cast("int"))
        out = out.withColumn(column, F.when(hit, F.lit(None)).otherwise(F.col(column)))
    return out


def dedup_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key.  Rows sharing a key are copies in this data, so any one stands.

    ``dropDuplicates`` plans as a hash aggregate with partial aggregation, so
    a hot key is collapsed map-side before the shuffle.
    """
    return df.dropDuplicates(keys)


def normalize_places(df: DataFrame, city: str, state: str) -> DataFrame:
    return df.withColumns({city: normalize_place(city), state: normalize_place(state, upper=True)})


def clean_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "customer_id",
        F.lower(F.trim("order_status")).alias("order_status"),
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        F.coalesce("order_approved_at", "order_purchase_timestamp").alias("order_approved_at_filled"),
        missing_flag("order_approved_at").alias("is_missing_approved"),
        missing_flag("order_delivered_carrier_date").alias("is_missing_carrier"),
        missing_flag("order_delivered_customer_date").alias("is_missing_delivered"),
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    return normalize_places(
        dedup_by_key(customers, ["customer_id"]), "customer_city", "customer_state"
    ).select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    return normalize_places(dedup_by_key(sellers, ["seller_id"]), "seller_city", "seller_state").select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    )


def dedup_order_items(items: DataFrame) -> DataFrame:
    """One row per order line, the lines of an order kept together: what follows per order needs no further shuffle."""
    return dedup_by_key(items.repartition("order_id"), ["order_id", "order_item_id"])


def clean_order_items(items: DataFrame) -> DataFrame:
    return repair_order_items(dedup_order_items(items))


def repair_order_items(items: DataFrame) -> DataFrame:
    """Order lines without invalid prices and freights; repeated lines stay."""
    out = nullify_invalid(
        items,
        {
            "price": (F.col("price") <= 0, "is_invalid_price"),
            "freight_value": (F.col("freight_value") < 0, "is_invalid_freight"),
        },
    )
    return out.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        "is_invalid_price",
        "is_invalid_freight",
    )


def clean_order_payments(payments: DataFrame) -> DataFrame:
    # Equal rows share their order, so one shuffle serves this and what follows per order.
    out = nullify_invalid(
        payments.repartition("order_id").distinct(),
        {"payment_value": (F.col("payment_value") <= 0, "is_invalid_payment_value")},
    )
    return out.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        "is_invalid_payment_value",
    )


def latest_per_key(df: DataFrame, keys: list[str], order_desc: list[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order_desc`` (each descending, NULLs last).

    Implemented as ``max(struct(order..., rest...))`` per key: a total order,
    and an aggregate, so repeated keys collapse map-side before the shuffle.  The
    order columns have a maximum of their own, so that the other columns are not
    shuffled where nobody uses them.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_desc]
    packed = F.max(F.struct(*order_desc, *rest)).alias("_best")
    newest = df.groupBy(*keys).agg(F.max(F.struct(*order_desc)).alias("_order"), *([packed] if rest else []))
    return newest.select(*keys, "_order.*", *(F.col("_best")[c].alias(c) for c in rest))


def clean_order_reviews(reviews: DataFrame) -> DataFrame:
    parsed = reviews.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        F.try_to_timestamp("review_creation_date", F.lit(REVIEW_TS_FORMAT)).alias("review_creation_date"),
        F.try_to_timestamp("review_answer_timestamp", F.lit(REVIEW_TS_FORMAT)).alias(
            "review_answer_timestamp"
        ),
    )
    checked = nullify_invalid(
        parsed, {"review_score": (~F.col("review_score").between(1, 5), "is_invalid_score")}
    )
    latest = latest_per_key(
        checked,
        ["review_id"],
        ["review_answer_timestamp", "review_creation_date", "order_id", "review_score"],
    )
    flagged = flag_and_fill(
        latest.withColumns(
            {
                "review_comment_title_filled": F.col("review_comment_title"),
                "review_comment_message_filled": F.col("review_comment_message"),
            }
        ),
        {"is_missing_title": "review_comment_title", "is_missing_message": "review_comment_message"},
        {"review_comment_title_filled": F.lit(""), "review_comment_message_filled": F.lit("")},
    )
    return flagged.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        "review_comment_title_filled",
        "review_comment_message_filled",
        "is_invalid_score",
        "is_missing_title",
        "is_missing_message",
    )


def column_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Approximate medians (a value present in the column) of several columns in one pass."""
    row = df.agg(*[approx_quantile(c, 0.5).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULLs with each column's median.

    The medians are a one-row subquery of the plan: planning starts no job, and
    Spark leaves them out where no filled column is used.
    """
    medians = df.agg(F.struct(*(approx_quantile(c, 0.5).alias(c) for c in cols))).scalar()
    return df.withColumns({c: F.coalesce(F.col(c), medians[c].cast(df.schema[c].dataType)) for c in cols})


def clean_products(products: DataFrame) -> DataFrame:
    renamed = dedup_by_key(products, ["product_id"]).withColumnsRenamed(
        {
            "product_name_lenght": "product_name_length",
            "product_description_lenght": "product_description_length",
        }
    )
    flagged = flag_and_fill(
        renamed,
        {
            "is_missing_category": "product_category_name",
            **{f"is_missing_{k}": c for k, c in PRODUCT_MEASURES.items()},
        },
        {"product_category_name": F.lit(UNKNOWN_CATEGORY), "product_photos_qty": F.lit(0.0)},
    )
    measures = list(PRODUCT_MEASURES.values())
    valid = nullify_invalid(flagged, {c: (F.col(c) <= 0, None) for c in measures})
    filled = impute_median(valid, measures)
    return filled.select(
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "is_missing_category",
        *[f"is_missing_{k}" for k in PRODUCT_MEASURES],
    )


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    return normalize_places(geolocation, "geolocation_city", "geolocation_state").distinct()


def clean_category_translation(translation: DataFrame) -> DataFrame:
    return dedup_by_key(translation, ["product_category_name"])


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove fully identical rows."""
    return df.distinct()
