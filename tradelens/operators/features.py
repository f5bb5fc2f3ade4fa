"""Feature pipelines (``pyspark.ml``), fitted on train and applied to every split.

Each builder returns an unfitted ``Pipeline`` whose last stage writes a
``features`` vector.  Missing numeric inputs are filled with train medians
(``Imputer``), categorical states are indexed by train frequency with one
extra slot for NULL and unseen values, and the scaler divides by the sample
standard deviation without centring so sparse vectors stay sparse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Imputer,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StopWordsRemover,
    StringIndexer,
    UnivariateFeatureSelector,
    VectorAssembler,
    Word2Vec,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSIFICATION_NUMERICS = [
    "items_per_order",
    "unique_products_per_order",
    "unique_categories_per_order",
    "max_payment_installments",
    "same_state_any_seller_flag",
]
REGRESSION_NUMERICS = CLASSIFICATION_NUMERICS + ["avg_product_weight_g"]
CLUSTERING_NUMERICS = ["recency_days", "frequency_orders", "monetary_value", "avg_items_per_order"]
TOKEN_PATTERN = "[^A-Za-z0-9]+"


def as_double(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def index_category(col: str, out: str) -> StringIndexer:
    """Index by descending train frequency (ties alphabetical); NULL/unseen share one extra index."""
    return StringIndexer(inputCol=col, outputCol=out, handleInvalid="keep", stringOrderType="frequencyDesc")


def one_hot(col: str, out: str) -> OneHotEncoder:
    return OneHotEncoder(inputCols=[col], outputCols=[out], dropLast=True, handleInvalid="keep")


def tokenizer(col: str, out: str) -> RegexTokenizer:
    """Lower-case, split on runs outside A-Z/a-z/0-9, keep tokens of at least two characters."""
    return RegexTokenizer(
        inputCol=col, outputCol=out, pattern=TOKEN_PATTERN, gaps=True, minTokenLength=2, toLowercase=True
    )


def _numeric_stages(numerics: list[str]) -> tuple[list, list[str]]:
    filled = [f"{c}__filled" for c in numerics]
    return [Imputer(inputCols=numerics, outputCols=filled, strategy="median")], filled


def _scaler(source: str) -> StandardScaler:
    return StandardScaler(inputCol=source, outputCol="features", withMean=False, withStd=True)


def tabular_pipeline(numerics: list[str], state_col: str | None = "customer_state") -> Pipeline:
    """Numerics and, if asked, the one-hot state, scaled."""
    stages, inputs = _numeric_stages(numerics)
    if state_col:
        stages += [index_category(state_col, "state_idx"), one_hot("state_idx", "state_vec")]
        inputs.append("state_vec")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="assembled", handleInvalid="keep"))
    return Pipeline(stages=[*stages, _scaler("assembled")])


TEXT_METHODS = ("tfidf", "word2vec")


def text_pipeline(method: str, text: str = "text", slots: int = 16384, top: int = 300, size: int = 100) -> Pipeline:
    """Scaled features of a text column, from its tokens without English stop words (``tokens_clean``).

    ``tfidf`` counts tokens in hashed ``slots``, weighs rare ones up and keeps the
    ``top`` slots that tell most about ``label``.  ``word2vec`` learns a vector of
    ``size`` numbers per word from its neighbours and takes their mean.
    """
    stages = [tokenizer(text, "tokens"), StopWordsRemover(inputCol="tokens", outputCol="tokens_clean")]
    if method == "word2vec":
        # Trained in several parts at a time; as many passes as parts at most.
        learned = Word2Vec(inputCol="tokens_clean", outputCol="raw", vectorSize=size, minCount=2, numPartitions=8, maxIter=4, seed=42)
        return Pipeline(stages=[*stages, learned, _scaler("raw")])
    chosen = UnivariateFeatureSelector(featuresCol="weighted", outputCol="raw", labelCol="label", selectionMode="numTopFeatures")
    chosen = chosen.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(top)
    counted = HashingTF(inputCol="tokens_clean", outputCol="counted", numFeatures=slots)
    return Pipeline(stages=[*stages, counted, IDF(inputCol="counted", outputCol="weighted"), chosen, _scaler("raw")])


def classification_pipeline() -> Pipeline:
    return tabular_pipeline(CLASSIFICATION_NUMERICS)


def regression_pipeline() -> Pipeline:
    return tabular_pipeline(REGRESSION_NUMERICS)


def clustering_pipeline(with_state: bool = False) -> Pipeline:
    return tabular_pipeline(CLUSTERING_NUMERICS, state_col="customer_state" if with_state else None)


def prepare(df: DataFrame, numerics: list[str], label: str | None) -> DataFrame:
    """Numerics as double, and ``label`` (double) with NULL-label rows dropped."""
    out = as_double(df, numerics)
    if label:
        out = out.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double"))
    return out


# ------------------------------------------------------------ conforming ----

#: Scoring request fields: name, accepted aliases and Spark type.
REQUEST_SPEC = (
    ("items_per_order", ("items", "item_count", "n_items"), "double"),
    ("unique_products_per_order", ("products", "product_count"), "double"),
    ("unique_categories_per_order", ("categories", "category_count"), "double"),
    ("max_payment_installments", ("installments", "payment_installments"), "double"),
    ("same_state_any_seller_flag", ("same_state", "same_state_flag"), "double"),
    ("customer_state", ("state", "buyer_state"), "string"),
    ("review_comment_message", ("review_text", "comment"), "string"),
    ("avg_product_weight_g", ("weight", "product_weight_g"), "double"),
    ("order_freight_value", ("freight", "freight_value"), "double"),
)
FREE_TEXT = ("review_comment_message",)


def _norm(name: str) -> str:
    return "_".join(name.strip().lower().replace("-", " ").split())


def learn_defaults(train: DataFrame, spec=REQUEST_SPEC) -> dict[str, float | str]:
    """What to fill in per field: the median or most frequent value of the training rows, nothing for free text."""
    typical = []
    for name, _, dtype in spec:
        if name in train.columns and name not in FREE_TEXT:
            middle = F.percentile_approx(F.col(name).cast(dtype), 0.5) if dtype == "double" else F.mode(name, True)
            typical.append(middle.alias(name))
    learned = train.agg(*typical).first().asDict() if typical else {}
    return {name: value for name, value in learned.items() if value is not None} | dict.fromkeys(FREE_TEXT, "")


def conform_features(df: DataFrame, defaults: dict[str, float | str], spec=REQUEST_SPEC,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Make a table model-ready: normalised names, first available alias, cast, defaults.

    Column names are trimmed, lower-cased and joined with underscores; each
    field takes the first of its name and aliases present; values are cast
    with ``try_cast`` (bad values become NULL) and NULL or missing fields get
    the field's default, or stay NULL if it has none.
    """
    by_norm = {_norm(c): c for c in df.columns}
    cols = [F.col(f"`{by_norm[_norm(k)]}`").alias(k) for k in keep if _norm(k) in by_norm]
    for name, aliases, dtype in spec:
        source = next((by_norm[_norm(a)] for a in (name, *aliases) if _norm(a) in by_norm), None)
        value = F.col(f"`{source}`").try_cast(dtype) if source else F.lit(None).cast(dtype)
        cols.append(F.coalesce(value, F.lit(defaults.get(name)).cast(dtype)).alias(name))
    return df.select(cols)
