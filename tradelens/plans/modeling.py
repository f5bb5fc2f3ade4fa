"""Model jobs: splits, feature sets, training, tuning, scoring and comparison.

``ModelingData`` extends ``Marketplace`` with the split datasets and the
fitted artefacts.  Feature sets are written once under the output root and
read back, which cuts their lineage before iterative training; fitted
pipelines are saved next to them and reloaded by the scoring jobs, so a
model is trained once per state of the data and every consumer sees the same one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.operators import clean, drift, evaluate, features, marts, models, segments, splits
from tradelens.operators.features import CLASSIFICATION_NUMERICS, CLUSTERING_NUMERICS, REGRESSION_NUMERICS
from tradelens.plans.data import Marketplace
from tradelens.schemas import RAW_TABLES
from tradelens.sources import model_store
from tradelens.sources.sinks import export_table, write_dataset
from tradelens.workspace import files_digest, output_path

ARTEFACT_VERSION = "v1"
HELD_OUT = ("val", "test")
RISK_LABELS = ("high review (>3)", "low review (<=3)")
ORDER_FACTS = (
    "order_id", "customer_unique_id", "order_status", "order_purchase_timestamp", "customer_state", "items_per_order",
    "unique_products_per_order", "unique_categories_per_order", "order_freight_value", "order_gmv", "avg_product_weight_g",
    "payment_total_value", "max_payment_installments", "review_score", "same_state_any_seller_flag",
)


PIPELINES = {
    "classification": features.classification_pipeline,
    "regression": features.regression_pipeline,
    "clustering": features.clustering_pipeline,
}


class ModelingData(Marketplace):
    """Split datasets, feature sets and fitted models of one raw-data root."""

    @cached_property
    def key(self) -> str:
        """Names the artefacts of this data: other files under the same root get artefacts of their own."""
        paths = [self.overrides.get(t, f"{self.root.rstrip('/')}/{t}.parquet") for t in RAW_TABLES]
        return f"{ARTEFACT_VERSION}-{files_digest(self.spark, paths)}"

    def path(self, *parts: str) -> str:
        return output_path(self.spark, "artefacts", self.key, *parts)

    def materialise(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``build()`` once under this root's artefacts and read it back (cuts lineage)."""
        path = self.path("data", name)
        if not model_store.exists(self.spark, path + "/_SUCCESS"):
            write_dataset(build(), path, partition_by)
        return self.spark.read.parquet(path)

    def fitted(self, name: str, fit, *settings, loader=PipelineModel.load):
        """The saved model of this name and these estimator ``settings``, fitted and saved if there is none."""
        path = self.path("models", f"{name}-{model_store.settings_digest(*settings)}")
        if model_store.is_complete(self.spark, path):
            return loader(path)
        model = fit()
        model_store.save(self.spark, model, path)
        return model

    def record_metrics(self, family: str, metrics: DataFrame) -> DataFrame:
        """Write the metrics of a family, one record per model, and return them as written."""
        rows = self.spark.createDataFrame(metrics.collect(), metrics.schema)
        rows.repartition(1).write.mode("overwrite").partitionBy("model").json(self.path("metrics", family))
        return rows

    # splits ----------------------------------------------------------
    @cached_property
    def enriched_items(self) -> DataFrame:
        """As in ``Marketplace``; repeated lines go after the joins, when lines are shuffled by order anyway."""
        lines = clean.repair_order_items(self.raw("order_items"))
        return clean.dedup_order_items(marts.enrich_items(lines, self.products, self.translation, self.sellers))

    @cached_property
    def order_facts(self) -> DataFrame:
        """The columns of the fact table that models read, written once for all of them.

        The exact time quantiles then scan a small written table instead of
        deriving the fact table again for every pass.
        """
        return self.materialise("order_facts", lambda: self.master.select(*ORDER_FACTS))

    @cached_property
    def classification_split(self) -> DataFrame:
        return splits.split_by_time(marts.classification_base(self.order_facts))

    @cached_property
    def regression_split(self) -> DataFrame:
        return splits.split_by_time(marts.regression_base(self.order_facts))

    @cached_property
    def clustering_split(self) -> DataFrame:
        return self.materialise(
            "clustering_split",
            lambda: splits.split_by_hash(marts.clustering_base(self.order_facts), F.col("customer_unique_id")),
        )

    @cached_property
    def stored_interactions(self) -> DataFrame:
        """The interactions, written once for all that read them several times."""
        return self.materialise("interactions", lambda: self.interactions)

    @cached_property
    def indexed(self) -> DataFrame:
        """Indexed interactions with their hash split; the id mappings are saved alongside."""
        def build():
            indexed, users, items = marts.indexed_interactions(self.stored_interactions)
            write_dataset(users, self.path("data", "user_index"))
            write_dataset(items, self.path("data", "item_index"))
            return splits.split_by_hash(indexed, splits.interaction_key())

        return self.materialise("indexed_interactions", build)

    @cached_property
    def user_index(self) -> DataFrame:
        self.indexed
        return self.spark.read.parquet(self.path("data", "user_index"))

    @cached_property
    def item_index(self) -> DataFrame:
        self.indexed
        return self.spark.read.parquet(self.path("data", "item_index"))

    # feature sets ----------------------------------------------------
    def _feature_set(self, kind: str, data: DataFrame, numerics, label, key: str):
        """The fitted feature pipeline, and the features of all splits with a folder for each split."""
        pipeline = PIPELINES[kind]()
        prepared = features.prepare(data, numerics, label)
        model = self.fitted(f"features_{kind}", lambda: pipeline.fit(prepared.where(F.col("split") == "train")), pipeline)
        cols = [key, "split", "features"] + (["label"] if label else [])
        name = f"features_{kind}-{model_store.settings_digest(pipeline)}"
        return model, self.materialise(name, lambda: model.transform(prepared).select(*cols), ["split"])

    @cached_property
    def classification_features(self):
        return self._feature_set("classification", self.classification_split, CLASSIFICATION_NUMERICS,
                                 "is_low_review", "order_id")

    @cached_property
    def regression_features(self):
        return self._feature_set("regression", self.regression_split, REGRESSION_NUMERICS, "order_gmv",
                                 "order_id")

    @cached_property
    def clustering_features(self):
        return self._feature_set("clustering", self.clustering_split, CLUSTERING_NUMERICS, None,
                                 "customer_unique_id")

    @cached_property
    def oversampled_train(self) -> DataFrame:
        _, fs = self.classification_features
        return self.materialise(
            f"classification_train_balanced-{model_store.settings_digest(PIPELINES['classification']())}",
            lambda: models.condense(splits.oversample_minority(fs.where(F.col("split") == "train"), "label")),
        )

    @cached_property
    def classification_train(self) -> DataFrame:
        return models.condense(self._train("classification"))

    # fitted models ---------------------------------------------------
    def _model(self, kind: str, name: str, factory, train):
        estimator = factory()
        return self.fitted(f"{kind}_{name}", lambda: estimator.fit(train()), PIPELINES[kind](), estimator,
                           loader=_loader(estimator))

    def _train(self, kind: str) -> DataFrame:
        return getattr(self, f"{kind}_features")[1].where(F.col("split") == "train")

    def classifier(self, name: str):
        return self._model("classification", name, models.CLASSIFIERS[name], lambda: self.oversampled_train)

    def regressor(self, name: str):
        return self._model("regression", name, models.REGRESSORS[name], lambda: self._train("regression"))

    def clusterer(self, name: str):
        return self._model("clustering", name, models.CLUSTERERS[name], lambda: self._train("clustering"))

    def fits(self, *kinds: str) -> dict[str, Callable]:
        """What fits or loads each model of some families, by name, once the data they share are written."""
        found = {}
        for kind in kinds:
            getattr(self, f"{kind}_features")
            if kind == "classification":
                self.oversampled_train
            family, fit = self._family(kind)
            found |= {name: partial(fit, name) for name in family}
        return found

    def _family(self, kind: str) -> tuple[dict, Callable]:
        return {"classification": (models.CLASSIFIERS, self.classifier), "regression": (models.REGRESSORS, self.regressor),
                "clustering": (models.CLUSTERERS, self.clusterer)}[kind]

    def fit_together(self, fits: dict[str, Callable]) -> dict:
        """Models by name, all fitted at the same time."""
        return dict(zip(fits, models.side_by_side(self.spark, list(fits.values()), len(fits))))

    def scoring_pipeline(self, kind: str, name: str) -> PipelineModel:
        """Feature stages and model as one saved pipeline (what scoring jobs load)."""
        family, fit = self._family(kind)
        return self.fitted(f"scoring_{kind}_{name}",
                           lambda: models.with_features(getattr(self, f"{kind}_features")[0], fit(name)),
                           PIPELINES[kind](), family[name]())

    @cached_property
    def als(self):
        from pyspark.ml.recommendation import ALSModel

        train = self.indexed.where(F.col("split") == "train")
        return self.fitted("als", lambda: models.als().fit(train), models.als(), loader=ALSModel.load)


# Fitted-model class of each estimator, for reloading saved models.
_MODEL_CLASSES = {
    "LogisticRegression": "pyspark.ml.classification.LogisticRegressionModel",
    "RandomForestClassifier": "pyspark.ml.classification.RandomForestClassificationModel",
    "NaiveBayes": "pyspark.ml.classification.NaiveBayesModel",
    "LinearSVC": "pyspark.ml.classification.LinearSVCModel",
    "GBTClassifier": "pyspark.ml.classification.GBTClassificationModel",
    "DecisionTreeClassifier": "pyspark.ml.classification.DecisionTreeClassificationModel",
    "LinearRegression": "pyspark.ml.regression.LinearRegressionModel",
    "DecisionTreeRegressor": "pyspark.ml.regression.DecisionTreeRegressionModel",
    "RandomForestRegressor": "pyspark.ml.regression.RandomForestRegressionModel",
    "KMeans": "pyspark.ml.clustering.KMeansModel",
    "BisectingKMeans": "pyspark.ml.clustering.BisectingKMeansModel",
    "GaussianMixture": "pyspark.ml.clustering.GaussianMixtureModel",
}


def _loader(estimator):
    module, _, cls = _MODEL_CLASSES[type(estimator).__name__].rpartition(".")
    return getattr(__import__(module, fromlist=[cls]), cls).load


def _d(spark: SparkSession, root: str) -> ModelingData:
    return ModelingData(spark, root)


def _long(model_metrics: list[tuple[str, str, DataFrame]]) -> DataFrame:
    frames = [df.select(F.lit(m).alias("model"), F.lit(s).alias("split"), "metric", "value")
              for m, s, df in model_metrics]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------ datasets ----


def classification_base(spark, root):
    return _d(spark, root).classification_base


def regression_base(spark, root):
    return _d(spark, root).regression_base


def clustering_base(spark, root):
    return _d(spark, root).clustering_base


def split_by_time(spark, root):
    d = _d(spark, root)
    return d.classification_split.select(F.lit("classification_base").alias("dataset"), "order_id", "split").unionByName(
        d.regression_split.select(F.lit("regression_base").alias("dataset"), "order_id", "split")
    )


def split_by_hash(spark, root):
    d = _d(spark, root)
    clus = d.clustering_split.select(
        F.lit("clustering_base").alias("dataset"), "customer_unique_id",
        F.lit(None).cast("string").alias("product_id"), "split",
    )
    inter = d.indexed.select(F.lit("indexed_interactions").alias("dataset"), "customer_unique_id", "product_id", "split")
    return clus.unionByName(inter)


def split_random(spark, root):
    return splits.split_random(_d(spark, root).classification_base, "order_id").select("order_id", "split")


def split_summary(spark, root):
    return splits.split_summary(
        _d(spark, root).classification_split,
        ["items_per_order", "unique_products_per_order", "unique_categories_per_order", "order_gmv",
         "payment_total_value", "max_payment_installments", "same_state_any_seller_flag"],
    )


def feature_drift(spark, root):
    """Whether newer orders still look like those the review-risk models were trained on."""
    numbers = {name: F.col(name) for name in (*CLASSIFICATION_NUMERICS, "is_low_review")}
    return drift.feature_drift(_d(spark, root).classification_split, numbers | {"order_gmv": F.round("order_gmv", 2)},
                               ["customer_state"])


def drop_train_overlap(spark, root):
    return splits.drop_train_overlap(_d(spark, root).classification_split, "customer_unique_id").select(
        "order_id", "split"
    )


def oversample_minority(spark, root):
    train = _d(spark, root).classification_split.where(F.col("split") == "train")
    return splits.oversample_minority(train, "is_low_review").select("order_id", "is_low_review")


def impute_from_train(spark, root):
    filled = splits.impute_from_train(
        _d(spark, root).regression_split, ["avg_product_weight_g", "max_payment_installments"]
    )
    return filled.select("order_id", "split", "avg_product_weight_g", "max_payment_installments")


def state_index(spark, root):
    data = _d(spark, root).classification_split
    indexer = features.index_category("customer_state", "_idx").fit(data.where(F.col("split") == "train"))
    return indexer.transform(data).select(
        "order_id", "split", "customer_state", F.col("_idx").cast("int").alias("state_idx")
    )


def review_tokens(spark, root):
    reviews = _d(spark, root).reviews.select(
        "review_id", F.coalesce("review_comment_message", F.lit("")).alias("_text")
    )
    return features.tokenizer("_text", "tokens").transform(reviews).select("review_id", "tokens")


def review_text_features(spark, root):
    """Two kinds of text features per reviewed order, learned from the training orders.

    Not part of the review-risk models: a comment is written after the outcome.
    """
    d = _d(spark, root)
    text = F.coalesce("review_comment_message", F.lit("")).alias("text")
    texts = d.materialise("review_texts", lambda: d.classification_split.join(
        d.review_rollup.select("order_id", "review_comment_message"), "order_id", "left").select(
        "order_id", "split", F.col("is_low_review").cast("double").alias("label"), text))
    found = []
    for method in features.TEXT_METHODS:
        pipeline = features.text_pipeline(method)
        model = d.fitted(f"text_{method}", lambda: pipeline.fit(texts.where("split = 'train'")), pipeline)
        found.append(model.transform(texts).select(
            F.lit(method).alias("method"), "order_id", "split", F.col("label").cast("int").alias("label"),
            F.size("tokens_clean").alias("token_count"), vector_to_array("features").alias("features")))
    return found[0].unionByName(found[1])


# -------------------------------------------------------- feature sets ----


def build_feature_sets(spark, root):
    d = _d(spark, root)
    frames = []
    for name in ("classification", "regression", "clustering"):
        _, fs = getattr(d, f"{name}_features")
        frames.append(fs.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "split", "rows"))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# -------------------------------------------------------------- models ----


def train_review_classifiers(spark, root):
    d = _d(spark, root)
    _, fs = d.classification_features
    parts = []
    for name, model in d.fit_together(d.fits("classification")).items():
        d.scoring_pipeline("classification", name)
        for split in HELD_OUT:
            pred = model.transform(fs.where(F.col("split") == split))
            parts.append((name, split, evaluate.classification_metrics(pred)))
    return d.record_metrics("classification", _long(parts))


def tune_review_classifier(spark, root):
    d = _d(spark, root)
    lr = models.logistic_regression()
    grid = models.grid(lr, regParam=[0.01, 0.05, 0.1], maxIter=[80, 120])
    tuned, scores = models.tune_holdout(d.oversampled_train, lr, grid, models.weighted_f1())
    # The best setting, refitted on all of train, is what the comparison loads.
    d.fitted("classifier_logistic_tuned", lambda: tuned.bestModel, lr, loader=_loader(lr))
    rows = [(float(p[lr.regParam]), int(p[lr.maxIter]), float(s)) for p, s in scores]
    best = max(range(len(rows)), key=lambda i: (rows[i][2], -i))
    return spark.createDataFrame(
        [(r, m, s, i == best) for i, (r, m, s) in enumerate(rows)],
        "reg_param double, max_iter int, weighted_f1 double, is_best boolean",
    )


CV_GRIDS = {
    "logistic_regression": (lambda: models.LogisticRegression(weightCol=models.WEIGHT),
                            {"regParam": [0.01, 0.1, 1.0], "maxIter": [10, 50, 100]}, "classification", models.accuracy),
    "random_forest": (lambda: models.RandomForestClassifier(maxDepth=8, seed=models.SEED, weightCol=models.WEIGHT),
                      {"numTrees": [10, 50], "maxBins": [16, 32]}, "classification", models.accuracy),
    "gbt": (lambda: models.GBTClassifier(maxDepth=5, seed=models.SEED, weightCol=models.WEIGHT), {"maxIter": [10, 20, 30]},
            "classification", models.accuracy),
    "linear_regression": (lambda: models.LinearRegression(), {"regParam": [0.01, 0.1, 1.0], "maxIter": [10, 50, 100]},
                          "regression", models.regression_r2),
}


def _search_rows(d: ModelingData, kind: str) -> DataFrame:
    return d.classification_train if kind == "classification" else d._train(kind)


def cross_validate_models(spark, root):
    d = _d(spark, root)
    rows = []
    for name, (factory, values, kind, metric) in CV_GRIDS.items():
        est = factory()
        grid = models.grid(est, **values)
        cv, scores = models.tune_kfold(_search_rows(d, kind), est, grid, metric())
        if name == "logistic_regression":
            d.fitted("classifier_logistic_cv", lambda: cv.bestModel, est, loader=_loader(est))
        texts = [",".join(f"{k}={p[est.getParam(k)]}" for k in values) for p, _ in scores]
        vals = [float(s) for _, s in scores]
        best = max(range(len(vals)), key=lambda i: (vals[i], -i))
        rows += [(name, t, v, i == best) for i, (t, v) in enumerate(zip(texts, vals))]
    return spark.createDataFrame(rows, "model string, setting string, mean_score double, is_best boolean")


def train_order_value_regressors(spark, root):
    d = _d(spark, root)
    _, fs = d.regression_features
    parts = []
    for name, model in d.fit_together(d.fits("regression")).items():
        d.scoring_pipeline("regression", name)
        for split in HELD_OUT:
            m = evaluate.regression_metrics(model.transform(fs.where(F.col("split") == split)))
            long = m.select(F.inline(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).alias("value"))
                                              for k in ("rmse", "mae", "r2")])))
            parts.append((name, split, long))
    return d.record_metrics("regression", _long(parts))


def train_customer_segments(spark, root):
    d = _d(spark, root)
    _, fs = d.clustering_features
    frames = []
    for name, model in d.fit_together(d.fits("clustering")).items():
        for split in HELD_OUT:
            pred = model.transform(fs.where(F.col("split") == split)).persist()
            sil = evaluate.silhouette(pred) if pred.select("prediction").distinct().count() > 1 else 0.0
            frames.append(
                pred.groupBy(F.col("prediction").cast("int").alias("cluster"))
                .agg(F.count(F.lit(1)).alias("cluster_size"))
                .select(F.lit(name).alias("model"), F.lit(split).alias("split"), "cluster", "cluster_size",
                        F.lit(float(sil)).alias("silhouette")).collect()
            )
            pred.unpersist()
    schema = "model string, split string, cluster int, cluster_size long, silhouette double"
    return d.record_metrics("clustering", spark.createDataFrame([row for rows in frames for row in rows], schema))


def _review_risk(d: ModelingData, orders: DataFrame, name: str) -> DataFrame:
    data = features.prepare(orders, CLASSIFICATION_NUMERICS, None)
    return evaluate.score_classifier(d.scoring_pipeline("classification", name), data, "order_id", RISK_LABELS)


def score_review_risk(spark, root):
    """Every reviewed order with the class and probability that the logistic model gives it."""
    d = _d(spark, root)
    return _review_risk(d, d.classification_base, "logistic_regression").select(
        "order_id", "prediction", "probability_low", "confidence")


def review_risk_by_model(spark, root):
    """Every reviewed order as each of the six saved classifiers sees it; the linear SVC gives a margin instead of a probability."""
    d = _d(spark, root)
    orders = marts.classification_base(d.order_facts)
    d.fit_together(d.fits("classification"))
    scored = [_review_risk(d, orders, name).select(F.lit(name).alias("model"), "*") for name in models.CLASSIFIERS]
    return reduce(DataFrame.unionByName, scored)


def _feature_names(fs_model: PipelineModel, sample: DataFrame) -> list[str]:
    assembled = fs_model.transform(sample.limit(1))
    attrs = assembled.schema["assembled"].metadata.get("ml_attr", {}).get("attrs", {})
    named = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    return [n.replace("__filled", "") for _, n in named]


def feature_importance(spark, root):
    """Top-10 named features of the tree classifiers (names from the assembled vector's metadata)."""
    d = _d(spark, root)
    fs_model, _ = d.classification_features
    names = _feature_names(fs_model, features.prepare(d.classification_split, CLASSIFICATION_NUMERICS, "is_low_review"))
    rows = []
    fits = d.fits("classification")
    for name, model in d.fit_together({name: fits[name] for name in ("random_forest", "gbt", "decision_tree")}).items():
        imp = model.featureImportances.toArray()
        ranked = sorted(range(len(imp)), key=lambda i: (-imp[i], i))[:10]
        rows += [(name, r + 1, names[i] if i < len(names) else f"f{i}", float(imp[i])) for r, i in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def score_order_value(spark, root):
    d = _d(spark, root)
    _, fs = d.regression_features
    model = d.regressor("linear_regression")
    rmse = evaluate.regression_metrics(model.transform(fs.where(F.col("split") == "test"))).first()["rmse"] or 0.0
    pipe = d.scoring_pipeline("regression", "linear_regression")
    scored = pipe.transform(features.prepare(d.regression_base, REGRESSION_NUMERICS, None))
    return scored.select(
        "order_id",
        F.col("prediction").alias("predicted_gmv"),
        (F.col("prediction") - F.lit(rmse)).alias("lower_band"),
        (F.col("prediction") + F.lit(rmse)).alias("upper_band"),
    )


def _segment_names(d: ModelingData) -> DataFrame:
    def build():
        _, fs = d.clustering_features
        assigned = d.clusterer("kmeans").transform(fs.where(F.col("split") == "train")).join(
            d.clustering_base, "customer_unique_id"
        ).withColumnRenamed("prediction", "cluster")
        return segments.label_segments(segments.segment_summary(assigned))

    return d.materialise("segment_names", build)


def assign_segments(spark, root):
    d = _d(spark, root)
    pipe = d.scoring_pipeline("clustering", "kmeans")
    base = d.clustering_base
    scored = pipe.transform(features.prepare(base, CLUSTERING_NUMERICS, None))
    out = scored.select(
        "customer_unique_id",
        F.col("recency_days").cast("int"),
        F.col("frequency_orders").cast("long"),
        "monetary_value",
        F.col("prediction").cast("int").alias("cluster"),
    ).join(F.broadcast(_segment_names(d)), "cluster", "left").select(
        "customer_unique_id", "recency_days", "frequency_orders", "monetary_value", "cluster", "segment"
    )
    write_dataset(out, d.path("exports", "segments"))
    written = spark.read.parquet(d.path("exports", "segments"))
    export_table(written, d.path("exports", "segments_csv"))
    return written


def _tuned_logistic(d: ModelingData):
    lr = models.logistic_regression()
    grid = models.grid(lr, regParam=[0.01, 0.05, 0.1], maxIter=[80, 120])
    return d.fitted("classifier_logistic_tuned",
                    lambda: models.tune_holdout(d.oversampled_train, lr, grid, models.weighted_f1())[0].bestModel,
                    lr, loader=_loader(lr))


def _cv_logistic(d: ModelingData):
    factory, values, kind, metric = CV_GRIDS["logistic_regression"]
    est = factory()
    return d.fitted("classifier_logistic_cv",
                    lambda: models.tune_kfold(_search_rows(d, kind), est, models.grid(est, **values), metric())[0].bestModel,
                    est, loader=_loader(est))


def compare_models(spark, root):
    """Every trained model of each task scored on the same test split, ranked within its task."""
    d = _d(spark, root)
    rows = []
    _, cfs = d.classification_features
    ctest = cfs.where(F.col("split") == "test")
    searches = {"logistic_regression_holdout": partial(_tuned_logistic, d), "logistic_regression_cv": partial(_cv_logistic, d)}
    found = d.fit_together(d.fits("classification", "regression", "clustering") | searches)
    for n in (*models.CLASSIFIERS, *searches):
        acc = evaluate.classification_metrics(found[n].transform(ctest)).where(F.col("metric") == "accuracy").first()["value"]
        rows.append(("classification", n, "accuracy", float(acc)))
    _, rfs = d.regression_features
    rtest = rfs.where(F.col("split") == "test")
    for n in models.REGRESSORS:
        rmse = evaluate.regression_metrics(found[n].transform(rtest)).first()["rmse"]
        rows.append(("regression", n, "rmse", float(rmse)))
    _, kfs = d.clustering_features
    ktest = kfs.where(F.col("split") == "test")
    for n in models.CLUSTERERS:
        pred = found[n].transform(ktest)
        rows.append(("clustering", n, "silhouette", float(evaluate.silhouette(pred))))
    df = spark.createDataFrame(rows, "task string, model string, metric string, value double")
    order = F.when(F.col("metric") == "rmse", F.col("value")).otherwise(-F.col("value"))
    # The window spans one row per trained model.
    w = Window.partitionBy("task").orderBy(order, F.col("model"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def select_cohort(spark, root):
    from tradelens.operators.recommend import select_cohort as cohort
    from tradelens.operators.topk import recent_orders

    d = _d(spark, root)
    ids = recent_orders(d.master, 2000).select("customer_unique_id")
    return cohort(d.clustering_base, ids).select(
        "customer_unique_id", "recency_days", "frequency_orders", "monetary_value", "avg_items_per_order"
    )


def chi_square_state_review(spark, root):
    """Pearson independence tests of buyer state against the low-review label and the score."""
    from tradelens.operators.stats import chi_square_test

    d = _d(spark, root)
    base = d.classification_base
    out = chi_square_test(base, "customer_state", ["is_low_review", "review_score"])
    export_table(out, d.path("exports", "chi_square_csv"))
    return out


def conform_features(spark, root):
    """The fact table in the schema of scoring requests, gaps filled with typical values of the training orders."""
    d = _d(spark, root)
    train = d.classification_split.where("split = 'train'").select("order_id")
    defaults = features.learn_defaults(d.order_facts.join(train, "order_id", "left_semi"))
    return features.conform_features(d.order_facts, defaults, keep=("order_id",))
