"""Statistical tests."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chi_square_test(df: DataFrame, feature: str, targets: list[str], alpha: float = 0.05) -> DataFrame:
    """Pearson chi-square test of ``feature`` against each target, NULL rows dropped per test.

    The contingency table is built by MLlib's distributed test over the
    (feature, target) pairs; only its statistic, degrees of freedom and
    p-value come back, one row per target.
    """
    spark = df.sparkSession
    rows = []
    for target in targets:
        data = df.where(F.col(feature).isNotNull() & F.col(target).isNotNull()).select(
            feature, F.col(target).cast("double").alias("_y")
        )
        indexed = StringIndexer(inputCol=feature, outputCol="_x", stringOrderType="alphabetAsc").fit(data).transform(data)
        vec = VectorAssembler(inputCols=["_x"], outputCol="_v").transform(indexed)
        r = ChiSquareTest.test(vec, "_v", "_y", flatten=True).first()
        rows.append((target, float(r["statistic"]), int(r["degreesOfFreedom"]), float(r["pValue"]),
                     bool(r["pValue"] < alpha)))
    return spark.createDataFrame(
        rows, "target string, statistic double, degrees_of_freedom int, p_value double, reject_independence boolean"
    )
