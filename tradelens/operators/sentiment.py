"""Whether a buyer is unhappy, judged by the words of the review alone."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import normalized_comment


def commented_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews whose message has text: the normalised ``text`` and ``is_low_review`` (NULL without a valid score)."""
    return reviews.select("review_id", normalized_comment("review_comment_message").alias("text"),
                          (F.col("review_score") <= 3).cast("int").alias("is_low_review")).where("text <> ''")


def sentiment_pipeline(slots: int = 1 << 16) -> Pipeline:
    """Words in any script and single symbols such as emoji, hashed and weighed, into a logistic model of ``label``."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]", gaps=False),
        HashingTF(inputCol="words", outputCol="counted", numFeatures=slots),
        IDF(inputCol="counted", outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=100),
    ])
