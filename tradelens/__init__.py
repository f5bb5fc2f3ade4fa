"""tradelens: marketplace analytics on Apache Spark.

Raw order, customer, product, payment and review tables go through cleaning
(silver), an order-grain fact table (``master_orders``), analytic reports,
model-ready datasets, MLlib models, recommendations and basket rules.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions so Catalyst plans the work and it stays distributed.
"""

__version__ = "0.1.0"
