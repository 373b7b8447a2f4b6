"""Late-payment model: learn from settled receivables which titles get paid
after their due date, and score the open ones.

Features come only from values known when a title is issued: company,
customer, amount, issue and due dates. Codes and size classes are hashed into
one sparse vector, so neither their number nor new ones need a lookup table,
and a logistic regression weighs them. Training and scoring run on Spark
MLlib, distributed like any other job.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.session import run_folder

KEY = ["codigo_empresa", "numero_titulo", "parcela"]
FEATURES = ["company", "customer", "amount_class", "term_months"]
HASH_BUCKETS = 1 << 16


def settled_examples(titles: DataFrame) -> DataFrame:
    """Settled titles with both dates, labelled ``late`` (paid after due)."""
    settled = titles.where(
        (F.col("situacao") == F.lit("liquidado")) & F.col("data_vencimento").isNotNull() & F.col("data_pagamento").isNotNull()
    )
    return settled.withColumn("late", (F.col("data_pagamento") > F.col("data_vencimento")).cast("double"))


def open_titles(titles: DataFrame) -> DataFrame:
    return titles.where(F.col("situacao").isin("aberto", "parcial"))


def _with_features(titles: DataFrame) -> DataFrame:
    amount = F.coalesce(F.col("valor_titulo"), F.lit(0)).cast("double")
    return titles.withColumns(
        {
            "company": F.coalesce("codigo_empresa", F.lit("")),
            "customer": F.coalesce("codigo_cliente", F.lit("")),
            # Two classes for each factor of e.
            "amount_class": F.floor(2 * F.log1p(F.greatest(amount, F.lit(0.0)))).cast("string"),
            "term_months": F.coalesce(F.datediff("data_vencimento", "data_emissao"), F.lit(0)) / 30.0,
        }
    )


def fit_late_payment(titles: DataFrame) -> PipelineModel:
    """Train on the settled titles of ``titles``.

    The model is stored and read back, which leaves out its training summary: that
    refers to the session, and Spark cannot send it to executors once the session
    has observed a query.
    """
    hashed = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=HASH_BUCKETS)
    regression = LogisticRegression(labelCol="late", regParam=0.0003, standardization=False, maxIter=50)
    path = os.path.join(run_folder(titles.sparkSession, "late_payment"), "model")
    Pipeline(stages=[hashed, regression]).fit(_with_features(settled_examples(titles))).save(path)
    return PipelineModel.load(path)


def score_late_payment(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """``p_late`` in [0, 1] for each title of ``titles``."""
    return model.transform(_with_features(titles)).select(*KEY, vector_to_array("probability")[1].alias("p_late"))


def late_payment_model(titles: DataFrame) -> DataFrame:
    """Train on all settled titles and score the open and partly paid ones.
    Without any settled title there is nothing to learn from, and every open
    title gets the neutral score 0.5."""
    if settled_examples(titles).isEmpty():
        return open_titles(titles).select(*KEY, F.lit(0.5).alias("p_late"))
    return score_late_payment(fit_late_payment(titles), open_titles(titles))
