"""Churn models of all partner-state segments, fitted together.

Every segment has its own weights for the same inputs.  One logistic regression over the
products of segment and input finds them all: rows of one segment have zeros in the columns
of all others, so its weights depend on its own rows.  Each step of the fit sums the gradients
of all segments in one Spark job, however many segments there are.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.models.churn_model import NULL_LEVEL, ROWS_PER_PARTITION, input_columns, input_stages
from churnlens.operators.lifetimes import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SEGMENT
from churnlens.session import materialize

#: Pull of the weights towards 0, next to a segment's mean loss.
RIDGE = 0.01
WEIGHTS = "map<string, double>"


def fit_segments(rows: DataFrame, label: str, max_iter: int = 100) -> DataFrame:
    """(partner_id, state, weights): one logistic model for each segment of ``rows``.

    Each segment counts the same in the common loss, whatever its size.  Segments must have
    both labels.  The weights, one for each segment and level, pass through the Spark driver; the
    segment configs bound their number.
    """
    sizes = rows.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("n_rows"))
    n, n_rows = sizes.agg(F.count(F.lit(1)), F.sum("n_rows")).first()
    if not n:
        return rows.sparkSession.createDataFrame([], f"partner_id string, state string, weights {WEIGHTS}")
    # Every step of the fit is a job that takes each partition's gradient, so a partition for a few rows costs more than its rows.
    kept = (rows.join(sizes.select(*SEGMENT, (1 / F.col("n_rows")).alias("row_weight")), SEGMENT)
                .withColumns({"segment": F.to_json(F.struct(*SEGMENT)), label: F.col(label).cast("double")})
                .repartition(n_rows // ROWS_PER_PARTITION + 1).persist())
    try:
        inputs = input_stages()
        index = StringIndexer(inputCol="segment", outputCol="segment_index", stringOrderType="alphabetAsc")
        weighted = kept.withColumn("number_of_row", F.lit(1.0))
        model = Pipeline(stages=[*inputs, VectorAssembler(inputCols=["churn_inputs", "number_of_row"], outputCol="inputs_and_one"), index,
                                 OneHotEncoder(inputCol="segment_index", outputCol="own_segment", dropLast=False),
                                 Interaction(inputCols=["own_segment", "inputs_and_one"], outputCol="products")]).fit(weighted)
        # The column's metadata names every pair of segment and input.  Each step of the fit would send these names
        # to its tasks again, so the fit reads a stored table without them.
        products = materialize(model.transform(weighted).select(label, "row_weight", "products").withMetadata("products", {}))
    finally:
        kept.unpersist()
    fitted = LogisticRegression(featuresCol="products", labelCol=label, weightCol="row_weight", maxIter=max_iter, regParam=RIDGE / n, standardization=False).fit(products)
    names, segments = input_columns(model), model.stages[len(inputs) + 1].labels
    table = fitted.coefficients.toArray().reshape(len(segments), len(names) + 1)
    found = [(*(json.loads(s)[c] for c in SEGMENT), dict(zip([*names, ""], [*w[:-1].tolist(), float(w[-1] + fitted.intercept)], strict=True))) for s, w in zip(segments, table, strict=True)]
    return rows.sparkSession.createDataFrame(found, f"partner_id string, state string, weights {WEIGHTS}")


def _churn_chance() -> Column:
    """The logistic function of a row's weighted inputs; a level that its segment's model doesn't know adds nothing."""
    def weight(name: Column) -> Column:
        return F.coalesce(F.try_element_at("weights", name), F.lit(0.0))

    levels = [weight(F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(NULL_LEVEL)))) for c in CATEGORICAL_FEATURES]
    numbers = [weight(F.lit(c)) * F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES]
    return 1 / (1 + F.exp(-sum([*levels, *numbers], weight(F.lit("")))))


def with_segment_score(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Rows whose segment has a model, and the column score, its probability of churn."""
    return rows.join(models.select(*SEGMENT, "weights"), SEGMENT).withColumn("score", _churn_chance()).select(*rows.columns, "score")
