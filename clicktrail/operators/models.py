"""Learned session models on Spark ML: next page and payment propensity.

Features are built with DataFrame operations (ordered neighbours, early
actions, aggregates); models are Spark ML pipelines trained on executors.
Sessions are split into training and held-out sets by a hash of the session
id, so a session never appears on both sides and the split is reproducible.
Every row of the table is scored; the held-out flag marks the rows the model
did not see, on which quality is measured.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import checkpointed
from clicktrail.operators.sessions import visits_with_neighbours

# One session in this many is kept out of training, to measure quality on;
# every session is still scored.
HOLDOUT_BUCKETS = 5


def _held_out(session: str = "session_id"):
    return F.pmod(F.xxhash64(session), F.lit(HOLDOUT_BUCKETS)) == 0


def _action_type():
    """Action type folded to lower case without spaces; '<none>' when missing."""
    folded = F.lower(F.trim(F.col("click_category_id")))
    return F.when(folded != "", folded).otherwise(F.lit("<none>"))


def next_page_examples(actions: DataFrame) -> DataFrame:
    """One row per visit that has a next visit: recent pages, type and the next page."""
    visits = (actions
              .where(F.col("session_id").isNotNull() & (F.col("session_id") != "")
                     & F.col("page_id").isNotNull() & (F.col("page_id") != "")
                     & F.col("action_time").isNotNull())
              .select("session_id", "page_id", "action_time", "seq",
                      _action_type().alias("action_type")))
    return (visits_with_neighbours(visits).where(F.col("next_page").isNotNull())
            .withColumn("prev_page", F.coalesce("prev_page", F.lit("<start>"))))


def fit_next_page(examples: DataFrame) -> PipelineModel:
    """A multinomial naive Bayes model of the next page from one-hot features."""
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
              for c in ("page_id", "prev_page", "action_type")]
    stages.append(StringIndexer(inputCol="next_page", outputCol="label",
                                handleInvalid="error"))
    stages.append(OneHotEncoder(inputCols=["page_id_ix", "prev_page_ix", "action_type_ix"],
                                outputCols=["page_vec", "prev_vec", "type_vec"],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=["page_vec", "prev_vec", "type_vec"],
                                  outputCol="features"))
    stages.append(NaiveBayes(modelType="multinomial", smoothing=1.0))
    return Pipeline(stages=stages).fit(examples)


def next_page_model(actions: DataFrame) -> DataFrame:
    """Train on the training sessions and score every visit.

    Returns every visit that has a next visit with the actual and the
    predicted next page, the predicted page's probability and ``held_out``,
    true for sessions the model never saw (use those to measure accuracy).
    """
    examples = checkpointed(next_page_examples(actions).withColumn("held_out", _held_out()))
    model = fit_next_page(examples.where(~F.col("held_out")))
    labels = model.stages[3].labels
    # Scoring needs no label, and a next page may be one that training never saw.
    scored = PipelineModel([s for i, s in enumerate(model.stages) if i != 3]).transform(examples)
    predicted = F.element_at(F.array(*[F.lit(x) for x in labels]),
                             F.col("prediction").cast("int") + 1)
    return scored.select("session_id", "seq", "page_id", "prev_page", "action_type",
                         "next_page", predicted.alias("predicted_page"),
                         F.array_max(vector_to_array("probability")).alias("probability"),
                         "held_out")


def pay_examples(actions: DataFrame, early: int = 5) -> DataFrame:
    """Per session: counts over its first ``early`` actions and whether it ends paying.

    The last action is the label and never counts as an early one, so a session
    of one action has nothing to go by.
    """
    rows = (actions.where(F.col("session_id").isNotNull() & (F.col("session_id") != "")
                          & F.col("action_time").isNotNull())
            .select("session_id", "page_id", "action_time", "seq",
                    _action_type().alias("action_type")))
    in_order = Window.partitionBy("session_id").orderBy("action_time", "seq")
    ends = rows.groupBy("session_id").agg(
        F.max_by("action_type", F.struct("action_time", "seq")).alias("_last"),
        F.count(F.lit(1)).alias("_actions"))
    first = (rows.withColumn("position", F.row_number().over(in_order))
             .where(F.col("position") <= early).join(ends, "session_id"))
    before_end = F.col("position") < F.col("_actions")
    kind = F.col("action_type")
    features = first.groupBy("session_id", "_last").agg(
        F.count(F.when(before_end, 1)).cast("double").alias("early_actions"),
        F.count(F.when(before_end & (kind == "search"), 1)).cast("double").alias("early_searches"),
        F.count(F.when(before_end & (kind == "click"), 1)).cast("double").alias("early_clicks"),
        F.count(F.when(before_end & (kind == "order"), 1)).cast("double").alias("early_orders"),
        F.count(F.when(before_end & (kind == "pay"), 1)).cast("double").alias("early_pays"),
        F.count_distinct(F.when(before_end, F.col("page_id"))).cast("double").alias("early_pages"),
        F.coalesce(F.timestamp_diff("SECOND", F.min(F.when(before_end, F.col("action_time"))),
                                    F.max(F.when(before_end, F.col("action_time")))), F.lit(0))
        .cast("double").alias("early_seconds"))
    return (features.withColumn("label", (F.col("_last") == "pay").cast("double")).drop("_last"))


PAY_FEATURES = ["early_actions", "early_searches", "early_clicks", "early_orders",
                "early_pays", "early_pages", "early_seconds"]


def pay_propensity_model(actions: DataFrame, early: int = 5) -> DataFrame:
    """Train a logistic model of ending with a payment; score every session.

    Returns every session with its features, the label, the predicted
    probability of a final payment and ``held_out`` (sessions kept out of
    training, for measuring quality).
    """
    examples = pay_examples(actions, early).withColumn("held_out", _held_out())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PAY_FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01)])
    model = pipeline.fit(examples.where(~F.col("held_out")))
    scored = model.transform(examples)
    return scored.select("session_id", *PAY_FEATURES, "label",
                         vector_to_array("probability")[1].alias("pay_probability"),
                         "held_out")


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of the held-out payment predictions."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="pay_probability",
                                              labelCol="label")
    return evaluator.evaluate(scored.where(F.col("held_out")))
