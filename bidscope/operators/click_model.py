"""The chance that an ad request leads to a click, learnt from delivered impressions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.session import materialize, run_dir

TRAITS = ("appid", "adspacetype", "client", "devicetype", "networkmannerid")


def _trait_texts(rows: DataFrame) -> DataFrame:
    """The traits as text; NULL becomes a value of its own."""
    return rows.withColumns({c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("none")) for c in TRAITS})


def click_examples(log: DataFrame) -> DataFrame:
    """Effective impressions by traits and by ``clicked``, whether their session has an effective click, with their number ``n``.

    Impressions are counted per session before clicks are looked up, so a session id that many records reuse is no burden.
    """
    effective = log.where(F.col("iseffective") == 1)
    shown = _trait_texts(effective.where(F.col("requestmode") == 2)).groupBy("sessionid", *TRAITS).agg(F.count(F.lit(1)).alias("n"))
    clicks = effective.where(F.col("requestmode") == 3).select("sessionid", F.lit(1.0).alias("clicked")).distinct()
    marked = shown.join(clicks, "sessionid", "left").withColumn("clicked", F.coalesce("clicked", F.lit(0.0)))
    return marked.groupBy(*TRAITS, "clicked").agg(F.sum("n").cast("double").alias("n"))


def score_click_chance(log: DataFrame) -> DataFrame:
    """Each ad request's session and its chance of a click; no rows unless some impressions were clicked and some were not.

    A logistic regression with one weight for each value of each trait. It minimises the
    log loss summed over all impressions plus half of every squared weight; the intercept
    is free. Values that no impression has weigh nothing. Equal impressions are learnt
    from as one with their number as its weight.
    """
    examples = materialize(click_examples(log), f"{run_dir(log.sparkSession, 'click_model')}/examples")
    total, outcomes = examples.agg(F.sum("n"), F.count_distinct("clicked")).first()
    requests = log.where(F.col("requestmode") == 1)
    if outcomes < 2:
        return requests.select("sessionid", F.lit(0.0).alias("click_chance")).limit(0)
    numbers, switches = [f"_{c}" for c in TRAITS], [f"_{c}_is" for c in TRAITS]
    stages = [
        StringIndexer(inputCols=list(TRAITS), outputCols=numbers, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbers, outputCols=switches, dropLast=False),
        VectorAssembler(inputCols=switches, outputCol="_traits"),
        # Spark averages the loss over the impressions, so the penalty is shared out likewise.
        LogisticRegression(
            featuresCol="_traits", labelCol="clicked", weightCol="n", regParam=1 / total, standardization=False, tol=1e-12, maxIter=1000
        ),
    ]
    scored = Pipeline(stages=stages).fit(examples).transform(_trait_texts(requests.select("sessionid", *TRAITS)))
    return scored.select("sessionid", vector_to_array("probability")[1].alias("click_chance"))
