"""How likely a payment is to be approved, from what is known before it is sent."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bounds of payment sizes in the reporting currency, each an even step of its share of payments.
SIZES = (0, 5, 10, 15, 20, 30, 40, 50, 75, 100, 150, 200, 500)

# What is read of a payment, besides its outcome.
TRAIT_COLUMNS = (
    "amount_usd", "transaction_type_raw", "gateway", "mit_stage", "merchant_account", "card_scheme", "currency",
    "fan_country", "issuer_country", "geo_corridor", "issuer_segment",
)


def traits() -> dict[str, Column]:
    """What a payment is known by before it is sent; all have few values.

    Nothing here comes from an answer: not the outcome, its codes or reasons, nor the checks of
    address and card code.
    """
    size = F.lit(len(SIZES))
    for place, bound in reversed(list(enumerate(SIZES))):
        size = F.when(F.col("amount_usd") < bound, place).otherwise(size)
    tag = F.coalesce("transaction_type_raw", F.lit(""))
    with_gateway = lambda *columns: F.concat_ws("|", "gateway", *columns)
    return {
        "kind": with_gateway(tag, F.coalesce("mit_stage", F.lit(""))),
        "account": with_gateway(F.coalesce("merchant_account", F.lit(""))),
        "scheme": with_gateway("card_scheme"),
        "size": F.when(F.col("amount_usd").isNotNull(), size).cast("string"),
        "money": F.col("currency"),
        "fan": F.col("fan_country"),
        "issuer": F.col("issuer_country"),
        "corridor": with_gateway("geo_corridor"),
        "segment": F.col("issuer_segment"),
    }


def learn_approvals(base: DataFrame, path: str) -> None:
    """Learn from payments with known outcomes and store the model at ``path``.

    Payments are counted per combination of traits first.  Each trait has a place of its own for
    values that turn up later, and for null.
    """
    names = list(traits())
    label = F.col("is_approved").cast("double").alias("label")
    cells = base.select(label, *[c.alias(n) for n, c in traits().items()]).groupBy("label", *names).agg(F.count("*").cast("double").alias("payments"))
    stages = [
        StringIndexer(inputCols=names, outputCols=[f"{n}_place" for n in names], handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"{n}_place" for n in names], outputCols=[f"{n}_is" for n in names], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{n}_is" for n in names], outputCol="features"),
        LogisticRegression(weightCol="payments", regParam=1e-4, standardization=False, maxIter=200),
    ]
    Pipeline(stages=stages).fit(cells.checkpoint()).write().save(path)


def score_approvals(payments: DataFrame, path: str) -> DataFrame:
    """``delivery_id`` and ``approval_probability`` of each payment, by the model at ``path``."""
    known = payments.select("delivery_id", *[c.alias(n) for n, c in traits().items()])
    scored = PipelineModel.load(path).transform(known)
    return scored.select("delivery_id", vector_to_array("probability")[1].alias("approval_probability"))
