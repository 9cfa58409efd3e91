"""Column definitions: attached to every published column, identical across
layers, kept in the written files, with fill counts equal to direct counts."""

from pyspark.sql import functions as F

from authlens.operators import docs
from authlens.plans import publish


def test_describe_sets_comment_and_keeps_values(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([("vendor1", 3), (None, None)], "gateway string, mystery int")
    out = docs.describe(df)
    fields = {f.name: f for f in out.schema.fields}
    assert fields["gateway"].metadata["comment"] == docs.COLUMN_DEFINITIONS["gateway"]
    assert "comment" not in fields["mystery"].metadata
    assert sorted(out.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_catalog_counts_against_direct_counts(spark, scratch):
    # Made-up rows for the test, with nulls in both columns.
    rows = [("vendor1", 1), ("vendor2", None), (None, None), ("vendor1", 4)]
    path = f"{scratch}/t"
    docs.describe(spark.createDataFrame(rows, "gateway string, attempts int")).write.parquet(path)
    got = {r.column_name: r for r in docs.column_catalog({"t": spark.read.parquet(path)}).collect()}
    assert got["gateway"].non_null_rows == 3 and got["attempts"].non_null_rows == 2
    assert got["gateway"].rows == 4
    assert got["gateway"].definition == docs.COLUMN_DEFINITIONS["gateway"]
    assert got["attempts"].ordinal == 1


def test_every_published_column_is_defined_the_same_in_each_layer(spark, sf0001):
    catalog = publish.document_columns(spark, sf0001).collect()
    assert {r.layer for r in catalog} == set(publish.PUBLISHED)
    missing = [(r.layer, r.column_name) for r in catalog if not r.definition]
    assert missing == []
    seen = {}
    for r in catalog:
        seen.setdefault(r.column_name, set()).add(r.definition)
    assert all(len(texts) == 1 for texts in seen.values())
    fact = [r for r in catalog if r.layer == "attempt_fact"]
    assert len(fact) == 61
    flagged = publish.flagged_attempts(spark, sf0001, publish.DEFAULT)
    total = flagged.count()
    assert all(r.rows == total for r in fact)
    fan = next(r for r in fact if r.column_name == "fan_reference")
    assert fan.non_null_rows == flagged.filter(F.col("fan_reference").isNotNull()).count()
