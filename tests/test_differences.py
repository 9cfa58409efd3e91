import random

from authlens.operators.differences import checksums, differing_ranges, export_differences, store_export

SCHEMA = "id long, name string, `two words` string, amount double"
LEVELS = (1000, 100, 10)


def stored(spark, scratch, name, rows):
    store_export(spark.createDataFrame(rows, SCHEMA), f"{scratch}/{name}", "id", LEVELS)
    return f"{scratch}/{name}"


def test_planted_changes_are_found_in_their_ranges_only(spark, scratch):
    rows = {i: (i, f"n{i}", None if i % 3 else "", 1.5) for i in range(-50, 5000)}
    other = dict(rows)
    del other[7], other[8]
    other[9000] = (9000, "new", None, None)
    other[1234] = (1234, "N1234", None if 1234 % 3 else "", 1.5)
    other[-3] = (-3, None, None, None)  # an empty text became null, too
    mixed = random.Random(1).sample(sorted(other), len(other))
    one, two = stored(spark, scratch, "one", list(rows.values())), stored(spark, scratch, "two", [other[i] for i in mixed])
    assert sorted(r.place for r in differing_ranges(spark, one, two, LEVELS).collect()) == [-1, 0, 123, 900]
    found = export_differences(spark, one, two, "id", LEVELS)
    assert "PushedFilters: [Or(" in found._jdf.queryExecution().toString()
    assert sorted(map(tuple, found.collect())) == [
        (-3, "changed", ["amount", "name", "two words"]), (7, "only_first", []), (8, "only_first", []), (1234, "changed", ["name"]), (9000, "only_second", []),
    ]
    assert export_differences(spark, one, one, "id", LEVELS).count() == 0


def test_exports_that_differ_everywhere_and_empty_ones(spark, scratch):
    rows = [(i * 10, "a", None, 1.0) for i in range(700)]
    one, two = stored(spark, scratch, "one", rows), stored(spark, scratch, "two", [(i, "b", *rest) for i, _, *rest in rows])
    none = stored(spark, scratch, "none", [])
    assert export_differences(spark, one, two, "id", LEVELS).where("changed_columns = array('name')").count() == 700
    assert {r.difference for r in export_differences(spark, none, two, "id", LEVELS).collect()} == {"only_second"}


def test_checksums_tell_null_from_empty_and_one_column_from_the_next(spark):
    sums = {tuple(checksums(spark.createDataFrame([(1, *texts, None)], SCHEMA), "id", (10,)).first()) for texts in (("", None), (None, ""), (None, None), ("a", None), (None, "a"))}
    assert len(sums) == 5
