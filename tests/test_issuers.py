import random

import pytest
from pyspark.sql import functions as F

from authlens.operators.issuers import alike_names, merge_issuer_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_alike_pairs_are_found(spark):
    """Against all pairs of random names, many of them a few changes apart."""
    pick = random.Random(4)
    names = {"".join(pick.choices("AB ", k=pick.randint(1, 24))) for _ in range(120)}
    for name in list(names):
        for _ in range(2):
            letters = list(name)
            for _ in range(pick.randint(1, 1 + len(name) // 5)):
                at = pick.randrange(len(letters) + 1)
                letters[at : at + pick.randint(0, 1)] = pick.choice(["", "A", "X"])
            names.add("".join(letters) or "Z")
    expected = {frozenset((a, b)) for a in names for b in names if a < b and distance(a, b) <= max(len(a), len(b)) // 5}
    found = alike_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert {frozenset(r) for r in found} == expected and len(found) == len(expected) > 100


def test_misspelt_names_join_the_issuer_with_most_attempts(spark):
    attempts = {
        "FIRST HARBOR BANK": 9, "FIRST HARBR BANK": 2, "FIRST HARBR BNK": 1, "FRST HARBR BNK": 1,  # connected over each other
        "BANCO DO SUL": 4, "BANCO DO SUI": 4,  # equal: the first in order
        "CITI": 3, "CITY": 3,  # too short for a change
        "X" * 3000: 1, "X" * 2990 + "Y": 1, "": 5,
    }
    rows = [(n,) for n, times in attempts.items() for _ in range(times)] + [(None,)] * 3
    found = {r.issuer_name: r[1:] for r in merge_issuer_names(spark.createDataFrame(rows, "issuer_name_std string")).collect()}
    assert found.pop("X" * 3000) == found.pop("X" * 2990 + "Y") == (1, "X" * 2990 + "Y" if "X" * 2990 + "Y" < "X" * 3000 else "X" * 3000, 2)
    assert found == {
        "FIRST HARBOR BANK": (9, "FIRST HARBOR BANK", 13), "FIRST HARBR BANK": (2, "FIRST HARBOR BANK", 13),
        "FIRST HARBR BNK": (1, "FIRST HARBOR BANK", 13), "FRST HARBR BNK": (1, "FIRST HARBOR BANK", 13),
        "BANCO DO SUL": (4, "BANCO DO SUI", 8), "BANCO DO SUI": (4, "BANCO DO SUI", 8),
        "CITI": (3, "CITI", 3), "CITY": (3, "CITY", 3),
    }
    assert merge_issuer_names(spark.createDataFrame([], "issuer_name_std string")).count() == 0
