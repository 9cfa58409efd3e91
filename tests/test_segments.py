import itertools
import random

from authlens.operators.segments import weak_segments

SCHEMA = "a string, b string, c string, d string, is_approved boolean"


def by_hand(rows, least, points):
    """Every combination of conditions counted over all rows."""
    traits, counts = "abcd", {}
    for row in rows:
        for size in range(4):
            for picked in itertools.combinations(range(4), size):
                key = tuple((traits[i], row[i]) for i in picked)
                n, approved = counts.get(key, (0, 0))
                counts[key] = n + 1, approved + row[4]
    found = {}
    for key, (n, approved) in counts.items():
        wider = [counts[key[:i] + key[i + 1 :]] for i in range(len(key))]
        if key and n >= least and all(a / m - approved / n >= points / 100 - 1e-12 for m, a in wider):
            name = " & ".join(f"{t}={'(null)' if v is None else v}" for t, v in key)
            found[name] = (n, approved / n, min(a / m for m, a in wider))
    return found


def test_equals_counting_every_combination(spark):
    """Made up: approval drops where a and b, and where three traits meet; one trait is null."""
    pick, rows = random.Random(8), []
    for _ in range(6000):
        a, b, c, d = pick.choice("xyz"), pick.choice(["p", None]), pick.choice("123456"), pick.choice(["(null)", None])
        rate = 0.3 if (a, b) == ("x", None) else 0.2 if (a, b, c) == ("y", "p", "3") else 0.9
        rows.append((a, b, c, d, pick.random() < rate))
    rows += [("rare", "p", "1", "q", False)] * 29
    found = {r[0]: tuple(r[1:]) for r in weak_segments(spark.createDataFrame(rows, SCHEMA), "abcd").collect()}
    assert found == by_hand(rows, 30, 10.0)
    assert {"a=x & b=(null)", "a=y & b=p & c=3"} <= set(found) and not any("rare" in name for name in found)


def test_without_rows_nothing_is_weak(spark):
    assert weak_segments(spark.createDataFrame([], SCHEMA), "abcd").count() == 0
