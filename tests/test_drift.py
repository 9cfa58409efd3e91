from collections import Counter

from authlens.operators.drift import column_drift


def by_hand(rows, column):
    """Shares of all values, batch by batch."""
    batches, found = {}, {}
    for gateway, batch, *values in rows:
        batches.setdefault(gateway, {}).setdefault(batch, Counter())[values[column]] += 1
    for gateway, counts in batches.items():
        order = sorted(counts)
        for i, batch in enumerate(order[1:], 1):
            now, base = counts[batch], sum((counts[b] for b in order[max(0, i - 7) : i]), Counter())
            n, m = now.total(), base.total()
            name = lambda v: v if now[v] * 20 >= n or base[v] * 20 >= m else ("rare",)
            moved = Counter()
            for v in now | base:
                moved[name(v)] += now[v] / n - base[v] / m
            found[gateway, batch] = (n, sum(map(abs, moved.values())) / 2)
    return found


def test_planted_drift_and_rare_values(spark):
    """Made up: one column goes empty in batch 12, one has a new value in each row."""
    rows = []
    for batch in [b for b in range(1, 15) if b != 4]:
        for i in range(60 + batch):
            kind = "" if batch == 12 and i % 2 else None if i % 9 == 0 else "abc"[i % 3]
            rows.append(("vendor1", batch, kind, f"{batch}-{i}", "same"))
            if batch > 8:
                rows.append(("vendor2", batch, kind, str(i % 19 + batch % 2), "same"))
    found = column_drift(spark.createDataFrame(rows, "gateway string, batch_no long, kind string, own string, same string"), ["kind", "own", "same"]).collect()
    for column, name in enumerate(["kind", "own", "same"]):
        expected = by_hand(rows, column)
        got = {(r.gateway, r.batch_no): (r.batch_rows, r.drift) for r in found if r.column_name == name}
        assert got.keys() == expected.keys()
        assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 1e-9 for k in expected)
    drifts = {r.batch_no: r.drift for r in found if r.column_name == "kind" and r.gateway == "vendor1"}
    assert max(drifts, key=drifts.get) == 12 and drifts[12] > 0.4
