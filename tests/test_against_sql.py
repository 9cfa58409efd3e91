"""Each job against its DuckDB statement, on the sf0.01 tables and on the
odd tables (nulls, repeated rows and keys) with unique lookups."""

import math

import duckdb
import pytest

from authlens.plans import jobs, publish
from authlens.plans import sql as reference_sql
from authlens.plans.build import flagged_attempts
from authlens.streaming import jobs as streams

TABLES = ("gateway_attempts", "attempt_deliveries", "decline_codes", "avs_codes", "issuer_segments")

# Estimates compared with their stated error bound.
APPROXIMATE = {"approx_paying_fans"}


def _job(name):
    return next(getattr(m, name) for m in (jobs, publish, streams) if hasattr(m, name))


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return float(v) if hasattr(v, "as_tuple") else v


def _close(a, b):
    """Equal values; numbers rounded to cents may differ by one where the last is a half."""
    if type(a) is not type(b) or not isinstance(a, float):
        return a == b
    rounded = max(abs(a), abs(b)) > 1 and a == round(a, 2) and b == round(b, 2)
    return abs(a - b) <= max(0.0101 if rounded else 0, 1e-9 * max(abs(a), abs(b)))


def _rows(rows):
    return sorted((tuple(map(_norm, r)) for r in rows), key=repr)


def _compare(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    files = flagged_attempts(spark, folder).inputFiles()
    con.execute(f"CREATE VIEW flagged AS SELECT * FROM read_parquet({[f.removeprefix('file://') for f in files]})")
    con.execute("CREATE VIEW base AS SELECT * FROM flagged WHERE is_payment AND is_analysis_eligible")
    expected = con.sql(reference_sql.statement(name)).fetchall()
    actual = _job(name)(spark, folder).collect()
    assert len(actual) == len(expected), name
    if name in APPROXIMATE:
        exp = {r[:2]: r for r in expected}
        for r in actual:
            e = exp[(r[0], r[1])]
            assert r[2] == e[2]
            assert abs(r[3] - e[3]) <= max(2 if e[3] < 40 else 0, 0.05 * e[3])
        return
    bad = [(x, y) for x, y in zip(_rows(actual), _rows(expected)) if not all(map(_close, x, y))]
    assert not bad, f"{name}: {bad[:3]}"


@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_sql(spark, sf001, name):
    _compare(spark, sf001, name)


@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_sql_on_odd_rows(spark, odd_feed_dir, name):
    _compare(spark, odd_feed_dir, name)
