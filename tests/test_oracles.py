"""Jobs against their DuckDB statements, over real and deliberately odd tables."""

from collections import Counter
from datetime import date, datetime

import duckdb
import pytest

from changelane.plans import jobs
from changelane.plans.oracles import oracle_queries

TABLES = ("change_log", "key_rules", "capture_list", "orders", "lineitem")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v.isoformat()
    return v


def _duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job", sorted(oracle_queries()))
def test_job_matches_oracle(spark, request, folder, job):
    base = request.getfixturevalue(folder)
    df = getattr(jobs, f"{job}_job")(spark, base)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in _duck(base, oracle_queries()[job]))
    assert got == want
