"""Collectors over typed change records against keying their envelope text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from changelane.operators.envelopes import business_envelope_text, raw_envelope_text
from changelane.operators.keys import with_keys
from changelane.plans import jobs


def _expected(spark, base, tables, entries, raw):
    want = Counter()
    for n in tables:
        df = jobs.typed(spark, base, n)
        full = F.concat(F.col("source.db"), F.lit("."), F.col("source.table"))
        df = df.where(F.col("source").isNull() | F.coalesce(full.isin(list(entries)), F.lit(False)))
        text = raw_envelope_text(df) if raw else business_envelope_text(df)
        env = df.select(F.lit(n).alias("input"), F.col("source.file").alias("file"),
                        F.col("source.pos").alias("pos"), text.alias("value"))
        k = with_keys(env, jobs.rules(spark, base)).select("input", "file", "pos", "key", "key_kind", "value")
        want.update(tuple(r) for r in k.collect())
    return want


@pytest.mark.parametrize("name,raw", [("business_collector", False), ("raw_collector", True)])
def test_typed_collectors(spark, odd_dir, name, raw):
    tables = jobs.TYPED_TABLES if not raw else ("student_changes", "clue_extend_changes")
    entries = jobs.RAW_CAPTURE if raw else jobs.capture_entries(spark, odd_dir)
    got = Counter(tuple(r) for r in getattr(jobs, f"{name}_job")(spark, odd_dir).collect())
    want = _expected(spark, odd_dir, tables, entries, raw)
    if raw:
        assert set(got) == set(want) and all(got[k] >= v for k, v in want.items())
    else:
        assert got == want
    assert not any(r[5] and '"db":"crm_archive"' in r[5] for r in got)
