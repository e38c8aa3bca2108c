"""Properties of the summaries and plan checks at sf0.01."""

from __future__ import annotations

import contextlib
import io
from collections import defaultdict

from marquee.plans import summaries

KEY = ("run_id", "source", "date_for", "variant_key")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_breakdowns_add_up_to_variant_totals(spark, sf001):
    variants = {tuple(r[k] for k in KEY): r for r in summaries.variant_summary(spark, sf001).collect()}
    for breakdown in (summaries.city_summary(spark, sf001), summaries.chain_summary(spark, sf001)):
        sums = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
        for r in breakdown.collect():
            acc = sums[tuple(r[k] for k in KEY)]
            for i, c in enumerate(("shows", "sold", "total_seats", "fastfilling", "housefull")):
                acc[i] += r[c]
            acc[5] += round(r["gross"] * 100)
        assert set(sums) == set(variants)
        for k, acc in sums.items():
            v = variants[k]
            assert acc[:5] == [v["shows"], v["sold"], v["total_seats"], v["fastfilling"], v["housefull"]]
            assert acc[5] == round(v["gross"] * 100)


def test_shuffle_partitions_change_nothing(spark, sf001):
    before = sorted(map(tuple, summaries.city_summary(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, summaries.city_summary(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
