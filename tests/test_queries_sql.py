"""Every table query against its DuckDB statement, over the given Parquet tables."""

import pytest
from vitalstats.plans import queries as q


def test_preview_rows_come_from_the_joined_table(spark, data_root):
    path = f"{data_root}/odd"
    preview = [tuple(r) for r in q.preview_joined(spark, path).collect()]
    joined = q._joined_all(spark, path)
    assert len(preview) == 5
    for row in set(preview):
        matches = joined.where(" AND ".join(
            f"`{c}` <=> {repr(v) if isinstance(v, str) else ('NULL' if v is None else v)}"
            for c, v in zip(joined.columns, row))).count()
        assert matches >= preview.count(row)


def test_top_causes_ranks_are_dense_and_ordered(spark, data_root):
    rows = q.top_causes(spark, f"{data_root}/odd").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["Year"], r["Sex"], r["age_group_category"]), []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in members] == list(range(1, len(members) + 1))
        assert len(members) <= 10
        pairs = [(-r["death_percentage"], r["Cause_code"]) for r in members]
        assert pairs == sorted(pairs)


def test_cause_shares_sum_to_one(spark, data_root):
    rows = q.cause_share(spark, f"{data_root}/odd").collect()
    totals = {}
    for r in rows:
        if r["share"] is not None:
            key = (r["Year"], r["Sex"], r["age_group_category"])
            totals[key] = totals.get(key, 0.0) + r["share"]
    assert totals and all(abs(t - 1.0) < 1e-9 for t in totals.values())
