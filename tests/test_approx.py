"""Approximate queries against exact counts, within their stated error."""

import math

import pytest

from repopulse import jobs
from repopulse.plans.log_audit import EXACT_DISTINCT_PER_DAY_SQL, EXACT_MESSAGES_PER_ID_SQL
from tests.support import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_repositories_per_day(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = {r["day"]: r["repos"] for r in jobs.approx_distinct_repositories_per_day(spark, source).collect()}
    exact = dict(duck(source).execute(EXACT_DISTINCT_PER_DAY_SQL).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n, day
        else:
            assert abs(got[day] - n) <= 0.05 * n, day


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hot_repositories(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = {r["id"]: (r["messages"], r["share"]) for r in jobs.approx_hot_repositories(spark, source).collect()}
    exact = dict(duck(source).execute(EXACT_MESSAGES_PER_ID_SQL).fetchall())
    total = sum(exact.values())
    for id_, n in exact.items():
        if n >= 0.01 * total:
            assert id_ in got
        if n < 0.005 * total:
            assert id_ not in got
    for id_, (messages, share) in got.items():
        assert abs(messages - exact[id_]) <= 0.001 * total
        assert share == pytest.approx(messages / total)


def test_star_percentiles(spark, data_root):
    source = f"{data_root}/sf0.01"
    got = {r["language"]: r for r in jobs.approx_star_percentiles_by_language(spark, source).collect()}
    rows = duck(source).execute(
        "SELECT language, list(stars ORDER BY stars) FROM repo_state WHERE stars IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {r[0] for r in rows}
    for language, values in rows:
        n = len(values)
        row = got[language]
        assert row["repos"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (language, col)
            assert any(abs(r - target) <= slack for r in ranks), (language, col, ranks, target)
