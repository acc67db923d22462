"""Properties of the survival operators on generated follow-up rows, checked against brute force."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortspark.operators import inference, survival

ROWS = st.lists(
    st.tuples(st.integers(0, 40), st.integers(0, 1), st.integers(0, 2)),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, "time INT, event TINYINT, g INT")
    return df.repartition(partitions) if partitions else df


def brute_force_curve(rows):
    curves = {}
    for g in {r[2] for r in rows}:
        mine = [r for r in rows if r[2] == g]
        s = 1.0
        curve = {}
        for t in sorted({r[0] for r in mine}):
            n = sum(1 for r in mine if r[0] >= t)
            d = sum(1 for r in mine if r[0] == t and r[1] == 1)
            s *= 1.0 - d / n
            curve[t] = s
        curves[g] = curve
    return curves


@SETTINGS
@given(rows=ROWS)
def test_kaplan_meier_matches_brute_force_and_never_rises(spark, rows):
    got = defaultdict(dict)
    for r in survival.kaplan_meier(frame(spark, rows, 3), "g").collect():
        got[r.g][r.time] = r.survival
    want = brute_force_curve(rows)
    assert set(got) == set(want)
    for g, curve in want.items():
        assert sorted(got[g]) == sorted(curve)
        values = [got[g][t] for t in sorted(curve)]
        assert values == pytest.approx([curve[t] for t in sorted(curve)], abs=1e-12)
        assert all(a >= b for a, b in zip(values, values[1:]))


@SETTINGS
@given(rows=ROWS)
def test_band_contains_curve_and_time_zero_present(spark, rows):
    band = survival.kaplan_meier_ci(frame(spark, rows), "g").collect()
    groups = {r[2] for r in rows}
    assert {(r.g, r.time) for r in band if r.time == 0} == {(g, 0) for g in groups}
    for r in band:
        assert r.lower - 1e-12 <= r.survival <= r.upper + 1e-12
        if r.time == 0 and r.deaths == 0:
            assert r.at_risk == sum(1 for x in rows if x[2] == r.g)


@SETTINGS
@given(rows=ROWS, ticks=st.lists(st.integers(0, 45), min_size=1, max_size=5, unique=True))
def test_risk_table_adds_up(spark, rows, ticks):
    table = survival.risk_table(frame(spark, rows), "g", ticks).collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[2]] += 1
    assert len(table) == len(sizes) * len(ticks)
    for r in table:
        assert r.at_risk + r.events + r.censored == sizes[r.g]
        assert r.at_risk == sum(1 for x in rows if x[2] == r.g and x[0] > r.tick)


@SETTINGS
@given(rows=ROWS)
def test_event_table_risk_sets(spark, rows):
    for r in survival.event_table(frame(spark, rows, 5), "g").collect():
        assert r.at_risk == sum(1 for x in rows if x[2] == r.g and x[0] >= r.time)
        assert r.deaths == sum(1 for x in rows if x[2] == r.g and x[0] == r.time and x[1] == 1)


@SETTINGS
@given(rows=ROWS)
def test_partitioning_does_not_change_tests(spark, rows):
    one = inference.logrank(spark, frame(spark, rows, 1), "g").first()
    many = inference.logrank(spark, frame(spark, rows, 7), "g").first()
    assert (one.statistic, one.dof) == pytest.approx((many.statistic, many.dof), abs=1e-9)
    c1 = inference.chi_square(frame(spark, rows, 1), "g").first()
    c7 = inference.chi_square(frame(spark, rows, 7), "g").first()
    assert (c1.statistic, c1.statistic_uncorrected, c1.dof) == pytest.approx((c7.statistic, c7.statistic_uncorrected, c7.dof), abs=1e-9)


def test_chi_square_against_hand_formula(spark):
    rows = [(1, 1, 0)] * 5 + [(1, 0, 0)] * 7 + [(1, 1, 1)] * 2 + [(1, 0, 1)] * 9 + [(1, 1, 2)] * 4 + [(1, 0, 2)] * 1
    result = inference.chi_square(frame(spark, rows), "g").first()
    cells = {0: (7, 5), 1: (9, 2), 2: (1, 4)}
    n = sum(a + b for a, b in cells.values())
    col = (sum(a for a, _ in cells.values()), sum(b for _, b in cells.values()))
    stat = sum((o - (a + b) * col[j] / n) ** 2 / ((a + b) * col[j] / n) for a, b in cells.values() for j, o in enumerate((a, b)))
    assert result.dof == 2
    assert result.statistic == pytest.approx(stat, abs=1e-9)
    assert result.statistic_uncorrected == pytest.approx(stat, abs=1e-9)


@SETTINGS
@given(rows=ROWS)
def test_counted_rows_give_the_same_results(spark, rows):
    raw = frame(spark, rows)
    counted = raw.groupBy("g", "time", "event").count().withColumnRenamed("count", "w")
    a = sorted(tuple(r) for r in survival.kaplan_meier_ci(raw, "g").collect())
    b = sorted(tuple(r) for r in survival.kaplan_meier_ci(counted, "g", weight="w").collect())
    assert a == b
    assert sorted(map(tuple, survival.risk_table(raw, "g", [0, 10, 30]).collect())) == sorted(
        map(tuple, survival.risk_table(counted, "g", [0, 10, 30], weight="w").collect())
    )
    assert survival.life_table(raw).collect() == survival.life_table(counted, weight="w").collect()
    one = inference.logrank(spark, raw, "g").first()
    two = inference.logrank(spark, counted, "g", weight="w").first()
    assert one.statistic == pytest.approx(two.statistic, abs=1e-9)
    c1 = inference.chi_square(raw, "g").first()
    c2 = inference.chi_square(counted, "g", weight="w").first()
    assert (c1.statistic, c1.dof) == pytest.approx((c2.statistic, c2.dof), abs=1e-9)


def brute_logrank_sums(rows, groups):
    k = len(groups)
    z, v = [0.0] * k, [[0.0] * k for _ in range(k)]
    for t in sorted({r[0] for r in rows}):
        n = [sum(1 for r in rows if r[2] == g and r[0] >= t) for g in groups]
        d = [sum(1 for r in rows if r[2] == g and r[0] == t and r[1] == 1) for g in groups]
        N, D = sum(n), sum(d)
        if D == 0:
            continue
        for i in range(k):
            z[i] += d[i] - D * n[i] / N
            for j in range(k):
                if N > 1:
                    v[i][j] += D * (N - D) / (N - 1) * (n[i] / N) * ((1.0 if i == j else 0.0) - n[j] / N)
    return z, v


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 30), st.integers(0, 1), st.integers(0, 2), st.integers(0, 1)), min_size=2, max_size=60))
def test_stratified_logrank_matches_brute_force(spark, rows):
    import numpy as np

    df = spark.createDataFrame(rows, "time INT, event TINYINT, g INT, s INT")
    got = {r.stratum: r for r in inference.stratified_logrank(spark, df, "g", "s").collect()}
    groups = sorted({r[2] for r in rows})
    z_all, v_all = np.zeros(len(groups)), np.zeros((len(groups), len(groups)))
    for s in sorted({r[3] for r in rows}):
        mine = [(t, e, g) for t, e, g, q in rows if q == s]
        z, v = brute_logrank_sums(mine, groups)
        z_all, v_all = z_all + np.array(z), v_all + np.array(v)
        single = inference.logrank(spark, df.where(f"s = {s}"), "g").first()
        assert got[str(s)].statistic == pytest.approx(single.statistic, abs=1e-9)
        assert got[str(s)].dof == single.dof
    k = len(groups)
    expected = 0.0 if k < 2 else float(z_all[: k - 1] @ np.linalg.pinv(v_all[: k - 1, : k - 1]) @ z_all[: k - 1])
    assert got["stratified"].statistic == pytest.approx(expected, abs=1e-9)
    assert got["stratified"].dof == max(k - 1, 0)
