"""Gap filling equals a brute-force dense computation on random series.

Each example builds several keys with random observed buckets (some
measures null) and compares every gap-filling operator with a plain
Python loop over the dense grid.  Input order and partitioning must not
matter.
"""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationflow.operators import timeseries as ts

STEP = 600
BASE = 1_700_000_400  # a multiple of 600

series_strategy = st.lists(
    st.tuples(
        st.integers(0, 3),  # key
        st.integers(0, 30),  # bucket index
        st.one_of(st.none(), st.integers(0, 40)),  # measure a
        st.one_of(st.none(), st.integers(0, 40)),  # measure b
    ),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


def _ts(i):
    return dt.datetime.fromtimestamp(BASE + i * STEP, dt.timezone.utc).replace(tzinfo=None)


def _dense(rows):
    """Per key: list of (index, {measure: value}) for every grid bucket."""
    out = {}
    for key in {r[0] for r in rows}:
        obs = {r[1]: {"a": r[2], "b": r[3]} for r in rows if r[0] == key}
        lo, hi = min(obs), max(obs)
        out[key] = [(i, obs.get(i)) for i in range(lo, hi + 1)]
    return out


def _neighbours(grid, pos, m):
    before = next(
        ((i, v[m]) for i, v in reversed(grid[:pos]) if v is not None and v[m] is not None), None
    )
    after = next(
        ((i, v[m]) for i, v in grid[pos + 1 :] if v is not None and v[m] is not None), None
    )
    return before, after


def _expected(rows, method):
    out = {}
    for key, grid in _dense(rows).items():
        for pos, (i, v) in enumerate(grid):
            vals = []
            for m in ("a", "b"):
                own = None if v is None else v[m]
                before, after = _neighbours(grid, pos, m)
                if own is not None:
                    vals.append(float(own))
                elif before and after:
                    if method == "midpoint":
                        vals.append((before[1] + after[1]) / 2)
                    elif method == "linear":
                        vals.append(before[1] + (i - before[0]) * (after[1] - before[1]) / (after[0] - before[0]))
                    elif method == "forward":
                        vals.append(float(before[1]))
                    else:
                        vals.append(float(after[1]))
                elif method == "forward" and before:
                    vals.append(float(before[1]))
                elif method == "next" and after:
                    vals.append(float(after[1]))
                else:
                    vals.append(None)
            if method == "next":
                vals = [float(a[1]) if (a := _neighbours(grid, pos, m)[1]) else None for m in ("a", "b")]
            if method == "forward":
                vals = []
                for m in ("a", "b"):
                    own = None if v is None else v[m]
                    before = _neighbours(grid, pos, m)[0]
                    vals.append(float(own) if own is not None else (float(before[1]) if before else None))
            out[(key, _ts(i))] = tuple(vals)
    return out


def _close(x, y):
    if x is None or y is None:
        return x is None and y is None
    return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)


def _f(x):
    return None if x is None else float(x)


def _frame(spark, rows, partitions):
    df = spark.createDataFrame(
        [(k, _ts(i), _f(a), _f(b)) for k, i, a, b in reversed(rows)],
        "k bigint, bucket_ts timestamp, a double, b double",
    )
    return df.repartition(partitions)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=series_strategy, partitions=st.integers(1, 5))
def test_fill_operators_match_brute_force(spark, rows, partitions):
    buckets = _frame(spark, rows, partitions)
    ops = {
        "midpoint": ts.fill_gaps(buckets, "k", measures=("a", "b")),
        "linear": ts.fill_gaps(buckets, "k", measures=("a", "b"), method="linear"),
        "forward": ts.forward_fill(buckets, "k", measures=("a", "b")),
        "next": ts.next_known(buckets, "k", measures=("a", "b")),
    }
    for method, df in ops.items():
        got = {(r.k, r.bucket_ts): (r.a, r.b) for r in df.collect()}
        want = _expected(rows, method)
        assert set(got) == set(want), method
        for key, vals in want.items():
            assert all(_close(x, y) for x, y in zip(got[key], vals)), (method, key, got[key], vals)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=series_strategy)
def test_spine_gaps_and_grid_are_consistent(spark, rows):
    buckets = _frame(spark, rows, 3)
    dense = _dense(rows)
    spine = {(r.k, r.bucket_ts) for r in ts.time_spine(buckets, "k").collect()}
    assert spine == {(k, _ts(i)) for k, grid in dense.items() for i, _ in grid}
    gaps = ts.series_gaps(buckets, "k").collect()
    missing = sum(g.missing_buckets for g in gaps)
    assert missing == sum(1 for grid in dense.values() for _, v in grid if v is None)
    grid = ts.status_grid(buckets, "k", measures=("a", "b")).collect()
    assert len(grid) == len(spine)
    firsts = {k: _ts(g[0][0]) for k, g in dense.items()}
    lasts = {k: _ts(g[-1][0]) for k, g in dense.items()}
    for r in grid:
        assert (r.time_before is None) == (r.bucket_ts == firsts[r.k])
        assert (r.time_after is None) == (r.bucket_ts == lasts[r.k])
    aligned = ts.align_to_spine(ts.time_spine(buckets, "k"), buckets, "k").collect()
    assert sorted((r.k, r.bucket_ts, str(r.a)) for r in aligned) == sorted((r.k, r.bucket_ts, str(r.a_actual)) for r in grid)
