"""The block-pair kernel of the gauge correlation against a brute-force
per-pair computation, on random series with ties and constant stretches."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tideline.operators.correlation import block_pair_correlation


def brute_force(series: dict[str, dict[int, float]], a: str, b: str) -> tuple[int, float | None]:
    hours = sorted(set(series[a]) & set(series[b]))
    x = np.array([series[a][h] for h in hours])
    y = np.array([series[b][h] for h in hours])
    if len(hours) < 2 or x.min() == x.max() or y.min() == y.max():
        return len(hours), None
    return len(hours), float(np.corrcoef(x, y)[0, 1])


@st.composite
def two_blocks(draw):
    n_a = draw(st.integers(1, 4))
    n_b = draw(st.integers(0, 4))
    same = draw(st.booleans())
    names = [f"{i:03d}" for i in range(n_a + (0 if same else n_b))]
    blocks = {s: (0 if same or i < n_a else 1) for i, s in enumerate(names)}
    series = {}
    for s in names:
        hours = draw(st.sets(st.integers(0, 30), max_size=20))
        # Few distinct values, so ties and constant overlaps are common.
        series[s] = {h: draw(st.sampled_from([0.1, 0.2, 0.3, 1.7, -4.25])) for h in hours}
    return series, blocks, (0, 0) if same else (0, 1)


@settings(max_examples=150, deadline=None)
@given(two_blocks())
def test_block_pair_matches_brute_force(case):
    series, blocks, key = case
    rows = [(s, blocks[s], h, v) for s, vals in series.items() for h, v in vals.items()]
    pdf = pd.DataFrame(rows, columns=["station", "block", "hour", "value"])
    out = block_pair_correlation(key, pdf)
    lo, hi = key
    first = sorted(s for s in series if blocks[s] == lo and series[s])
    second = first if lo == hi else sorted(s for s in series if blocks[s] == hi and series[s])
    expected = {(min(a, b), max(a, b)) for a in first for b in second if a != b}
    got = {(r.station_a, r.station_b): (r.n, r.r) for r in out.itertuples()}
    assert set(got) == expected
    for (a, b), (n, r) in got.items():
        bn, br = brute_force(series, a, b)
        assert n == bn
        if br is None:
            assert r is None or math.isnan(r)
        else:
            assert math.isclose(r, br, rel_tol=1e-9, abs_tol=1e-12)
