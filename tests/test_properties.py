"""Property checks of the change and fill operators against plain Python."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from coinfold.operators.timeseries import add_changes, forward_fill

values = st.lists(st.one_of(st.none(), st.sampled_from([0.0, 1.0, -2.0]),
                            st.floats(min_value=-1e3, max_value=1e3, allow_nan=False)),
                  min_size=1, max_size=12)


def _changes(xs):
    out, last, prev = [], None, None
    for x in xs:
        cur = x if x is not None else last
        if cur is None or prev is None:
            out.append(0.0)
        elif prev == 0:
            out.append(math.inf if cur > 0 else -math.inf if cur < 0 else 0.0)
        else:
            out.append((cur / prev - 1) * 100)
        last = cur if cur is not None else last
        prev = cur
    return out


@settings(max_examples=25, deadline=None)
@given(xs=values)
def test_changes_and_fill_match_plain_python(spark, xs):
    df = spark.createDataFrame([("a", i, x) for i, x in enumerate(xs)], "k string, t int, x double")
    got = [r.x_change for r in add_changes(df, ["k"], "t", ["x"]).orderBy("t").collect()]
    want = _changes(xs)
    for g, w in zip(got, want):
        if math.isinf(w):
            assert g == w
        else:
            assert math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9)
    filled = [r.x for r in forward_fill(df, ["k"], "t", ["x"]).orderBy("t").collect()]
    last, expect = None, []
    for x in xs:
        last = x if x is not None else last
        expect.append(last)
    assert filled == expect
