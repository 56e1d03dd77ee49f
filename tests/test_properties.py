"""Properties: the lenient cast agrees with a plain-Python statement of the
rule on generated text; deduplication is idempotent, key-unique, returns
input rows and ignores partitioning."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions import lenient_int
from reelhouse.operators.dedup import keep_first


def python_lenient(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t, flags=re.ASCII):
        return None
    whole = re.match(r"[+-]?\d*", t).group(0)
    if whole in ("", "+", "-"):
        whole += "0"
    v = int(whole)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


YEARISH = st.one_of(
    st.text(alphabet=" \t+-.0123456789eE_xN/A", max_size=14),
    st.integers(-3_000_000_000, 3_000_000_000).map(str),
    st.floats(allow_nan=False, allow_infinity=False).map(lambda f: f"{f:.3f}"),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(YEARISH, min_size=1, max_size=40))
def test_lenient_int_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["y"] for r in df.select(lenient_int("v").alias("y")).collect()]
    assert got == [python_lenient(t) for t in texts]


ROWS = st.lists(st.tuples(st.sampled_from(["a", "A", " a", "b", None]), st.integers(0, 5), st.integers(0, 50),
                          st.text(max_size=3)), min_size=1, max_size=60)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_dedup_laws(spark, rows):
    df = spark.createDataFrame(rows, "k string, f int, r int, v string")
    order = [F.col("f").asc(), F.col("r").asc(), F.col("v").asc()]
    once = keep_first(df, ["k"], order)
    got = sorted(map(tuple, once.collect()), key=repr)
    assert sorted(map(tuple, keep_first(once, ["k"], order).collect()), key=repr) == got
    keys = [r[0] for r in got]
    assert len(keys) == len(set(keys))
    assert set(got) <= set(rows)
    assert sorted(map(tuple, keep_first(df.repartition(3), ["k"], order).collect()), key=repr) == got
    want = {}
    for row in sorted(rows, key=lambda t: (t[1], t[2], t[3])):
        want.setdefault(row[0], row)
    assert set(got) == set(want.values())
