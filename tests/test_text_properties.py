"""The text rules in Spark agree with their plain-Python statement on generated strings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ghgframe.functions.text import county_key, number_text, state_code, whole_number

NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$", re.ASCII)

# pieces the generated text is made of: letters, digits, signs, separators and
# every kind of white space the rules must strip (all invented for the test)
PIECES = st.sampled_from(["a", "Z", "é", "é", "0", "7", "42", ".", ",", "+", "-", "e",
                          "E", " ", "\t", " ", " ", "　", "\n", " county",
                          " COUNTY", "County", "NaN", "n/a", "5d", "0x1"])
TEXT = st.lists(PIECES, max_size=8).map("".join)


def py_strip(s: str) -> str:
    return s.strip()


def py_number(s: str | None):
    if s is None:
        return None
    t = py_strip(s)
    return float(t) if NUMBER.match(t) else None


def py_whole(s: str | None):
    v = py_number(s)
    return int(v) if v is not None and v == int(v) and abs(v) < 2 ** 31 else None


def py_county(s: str | None):
    return None if s is None else py_strip(s.upper().replace(" COUNTY", ""))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_rules_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(county_key("t").alias("c"), number_text("t").alias("n"),
                    whole_number("t").alias("w"), state_code("t").alias("s")).collect()
    for v, r in zip(values, got):
        assert r["c"] == py_county(v), (v, r["c"])
        assert r["n"] == py_number(v), (v, r["n"])
        assert r["w"] == py_whole(v), (v, r["w"])
        assert r["s"] == (None if v is None else py_strip(v).upper()), (v, r["s"])
