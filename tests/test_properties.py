"""Property tests: the column parsers against plain-Python readings of the same rules."""

import math
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from stratus.functions.text import digits_to_long, parse_price, parse_rating, strip
from stratus.sources.payloads import time_is_valid

PY_DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
WHITE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def py_strip(t):
    return t.strip(WHITE)


def py_digits(t):
    d = "".join(ch for ch in (t or "") if "0" <= ch <= "9")
    if not d:
        return None
    v = int(d)
    return v if v < 2 ** 63 else None


def py_number(t):
    t = py_strip(t)
    if not PY_DECIMAL.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_price(t):
    v = py_number((t or "").replace("$", ""))
    return 0.0 if v is None else v


def py_rating(t):
    v = py_number(t or "")
    return v if v is not None and 1.0 <= v <= 5.0 else None


catalog_text = st.one_of(
    st.text(max_size=12),
    st.from_regex(r"\s*\$?[0-9]{0,4}([.,][0-9]{0,3})?[+M]?\s*", fullmatch=True),
    st.sampled_from(["NaN", "19", "Free", "Everyone", "$1,000", "3.0M", "-5", "1e3", "inf", " 4.1 ", "\t5　"]),
)

SETTINGS = settings(max_examples=15, deadline=None)


@SETTINGS
@given(st.lists(st.one_of(st.none(), catalog_text), min_size=1, max_size=40))
def test_catalog_parsers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = df.select("i", digits_to_long(F.col("t")).alias("d"), parse_price(F.col("t")).alias("p"),
                    parse_rating(F.col("t")).alias("r"), strip(F.col("t")).alias("s")).collect()
    for row in sorted(got):
        t = values[row.i]
        assert row.d == py_digits(t), t
        assert row.p == py_price(t), t
        assert row.r == py_rating(t), t
        assert row.s == (None if t is None else py_strip(t)), t


time_text = st.one_of(
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?", fullmatch=True),
    st.text(max_size=20),
)


@SETTINGS
@given(st.lists(time_text, min_size=1, max_size=40))
def test_time_validity_matches_the_calendar(spark, values):
    import datetime as dt

    def valid(t):
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(:(\d{2}))?", t, re.ASCII)
        if not m:
            return False
        try:
            dt.datetime(*(int(m.group(i)) for i in range(1, 6)), int(m.group(7) or 0))
        except ValueError:
            return False
        return True

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    for row in df.select("i", time_is_valid(F.col("t")).alias("ok")).collect():
        assert row.ok == valid(values[row.i]), values[row.i]
