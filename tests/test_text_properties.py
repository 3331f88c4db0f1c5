"""Text handling against Python's own rules: CSV quoting and white-space stripping."""

from __future__ import annotations

import csv
import io
import sys

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellarlens.functions.text import strip_text
from cellarlens.sources.csv_lines import _fields

SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
field = st.text(alphabet=st.sampled_from(list('ab ,"xé1')), max_size=8)


@SETTINGS
@given(rows=st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=8))
def test_field_split_matches_python_csv(spark, rows):
    lines = []
    for row in rows:
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(row)
        lines.append(out.getvalue())
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r[0] for r in df.select(_fields(F.col("line"))).collect()]
    want = [next(csv.reader([line])) if line else [""] for line in lines]
    assert got == want


def test_strip_matches_python_for_every_space_character(spark):
    spaces = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    texts = [f"{s}a {s} b{s}" for s in spaces]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(strip_text("s")).collect()]
    assert got == [t.strip() for t in texts]
