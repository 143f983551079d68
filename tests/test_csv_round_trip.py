"""CSV fields written with the quoting rules and parsed by Spark come back exactly."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ingot.sources.feed_lines import LINE_PATTERN, field_value, split_fields

# Made-up field text, biased towards the characters that need quoting.
FIELD = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\t')), max_size=6),
)


def to_csv(fields):
    out = []
    for f in fields:
        if f is None:
            out.append("")
        elif f == "" or any(c in f for c in ',"'):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=200, max_size=200))
def test_round_trip(spark, rows):
    lines = [(i, to_csv(fields)) for i, fields in enumerate(rows)]
    df = spark.createDataFrame(lines, "i int, line string")
    parsed = df.select(
        "i",
        F.col("line").rlike(LINE_PATTERN).alias("ok"),
        F.transform(split_fields(F.col("line")), field_value).alias("fields"),
    ).collect()
    for r in parsed:
        assert r.ok
        assert list(r.fields) == rows[r.i]
