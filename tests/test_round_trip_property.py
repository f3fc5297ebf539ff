"""Property: formatting a record as text and parsing it back gives the same values."""
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowlab.functions.records import format_record, parse_records
from flowlab.schema import RECORD_FIELDS, field_type

TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\'\r\tZ.é-_0')), min_size=1, max_size=12))
NUMBER = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))


@st.composite
def records(draw):
    return tuple(draw(NUMBER) if field_type(c).simpleString() == "double" else draw(TEXT) for c in RECORD_FIELDS)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(records(), min_size=1, max_size=8))
def test_format_parse_round_trip(spark, rows):
    schema = ", ".join(f"`{c}` {field_type(c).simpleString()}" for c in RECORD_FIELDS)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"i int, {schema}")
    back = {r["i"]: r for r in parse_records(df.select("i", format_record().alias("line")), "line",
                                             keep=["i"]).collect()}
    for i, r in enumerate(rows):
        for c, want in zip(RECORD_FIELDS, r):
            got = back[i][c]
            if want == "":
                want = None
            if isinstance(want, float) and math.isnan(want):
                assert isinstance(got, float) and math.isnan(got), (c, want, got)
            else:
                assert got == want, (c, want, got)
