"""The landing dialect gives back any text it wrote (property test)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailstar.sources.csv import read_csv, write_csv

# Text made of the characters that trouble CSV: the delimiter, quotes,
# line breaks, padding, plus accented and other non-ASCII letters.
TRICKY = st.text(alphabet=st.sampled_from(list(';"\n\r ,\\Nxyz\tçãéÿ€ßǅ')), max_size=12)
ROWS = st.lists(st.tuples(st.integers(-(2**62), 2**62), st.none() | TRICKY, st.none() | TRICKY), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_round_trip(spark, tmp_path_factory, rows):
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    path = str(tmp_path_factory.mktemp("csv") / "t.csv")
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
