"""Properties over generated observations."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from linkpulse.operators.link_stats import link_stats, merge_link_stats, partial_link_stats

BASE = dt.datetime(2026, 4, 1, 0, 0, 0)
SCHEMA = "name string, time timestamp, link string, position float, speed float, part int"

rows = st.lists(
    st.tuples(
        st.sampled_from(["0", "1", "2", " 2"]),
        st.integers(0, 3).map(lambda i: BASE + dt.timedelta(seconds=5 * i)),
        st.sampled_from(["A", "B", "trip_end", None]),
        st.one_of(st.none(), st.sampled_from([0.0, 10.5, 250.0, -1.0])),
        st.one_of(st.none(), st.sampled_from([0.0, 1.5, 12.25, -1.0])),
        st.integers(0, 2),
    ),
    min_size=1,
    max_size=25,
)


def as_set(df):
    return sorted(map(repr, df.collect()))


@settings(max_examples=5, deadline=None)
@given(rows)
def test_partials_merge_to_the_single_batch_answer(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    partials = None
    for part in range(3):
        p = partial_link_stats(df.where(F.col("part") == part))
        partials = p if partials is None else partials.unionByName(p)
    merged = merge_link_stats(partials)
    assert as_set(merged) == as_set(link_stats(df))
    assert merged.agg(F.sum("vcount")).first()[0] == len(data)
