"""The wire format: lenient decoding and a lossless round trip."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from linkpulse.functions.messages import decode_messages, encode_messages
from linkpulse.schemas import POSITION_SCHEMA


def decode_one(spark, payload):
    records = spark.createDataFrame([(payload.encode() if payload is not None else None,)], "value binary")
    return decode_messages(records).collect()[0].asDict()


def test_number_in_text_field_keeps_its_text(spark):
    row = decode_one(spark, '{"name":7,"link":"N1I1","speed":0.1}')
    assert row["name"] == "7" and row["link"] == "N1I1"
    assert abs(row["speed"] - 0.1) < 1e-7


def test_extra_field_is_ignored(spark):
    assert decode_one(spark, '{"name":"7","extra":1}')["name"] == "7"


def test_wrong_type_nulls_one_field_only(spark):
    row = decode_one(spark, '{"name":"7","speed":"fast","link":"N1I1"}')
    assert row["name"] == "7" and row["link"] == "N1I1" and row["speed"] is None


def test_nan_text_is_not_a_speed(spark):
    assert decode_one(spark, '{"name":"7","speed":"NaN"}')["speed"] is None


def test_bad_payloads_give_all_null_rows(spark):
    # Made-up broken payloads: an all-null object, non-JSON text, a cut-off object, a null value.
    for payload in ['{"name":null,"link":null}', "not json", '{"name": "24", "time": "30/04/2026 23:4', None, "{}"]:
        assert all(v is None for v in decode_one(spark, payload).values())


def test_day_first_times(spark):
    assert decode_one(spark, '{"time":"1/9/2024 0:0:0"}')["time"] == dt.datetime(2024, 9, 1)
    assert decode_one(spark, '{"time":"31/09/2024 00:00:00"}')["time"] is None
    assert decode_one(spark, '{"time":"junk"}')["time"] is None


def test_encoding_writes_explicit_nulls_and_padded_time(spark):
    rows = [("0", "N1", "S1", dt.datetime(2024, 9, 30, 23, 59, 55), "N1I1", 350.0, -1.0, None)]
    value = encode_messages(spark.createDataFrame(rows, POSITION_SCHEMA)).collect()[0]["value"]
    assert value == (
        '{"name":"0","origin":"N1","destination":"S1","time":"30/09/2024 23:59:55",'
        '"link":"N1I1","position":350.0,"spacing":-1.0,"speed":null}'
    )


texts = st.one_of(st.none(), st.text(max_size=12))
floats = st.one_of(st.none(), st.floats(width=32, allow_nan=False, allow_infinity=False))
instants = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 1, 1)).map(lambda d: d.replace(microsecond=0)))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(texts, texts, texts, instants, texts, floats, floats, floats), min_size=1, max_size=20))
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, POSITION_SCHEMA)
    back = decode_messages(encode_messages(df).selectExpr("CAST(value AS BINARY) AS value"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_nested_value_in_text_field_is_null_but_text_like_it_stays(spark):
    # Made-up payloads: an object, an array, and strings that look like them.
    row = decode_one(spark, '{"name":{"a":1},"link":[1],"origin":"{x}","destination":"[1]"}')
    assert (row["name"], row["link"], row["origin"], row["destination"]) == (None, None, "{x}", "[1]")


def test_text_after_the_object_makes_a_payload_unparsable(spark):
    # Made-up payloads with trailing text; the last two are whole objects.
    for junk in (" junk", " }", "] }", '{"name":"8"}', ",1"):
        assert all(v is None for v in decode_one(spark, '{"name":"7"}' + junk).values()), junk
    assert decode_one(spark, '{"name":"7"} \n')["name"] == "7"
    assert decode_one(spark, '{"name":"}","extra":{"a":1}}')["name"] == "}"


def test_quarantine_lists_nested_and_trailing_text(spark):
    from linkpulse.operators.topic_audit import undecodable

    payloads = ['{"name":{"a":1}}', '{"name":"7"} junk', '{"name":"7"}']  # made up
    records = spark.createDataFrame(
        [("t", 0, i, p.encode(), None) for i, p in enumerate(payloads)],
        "topic string, partition int, offset bigint, value binary, timestamp timestamp",
    )
    assert sorted((r["offset"], r["reason"]) for r in undecodable(records).collect()) == [(0, "no_fields"), (1, "unparsable")]
