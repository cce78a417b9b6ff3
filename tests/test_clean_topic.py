"""The clean topic: mended links, rejected messages kept as they were, nothing lost over a restart."""

import json

from linkpulse.sources.topic import TopicSink, TopicSource
from linkpulse.streaming.clean import CLEAN_TOPIC, REJECTED_TOPIC, clean_topic, mend_links
from linkpulse.streaming.runner import run_available


def roads(spark, *links):
    return spark.createDataFrame([(link,) for link in links], "link string")


def test_links_are_spelt_as_the_network_does(spark):
    seen = ["AB", "Ab", "aB ", " trip_END", "ab\t", "É", "é", "", None]
    rows = spark.createDataFrame(list(enumerate(seen)), "i int, link string")
    mended = dict(map(tuple, mend_links(rows, roads(spark, "AB", "Ab", "É")).collect()))
    assert [mended[i] for i in range(len(seen))] == ["AB", "Ab", "AB", "trip_end", None, "É", None, None, None]


def land(spark, folder, values):
    rows = spark.createDataFrame([(None if v is None else bytearray(v, "utf-8"),) for v in values], "value binary")
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_every_message_reaches_one_topic_also_after_a_restart(spark, scratch):
    # Made up for the test: one usable message, and ones without a name, a known link, an object or a value.
    good = {"name": 7, "time": "1/4/2026 0:3:5", "link": "ab ", "speed": 1.5, "more": 1}
    bad = [json.dumps({**good, "name": None}), json.dumps({**good, "link": "XY"}), "not json", None]
    sink, source = TopicSink(path=f"{scratch}/out"), TopicSource(path=f"{scratch}/topic", max_files_per_trigger=1)
    for start in (1, 2):
        land(spark, source.path, [json.dumps(good), json.dumps(good), *bad])
        run_available(clean_topic(spark, source, roads(spark, "AB"), sink, f"{scratch}/checkpoint"))
        sent = [(r["topic"], r["value"] and bytes(r["value"]).decode()) for r in spark.read.parquet(sink.path).collect()]
        assert sorted((v for t, v in sent if t == REJECTED_TOPIC), key=str) == sorted(bad * start, key=str)
        assert [json.loads(v) for t, v in sent if t == CLEAN_TOPIC] == 2 * start * [
            {"name": "7", "origin": None, "destination": None, "time": "01/04/2026 00:03:05", "link": "AB", "position": None, "spacing": None, "speed": 1.5}
        ]
