"""Language identification on small texts made up for the test, and on held-out documents."""

import math
import os
import random
import zlib

from linkpulse.llm import language, queries

ENGLISH = "the cat and the dog went over to that other house with their father when this weather was rather bad".split()
GERMAN = "der hund und die katze gingen nach dem regen schnell durch den garten zurück zu ihrem schönen alten haus".split()


def texts(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=8)) for _ in range(n)]


def test_languages_are_told_apart(spark):
    rows = [(i, t, "en") for i, t in enumerate(texts(ENGLISH, 100, 1))] + [(i + 100, t, "de") for i, t in enumerate(texts(GERMAN, 100, 2))]
    # Made up: nulls, no letters, numerals that are no digits, one long word, another language, a repeated row.
    odd = [(900, None, "en"), (901, "", None), (902, "12 ² _ ½ 3!", None), (903, "Hund²", None), (904, "und" * 20_000, None), (905, "кошка и собака шли домой", None), (0, rows[0][1], "en")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "doc_id bigint, text string, lang string, nats double")
    found = {r["doc_id"]: r for r in language.identify_languages(docs, usual=1.0).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {900, 901, 902}
    assert found[903]["lang_pred"] == found[904]["lang_pred"] == "de"
    assert not found[905]["accepted"] and all(found[i]["accepted"] for i, *_ in rows if not found[i]["held_out"])
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for i, r in found.items())


def test_chances_of_all_letters_add_up(spark):
    docs = spark.createDataFrame([("en", t) for t in texts(ENGLISH, 20, 3)] + [(None, "zzz")], "lang string, text string")
    model = language.fit_languages(docs).models[0]
    letters = sorted({c for w in ENGLISH for c in w} | {" "})
    for before in ("    ", "  th", "athe", "qqqq"):
        import numpy as np

        codes = np.array([before + c for c in letters]).view(np.uint32).reshape(-1, language.ORDER)
        # One part is kept for letters never seen.
        assert math.isclose(model.chances(codes).sum() + model.chances(codes * 0 + 1)[0], 1, abs_tol=0.02)


def test_the_size_of_the_models_is_bounded(spark):
    docs = spark.createDataFrame([("en", t) for t in texts(ENGLISH, 50, 4)], "lang string, text string")
    counts = language.count_grams(docs)
    whole, small = language.model_counts(counts, 10**9).count(), language.model_counts(counts, 100).count()
    assert 0 < small <= 100 < whole


def test_nothing_to_learn_from(spark):
    schema = "doc_id bigint, text string, lang string"
    assert language.identify_languages(spark.createDataFrame([], schema)).count() == 0
    unknown = spark.createDataFrame([(1, "some words", None)], schema)
    assert [(r["lang_pred"], r["score"]) for r in language.identify_languages(unknown).collect()] == [("und", 0.0)]


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = [r for r in queries.document_languages(spark, folder).collect() if r["held_out"] and lang[r["doc_id"]]]
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in held) >= 0.98 * len(held) > 0
