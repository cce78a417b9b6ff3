"""Text operators against plain versions, on small rows made up for the test and on the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

import plain
from linkpulse.llm import (
    contamination, main_text, near_copies, neighbours, packing, queries, quality, repeated_lines, secrets, toxicity, url_rules,
)

LINE = "A line of more than forty characters that many documents share"
WORDS = " ".join(f"word{i}" for i in range(60))
# Made up: copies, near copies, shared lines, nulls, empty, blank and very long texts.
DOCS = [(i, f"{LINE}\nown text number {i}", "x") for i in range(6)] + [
    (10, WORDS, "x"), (11, WORDS, "x"), (12, WORDS + " more", "x"), (13, WORDS.upper(), "x"), (20, None, "x"), (21, "", "x"), (22, " \n\t", "x"),
    (30, "ab " * 50_000, "x"), (31, "two words", "x"), (32, "é" * 50, "x"),
]
SCHEMA = "doc_id bigint, text string, key string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA)


def pairs():
    return [(i, t) for i, t, _ in DOCS]


def test_repeated_lines(docs):
    expected = plain.without_repeated_lines(pairs())
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert got == expected
    assert sum(n for _, n, _ in got.values()) == 5


def test_near_copies(docs):
    expected = plain.near_copy_groups(pairs(), 4)
    rows = near_copies.group_near_copies(docs, words_each=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected
    assert {r["doc_id"] for r in rows if not r["kept"]} >= {11, 12, 13}


def test_near_copies_in_small_blocks_and_with_text_ids(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "GROUP_SHINGLES", 300)
    monkeypatch.setattr(near_copies, "GUEST_SHINGLES", 500)
    # Every text is similar to the next few only, so groups are chains.
    chains = [(f"{c}{i:02}", " ".join(f"{c}{w}" for w in range(4 * i, 4 * i + 100))) for c in "ab" for i in range(40) if i != 20]
    rows = near_copies.group_near_copies(spark.createDataFrame(chains, "doc_id string, text string"), words_each=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == plain.near_copy_groups(chains, 4)


def test_contamination(spark, docs):
    items = [(1, " ".join(WORDS.split()[5:30])), (2, "two words"), (3, None), (4, ""), (5, "never seen anywhere")]
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == plain.contamination(pairs(), items)


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red x x blue"), (2, "red x x x x x blue")], "doc_id bigint, text string")
    index = contamination.build_index(docs, [b"blue", b"red"])
    assert [r["id"] for r in contamination.proximity_matches(index, [[1, 0]], 3).collect()] == [1]


def test_words_have_the_ids_of_the_tokenizer():
    import random

    import numpy as np
    from tokenizers import Tokenizer

    with open(queries.tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    rng = random.Random(3)
    letters = [chr(c) for a, b in ((32, 0x250), (0x5B0, 0x5F5), (0xFB1D, 0xFB50), (0x1E00, 0x2200), (0x4E00, 0x4E40)) for c in range(a, b) if chr(c).isprintable()]
    texts = ["VEL\u0130.", "\ufb2a.", None] + ["".join(rng.choices(letters, k=rng.randint(1, 5))) + rng.choice([".", "!", "'s", "", ", x"]) for _ in range(5_000)]
    whole = Tokenizer.from_str(definition)
    for text, ids in zip(texts, packing.WordTokenizer(definition).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_short_texts_pack_without_padding():
    import numpy as np

    packer = packing.Packer(packing.Limits(), 0)
    for i in range(5_000):
        packer.add(i, np.zeros(3, "<u4"), 0)
    packer.drain()
    held = {}
    for *_, length, _, _, sequence, _ in packer.out:
        held[sequence] = held.get(sequence, 0) + length
    assert sum(held.values()) == 15_000 and all(n & (n - 1) == 0 for n in held.values())


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    limits = packing.Limits(tokens=64, segments=3, loss_tokens=64, pool=8)
    rows = packing.pack_sequences(docs, queries.tokenizer_file(), 2, limits).collect()
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    for doc, text in pairs():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == doc)
        assert b"".join(p for _, p in pieces) == b"".join(i.to_bytes(4, "little") for i in ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        held = sequences.setdefault(r["sequence_id"], [])
        assert r["offset"] == sum(held)
        held.append(r["length"])
    assert all(sum(s) <= 64 and len(s) <= 3 for s in sequences.values())


def test_secrets(spark):
    # Made-up credentials.
    texts = ['password = "hunter22" and token:token:abcdefgh', "AKIA" + "Z9" * 10, "x " + "0f" * 14, "api_key=abc", None, "", "é secret: s3cr3t-value"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    ratios = secrets.log_ratios(secrets.transition_counts(docs))
    for r in secrets.find_secrets(docs, ratios).collect():
        fixed = [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"] if s["kind"] != "markov"]
        assert fixed == plain.secret_spans(texts[r["doc_id"]])


def test_random_keys_and_ordinary_identifiers(spark):
    import random
    import string

    # Made up: prose, identifiers and random keys, none of them a real credential.
    rng = random.Random(5)
    words = "the reader opens a large file and returns every value that was stored under its name before the next request for data".split()
    joins = [" ".join, "_".join, "-".join, "/".join, lambda w: w[0] + "".join(x.title() for x in w[1:]), lambda w: "_".join(w).upper()]
    ordinary = [" ".join(join(rng.choices(words, k=rng.randint(2, 6))) for join in joins * 5) + f" part{i} {i}" for i in range(200)]
    letters, mixed = string.ascii_letters, string.ascii_letters + string.digits
    keys = ["".join(rng.choices(chars, k=n)) for chars in (letters, mixed) for n in (16, 20, 40) for _ in range(20)]
    texts = ordinary + [f"it is {k} today" for k in keys] + [f"/the/large/file/{k}/returns/every/value/stored/before/the/next/request" for k in keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    ratios = secrets.log_ratios(secrets.transition_counts(docs.where(f"doc_id < {len(ordinary) // 2}")))
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"]] for r in secrets.find_secrets(docs, ratios).collect()}
    assert not any(found[i] for i in range(len(ordinary)))
    exact = sum(found[len(ordinary) + i] == [k] for i, k in enumerate(keys * 2))
    assert exact >= 0.95 * 2 * len(keys)


def test_url_rules(spark):
    urls = ["http://a.example.org/es/1?x", "https://EXAMPLE.org/en/12", "http://example.org/en/2", "http://badexample.com/de/", "http://org", "org/", None, "", "x://b.com/fr/#z", "http://x.org.evil.net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = url_rules.judge_urls(pages, url_rules.rule_table(spark, queries.URL_RULES)).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: plain.url_verdict(u, queries.URL_RULES) for i, u in enumerate(urls)}


def test_main_text():
    page = (
        "<html><head><title>T</title></head><body><nav><ul><li><a href=x>Menu</a></ul></nav><div class='ad'>Buy</div>"
        "<article><h1>Head&amp;line</h1><p>First   <b>bold</b>\nwords.<p>Second.<aside>Side</aside><form>Mail</form></article>"
        "<section id=comments><p>A reader says</p></section><footer>&copy;</footer>"
    )
    assert main_text.main_text(page) == "Head&line\n\nFirst bold words.\n\nSecond."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>Menu</nav>") == ""


def test_main_text_keeps_what_an_article_says():
    page = "<body><nav>Menu</nav><article><h1>T</h1>{}</article><footer>F</footer></body>"
    texts = {
        "<p>A long paragraph <span class='share-note'>x</span> and its end.": ["A long paragraph x and its end."],
        "<p class='notice'>Cookies<p>First paragraph<p>Second": ["First paragraph", "Second"],
        "<section id='related-work'><p>Others found much about this before.</section><h2 id='comments-in-code'>Comments</h2>": ["Others found much about this before.", "Comments"],
        "<p>Press <label>Save</label> to keep it<p><button>Share</button>": ["Press Save to keep it"],
        "<p>A <script>x='<p>'</script>b <noscript><p>hidden</p></noscript>c": ["A b c"],
        "<p>Text enough for a paragraph.<div><a href=x>Buy now at the shop</a></div><div class='comment-list'><p>I liked it.</div>": ["Text enough for a paragraph."],
    }
    for html, expected in texts.items():
        assert main_text.main_text(page.format(html)).split("\n\n") == ["T", *expected]


def test_main_text_of_malformed_pages_takes_no_time():
    import time

    start = time.monotonic()
    for page in ("<article>" + "<b>" * 20_000 + "</i>" * 20_000 + "x", "<b><article>" + "<i>" * 20_000 + "</b>" * 20_000 + "x", "<article>" + "<div>x " * 20_000):
        assert main_text.main_text(page).startswith("x")
    assert time.monotonic() - start < 20


def test_main_text_of_pages_without_telling_names():
    # Made up: notices, adverts and a footer in plain boxes, around an article in one box, in a box per paragraph, and without a box.
    long = [f"Paragraph {i} tells " + "a good deal about the matter at hand, " * (4 + i) for i in range(4)]
    long = [x.strip() for x in long]
    before = "<body><div><div>We use small files to remember you.</div><div><a href=a>Home</a> <a href=b>News</a></div><div><p>Buy two, pay one!<p>Only today.</div>"
    after = "<div>All rights reserved.</div><div><p>Call us.<p>Write to us.</div></div></body>"
    body = ["A title", long[0], long[1], "Short.", "1", "2", long[2], long[3]]
    one = f"<h1>A title</h1><div><p>{long[0]}<p>{long[1]}<p>Short.<div><table><tr><td>1<td>2</table></div><p>{long[2]}<p>{long[3]}</div>"
    many = "<h1>A title</h1>" + "".join(f"<div>{x}</div>" for x in body[1:])
    for article in (one, many):
        assert main_text.main_text(before + article + after).split("\n\n") == body
    assert main_text.main_text("<body><p>Only a few words.").split("\n\n") == ["Only a few words."]
    assert main_text.main_text(f"<body><h1>A title</h1><p>{long[0]}<p>End.<div>All rights reserved.</div>").split("\n\n") == ["A title", long[0], "End."]


def test_neighbours_reach_the_recall(spark):
    import numpy as np

    x = np.random.default_rng(1).standard_normal((600, 16))
    x[300:400] = x[300]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    hits = 0
    for q in range(0, 600, 20):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), far)) if i != q][:10]
        hits += len({i for _, i in found[q]} & set(best))
    assert len(found) == 30 and hits >= 0.9 * 300
    assert [i for _, i in sorted(found[300])] == list(range(301, 311))


def test_models_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [r for r in queries.document_quality(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    assert sum(r["predicted"] == labels[r["doc_id"]]["quality"] for r in scored) >= 0.95 * len(scored) > 0
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    learned = spark.createDataFrame([(i, r["toxic"]) for i, r in labels.items() if i % 5], "doc_id bigint, toxic int")
    rows = toxicity.score_toxicity(documents, toxicity.fit_severity(documents, learned)).collect()
    rows = [r for r in rows if r["doc_id"] in labels and r["doc_id"] % 5 == 0]
    assert sum(r["toxic"] == (labels[r["doc_id"]]["toxic"] == 1) for r in rows) >= 0.9 * len(rows) > 0


def test_severity_learns_from_twenty_thousand_labels(spark):
    # Made up: one insult stands only in the toxic texts that come last in the order of the sample.
    ids = spark.range(16_000).selectExpr("id AS doc_id", "row_number() OVER (ORDER BY xxhash64(id), id) AS place")
    rows = ids.selectExpr("doc_id", "CASE WHEN place > 15000 THEN 'you grumbler' WHEN place % 10 = 0 THEN 'you rascal' ELSE 'good day' END AS text", "int(place > 15000 OR place % 10 = 0) AS toxic")
    model = toxicity.fit_severity(rows, rows, steps=300)
    assert model.weights["grumbler"] > 0 and model.weights["rascal"] > 0 > model.weights["good"]


def test_tokenizer_never_goes_through_all_known_words():
    class Known(dict):
        def keys(self):
            raise AssertionError("there may be a million known words")

    with open(queries.tokenizer_file(), encoding="utf-8") as f:
        tokenizer = packing.WordTokenizer(f.read())
    tokenizer.known = Known(tokenizer.known)
    first = tokenizer.encode(["some words, and others"])
    assert tokenizer.encode(["some words, and others", "new words"])[0] == first[0] != b""


def test_ranking_learns_from_all_labels(spark):
    # Made up: tildes stand only in bad texts that come last in the order of the hashes of their ids.
    ids = spark.range(24_000).selectExpr("id AS doc_id", "row_number() OVER (ORDER BY xxhash64(id), id) AS place")
    rows = ids.selectExpr(
        "doc_id", "CASE WHEN place > 23000 THEN 'good day~' WHEN place % 10 = 0 THEN 'GOOD DAY!' ELSE 'good day.' END AS text",
        "int(place <= 23000 AND place % 10 > 0) AS quality",
    )
    features = quality.document_features(rows)
    model = quality.fit_ranking(features, rows)
    assert model.weights[quality.PUNCTUATION.index(b"~")] < 0
    scored = features.withColumnRenamed("id", "doc_id").join(rows, "doc_id").select("quality", model.score(F.col("features")).alias("score"))
    assert scored.where((F.col("score") >= quality.CUT) != (F.col("quality") == 1)).count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert near_copies.group_near_copies(none).count() == 0
    assert packing.pack_sequences(none, queries.tokenizer_file(), 2).count() == 0
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int")
    for known in (labels, labels.limit(0)):  # labels of one kind or none: nothing is rejected
        assert quality.score_quality(none, known).count() == 0
        assert {r["predicted"] for r in quality.score_quality(docs, known).collect()} == {1}
        assert {r["toxic"] for r in toxicity.score_toxicity(docs, toxicity.fit_severity(docs, known)).collect()} == {False}
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert main_text.extract_main_text(pages).count() == url_rules.judge_urls(pages, url_rules.rule_table(spark, queries.URL_RULES)).count() == 0
    assert secrets.find_secrets(none, secrets.log_ratios(secrets.transition_counts(none))).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert {r["n_hit"] for r in contamination.find_contamination(docs, items).collect()} == {0}
