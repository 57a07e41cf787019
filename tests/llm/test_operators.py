"""Each text operator against brute force or a round trip, with odd rows."""

import gzip
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arbiscope.llm import (
    decontaminate,
    dom,
    exact_dedup,
    main_text,
    mixing,
    quality,
    simhash,
    token_store,
    toxicity,
    url_filter,
    warc,
)
from arbiscope.llm.components import connected_components
from arbiscope.session import fresh_dir

SCHEMA = "doc_id long, text string, source string, print string, item string"
WORDS = [f"w{k}" for k in range(300)]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls, blanks, repeated rows, edited copies, one long text, clashing column names."""
    rng = random.Random(1)
    base = sentence(rng, 400)
    near = [base.replace(f" w{k} ", " changed ", 1) for k in range(40)]
    texts = [None, "", " \n ", "One", "one", "ONE", "É é", *[sentence(rng, 50) for _ in range(30)], base, *near,
             sentence(rng, 30_000)]
    rows = [(k, t, ["a", "b", None][k % 3], "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], rows[8], (None, "no id", "a", "x", "y")], SCHEMA).cache()


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 140)] + [(7, 7), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 51)}, **{k: 100 for k in range(101, 140)}, 201: 200}


def test_near_duplicates_equal_all_pairs(spark, docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = sorted({r.print for r in rows})
    group = {p: p for p in prints}
    for p in prints:
        for q in prints:
            if bin((p ^ q) & (2 ** 64 - 1)).count("1") <= 3 and group[p] != group[q]:
                old, new = group[p], group[q]
                group = {k: new if v == old else v for k, v in group.items()}
    for r in rows:
        ids = [x.doc_id for x in rows if group[x.print] == group[r.print] and x.doc_id is not None]
        assert r.component_id == min(ids, default=None)


def test_close_fingerprints_in_every_bit(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(63)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(60)} | {centre}
    signed = [(p - 2 ** 64 if p >= 2 ** 63 else p,) for p in prints]
    assert simhash.fingerprint_groups(spark.createDataFrame(signed, "p long")).select("group").distinct().count() == 1


def test_near_copies_are_not_joined_through_the_driver(spark):
    """Even small tables, as those joined here grow with the documents."""
    prints = spark.range(9).toDF("print")
    nodes = prints.withColumn("group", F.col("print"))
    for links in (simhash._star_links(prints), simhash._compared_links(nodes)):
        assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_chosen_documents_are_not_joined_through_the_driver(spark, docs):
    chosen = spark.range(9).select(F.col("id").alias("doc_id"), F.col("id").alias("text_key"))
    assert "Broadcast" not in corpus_pipeline._match(docs, chosen)._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_of_short_and_blank_texts():
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \t\n") == 0
    assert simhash.fingerprint(b"A  b") == simhash.fingerprint(b"a b\n") != 0


def test_exact_duplicates(spark, docs):
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[0].keep_id, by_id[0].group_size, by_id[1].kept) == (1, 2, True)
    assert [by_id[k].keep_id for k in (3, 4, 5, 6)] == [5, 5, 5, 6]
    assert sorted(r.kept for r in rows if r.doc_id == 8) == [False, False, True]


def test_state_goes_on_between_runs(spark):
    landed, state, changes = (fresh_dir(spark, n) for n in ("in", "state", "changes"))
    for ids in ([1, 2], [9]):
        spark.createDataFrame([("d", k, 0) for k in ids], "digest string, doc_id long, place long").write.mode(
            "append").parquet(landed)
        exact_dedup.track_digests(spark.readStream.schema("digest string, doc_id long, place long").parquet(landed),
                                  state, changes)
    row = exact_dedup.latest_state(spark.read.parquet(changes)).first()
    assert (row.keeper.doc_id, row.group_size) == (9, 3)


def test_token_ids_round_trip(spark, docs, tokenizer_file):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_file)
    for bits in (False, True):
        path = fresh_dir(spark, "ids")
        token_store.write_tokens(docs, path, tokenizer_file, bits=bits)
        rows = sorted(token_store.read_documents(spark, path).collect(), key=lambda r: r.start)
        assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
        ids = [r.doc_id for r in rows]
        assert ids[0] is None and ids[1:] == sorted(ids[1:]) and len(ids) == docs.count()
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        for r in rows:
            assert np.frombuffer(r.ids, "<u4").tolist() == [
                *plain.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def tokenizer_file():
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_cut_texts_encode_like_whole_ones(tokenizer_file):
    encoder = token_store.Encoder(open(tokenizer_file, encoding="utf-8").read())
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choice([" ", " ", "\n", "\t", " ", "　", "a", "Bc", "1", ".", ",", "'s", "é", "😀"])
                       for _ in range(rng.randrange(30)))
        ids = encoder._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(b"".join(encoder.encode([text])), "<u4").tolist() == ids, repr(text)


def test_texts_are_cut_together_into_distinct_pieces():
    texts = ["a b b", " b  b", "", "b\n b a"]
    pieces, numbers, ends = token_store._cut(texts)
    assert set(pieces) == {"a", " b", "  b", "", "b\n b", " a"}
    cut = np.split(np.array(pieces, dtype=object)[numbers], ends[:-1])
    assert ["".join(x) for x in cut] == texts


def test_plain_words_encode_like_whole_texts(tokenizer_file):
    encoder = token_store.Encoder(open(tokenizer_file, encoding="utf-8").read())
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("aehinorstzTEé", k=rng.randrange(1, 12))) + rng.choice(["", ".", ",", "!", "'s", "!!"])
                      for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_meets_targets_and_reruns_agree(spark, docs):
    first, again = (mixing.mix(docs).orderBy("doc_id", "copies").collect() for _ in range(2))
    assert first == again and len(first) == docs.count()
    assert all(0 <= r.copies <= 3 for r in first)
    assert sum({r.source: r.target for r in first}.values()) == pytest.approx(sum(r.size for r in first))


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100), (None, 500)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["b"] == 30 and found["c"] == 300
    assert found["a"] == pytest.approx(640) and found[None] == pytest.approx(640)


def test_decontamination_finds_edited_copies(spark):
    rng = random.Random(4)
    item = sentence(rng, 40)
    edited = item.split()
    edited[5] = edited[17] = "other"
    del edited[30]
    rows = [(1, sentence(rng, 500) + " " + item.upper() + ", " + sentence(rng, 500)), (2, " ".join(edited)),
            (3, sentence(rng, 5000)), (4, None), (5, "")]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(7, item), (8, None), (9, "w1")], "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r for r in found.collect()}
    assert set(got) == {(1, 7), (2, 7)}
    assert (got[1, 7].score, got[1, 7].first_word, got[1, 7].last_word) == (1.0, 500, 539)


def test_decontamination_finds_widely_copied_edits(spark):
    """Made-up copies in a third of all documents, with every fourth word changed or a word put in after every second."""
    rng = random.Random(7)
    item = sentence(rng, 40).split()
    changed = " ".join("other" if k % 4 == 3 else w for k, w in enumerate(item))
    widened = " ".join(w + " other" * (k % 2) for k, w in enumerate(item))
    rows = [(k, sentence(rng, 30) + [f" {changed} ", f" {widened} ", " ", " ", " ", " "][k % 6] + sentence(rng, 30))
            for k in range(900)]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [k for k in range(900) if k % 6 < 2]


def test_decontamination_finds_all_that_the_alignment_accepts():
    """Made-up edits of items from many to few, in texts of few different words."""
    rng = random.Random(8)
    outcomes = set()
    for _ in range(1500):
        words = WORDS[:rng.choice([3, 20, 300])]
        item = [rng.choice(words) for _ in range(rng.randrange(1, 30))]
        edits, copy = rng.random() * 0.7, []
        for word in item:
            copy += rng.choice([["x"], [], [word, "x"]]) if rng.random() < edits else [word]
        text = [*rng.choices(words, k=rng.randrange(40)), *copy, *rng.choices(words, k=rng.randrange(40))]
        block = decontaminate._block([{"item_id": 1, "text": " ".join(item)}])
        best = decontaminate.align(block.words[0], decontaminate.word_hashes(" ".join(text)))[0]
        found = decontaminate.matches(block, decontaminate._marks(block), " ".join(text))
        assert [m[1] for m in found] == ([best / len(item)] if best >= max(3, len(item) / 2) else [])
        outcomes.add(bool(found))
    assert outcomes == {True, False}


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = rng.integers(0, 4, 12), rng.integers(0, 4, 20)
        table = np.zeros((13, 21))
        for i in range(12):
            for j in range(20):
                table[i + 1, j + 1] = max(0, table[i, j] + (1 if a[i] == b[j] else -1), table[i, j + 1] - 1,
                                          table[i + 1, j] - 1)
        assert decontaminate.align(a, b)[0] == table.max()


def test_classifiers_learn_and_score_odd_texts(spark):
    """Made-up labels: texts with one marked word are toxic, texts of symbols are of low quality."""
    rng = random.Random(6)
    rows = [(k, sentence(rng, 40) + (" badword" if k % 4 == 0 else "") + (" ## %%" * 20 if k % 3 == 0 else ""))
            for k in range(600)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), int(k % 4 == 0)) for k in range(600)],
                                   "doc_id long, quality int, toxic int")
    toxic = docs.select("doc_id", toxicity.score_column(toxicity.train(docs, labels), F.col("text")).alias("s"))
    good = docs.select("doc_id", quality.score_column(quality.train(docs, labels), F.col("text")).alias("s"))
    assert all((r.s >= 0.5) == (r.doc_id % 4 == 0) for r in toxic.collect() if r.doc_id < 600)
    assert all((r.s >= 0.5) == (r.doc_id % 3 > 0) for r in good.collect() if r.doc_id < 600)
    assert all(0 <= r.s <= 1 for r in [*toxic.collect(), *good.collect()])


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(10 ** 6, 1)]])
def test_without_usable_labels_no_document_is_toxic(spark, docs, labels):
    root = fresh_dir(spark, "unlabelled")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, root).count() == docs.count()


def test_url_verdicts(spark):
    pages = spark.createDataFrame([
        ("http://WWW.Example.com/en/1?x", "keep"), ("http://example.com/en", "keep"), ("ftp://bad.org:80/a/#t", "keep"),
        ("http://ok.org/a", "keep"), (None, "keep"), ("no scheme", "keep")], "url string, verdict string")
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]
    listed = spark.createDataFrame([("https://www.bad.org/a",), (None,)], "url string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, listed, rules).collect()}
    assert found == {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "ftp://bad.org:80/a/#t": ("bad.org:80", "/a/", None, "block"), "http://ok.org/a": ("ok.org", "/a", None, "allow"),
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow")}


def test_main_text_of_unseen_layouts():
    model = main_text.default_model()
    page = ("<body><div class='menu'><a href='/'>Home</a></div><article><h1>A &amp; B</h1><p>Long  <b>te</b>xt "
            "about rivers and the towns that stand on their banks today.<p>End.</article><footer>Imprint</footer>")
    assert main_text.extract(page, model) == (
        "A & B Long text about rivers and the towns that stand on their banks today. End.")
    assert main_text.extract(None, model) == main_text.extract("<p", model) == ""


@pytest.mark.parametrize("html, seen", [
    ("<head><title>T</title><style>p {}</style><body><article><header><h1>A</h1></header><p>B</article>", "A|B"),
    ("<head><title>T</title><meta charset=utf-8><article><header>A</header>B</article>", "A|B"),
    ("<head><script>x</head><body><p>A", "A"),
    ("<p>So <math><mi>a</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>T</annotation></math> holds.",
     "So a = 1 2 holds."),
    ("<p>A <math><mi>x</mi><p>B", "A x|B"),
    ("<p>A<svg><path d='M0'><text>T</text><p>B<svg><g/></svg><div>C", "A|B|C"),
    ("<div>A<svg><path d='M0'></div>B", "A|B"),
    ("<svg><a><title>T</title></a><svg></svg><foreignObject><p>T</p></foreignObject><text>T</text></svg>A", "A"),
    ("<p>A<canvas><p>B<script>x</scripts><p>T", "A|B"),
])
def test_visible_text_of_pages_without_all_end_tags(html, seen):
    assert "|".join(text for _, text in dom.read_page(html)[1]) == seen


def test_url_verdicts_with_clashing_columns_and_no_rows(spark):
    pages = spark.createDataFrame([("http://bad.org/", "a", "b", "c")], "url string, _listed string, key string, listed string")
    found = url_filter.judge(pages, pages.select("url"), [("allow", "com", "/")])
    assert [(r.verdict, r._listed, r.key, r.listed) for r in found.collect()] == [("block", "a", "b", "c")]
    assert url_filter.judge(pages.where("false"), pages.select("url"), [("allow", "com", "/")]).count() == 0


def test_encoded_bodies_are_undone():
    """Made-up responses: packed, chunked, both, and damaged ones."""
    page = "<p>Häuser</p>".encode() * 50
    packer = zlib.compressobj(wbits=-15)
    chunked = lambda data: b"".join(b"%x;x=1\r\n%s\r\n" % (len(data[k:k + 99]), data[k:k + 99])
                                    for k in range(0, len(data), 99)) + b"0\r\n\r\n"
    good = [({}, page), ({"content-encoding": "gzip"}, gzip.compress(page)), ({"transfer-encoding": "chunked"}, chunked(page)),
            ({"content-encoding": "deflate"}, zlib.compress(page)),
            ({"content-encoding": "deflate"}, packer.compress(page) + packer.flush()),
            ({"content-encoding": "gzip", "transfer-encoding": "chunked"}, chunked(gzip.compress(page)))]
    assert [warc.plain_body(body, http) for http, body in good] == [page] * len(good)
    bad = [({"content-encoding": "gzip"}, gzip.compress(page)[:-20]), ({"content-encoding": "gzip"}, page),
           ({"transfer-encoding": "chunked"}, chunked(page)[:-40]), ({"content-encoding": "br"}, page)]
    assert [warc.plain_body(body, http) for http, body in bad] == [None] * len(bad)


def test_warc_records_refer_to_their_response(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hi &lt;3<script>x</script><p>there"
    rows = [("<urn:uuid:1>", "http://a.org/", "2026-01-01T00:00:00Z", {"WARC-Payload-Digest": "sha1:ABC"}, bytearray(block)),
            ("<urn:uuid:2>", None, None, None, None)]
    found = warc.derived_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, warc_date string, headers map<string,string>, block binary")).collect()
    assert [(r.refers_to, r.record_type) for r in found] == [
        ("<urn:uuid:1>", "metadata"), ("<urn:uuid:1>", "conversion"), ("<urn:uuid:2>", "metadata")]
    assert found[1].block == "Hi <3\nthere" and found[1].headers["WARC-Source-Payload-Digest"] == "sha1:ABC"


def test_empty_tables(spark, docs, tokenizer_file):
    none = docs.where("false")
    path = fresh_dir(spark, "ids")
    token_store.write_tokens(none, path, tokenizer_file)
    assert token_store.read_documents(spark, path).count() == 0
    for found in (simhash.near_duplicate_groups(none), exact_dedup.exact_duplicates(none), mixing.mix(none)):
        assert found.count() == 0
