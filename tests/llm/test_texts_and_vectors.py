import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from pitchside.llm import article_text, byte_bpe, mixing, toxicity, vector_search


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


def test_tokens_equal_the_reference_encoder_and_decode(spark, ranks_path):
    rnd = random.Random(1)
    letters = list("  \n\t\x1c\x85\u3000etaoin'sdlé\U0001f600½٣")
    texts = ["".join(rnd.choices(letters, k=rnd.randrange(60))) for _ in range(300)]
    texts += [None, "", "a" * 20_000, " " * 5000, "<|endoftext|>", "the " * 3000]
    ranks = byte_bpe.share_ranks(spark, ranks_path)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks.value,
                                  special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(frame, ranks), ranks).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_toxicity(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.toxic).mean() > 0.96
    assert ((scored.predicted == 1) & (scored.toxic == 0)).sum() <= 0.01 * len(scored)
    assert all(zlib.crc32(str(k).encode()) % 5 == 0 for k in scored.doc_id)


def test_distinct_words_teach_the_same_model(spark):
    frame = spark.createDataFrame(
        [("You FOOL, you fool! Çà et là", 1), ("what a fool's errand", 1), ("a fine fine day", 0),
         ("İstanbul ΟΔΟΣ 12x_y", 0), (None, 0), ("", 1)], "text string, toxic int")
    whole, reduced = (sorted(map(tuple, toxicity.fit(f).collect()))
                      for f in (frame, toxicity.with_distinct_words(frame)))
    assert whole == reduced and whole


def test_toxicity_of_odd_texts(spark):
    learnt = toxicity.fit(spark.createDataFrame(
        [("you absolute fool", 1), ("what a fool", 1), ("a fine day", 0), ("what a day", 0), (None, None)],
        "text string, toxic int"))
    frame = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "z" * 50_000, 5)],
                                  "doc_id long, text string, toxicity int")
    rows = toxicity.with_toxicity(frame, learnt).collect()
    assert all(0 <= r.toxicity < 0.5 for r in rows) and len(rows) == 3
    nothing = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.with_toxicity(frame, nothing).count() == 3


def test_every_sequence_of_a_large_model_counts(spark):
    # A made-up model of 456,976 frequent sequences and a few rare ones with less evidence.
    letters = [chr(c) for c in range(97, 123)]
    many = spark.createDataFrame([(a,) for a in letters], "a string")
    for name in "bcd":
        many = many.crossJoin(spark.createDataFrame([(x,) for x in letters], f"{name} string"))
    model = many.selectExpr("concat(a, b, c, d, 'q') AS sequence", "9.0D AS evidence").unionByName(
        spark.createDataFrame([(s, 1.5) for s in toxicity._sequences("žluťák", 5)],
                              "sequence string, evidence double"))
    frame = spark.createDataFrame(
        [(1, "žluťák"), (None, "Žluťák a žluťák"), (None, "Žluťák a žluťák"), (2, "a"), (2, "ž" * 60)],
        "doc_id long, text string")
    rows = toxicity.with_toxicity(frame, model).collect()
    excess = 7 * 1.5 - toxicity.CHANCE

    def expected(words):
        return 1 / (1 + np.exp(-6 * (excess / (words + 20) ** 0.5 - toxicity.EVEN)))

    assert len(rows) == 5
    for r in rows:
        assert r.toxicity == pytest.approx(expected({"žluťák": 1, "Žluťák a žluťák": 3}.get(r.text, 1e99)))


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu, menu</a></nav>
<div class="cookie-notice"><p>We use cookies, and more, and more, and more.</p></div>
<div id=wrap><div class=story><h1>Head &amp; line</h1><p>First,  part<br>goes <b>on</b>, here.
<p>Second, <a href="/a>b">link</a> inside.<ul><li>One<li>Two</ul><script>var a="</p>";</script>
<aside><p>Aside, aside, aside, aside, aside.</p></aside><!-- <p>no</p> --></div>
<div class=comments><p>Reader, reader, reader, reader, reader.</p></div></div>
<form><p>Sign, up, now, please.</p></form><footer>&copy; us, them, all</footer>"""


def test_article_text():
    assert article_text.main_text(PAGE) == (
        "Head & line\nFirst, part goes on, here.\nSecond, link inside.\nOne\nTwo")
    assert article_text.main_text("<article><p>Just one</article>") == "Just one"
    for page in (None, "", "<p>", "</p></div>", "<nav>a</nav>", "<script>x"):
        assert article_text.main_text(page) == ""
    assert article_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_article_with_wrapped_paragraphs():
    texts = ["A long first paragraph, with commas, and more, and more.", "Short one.", "Third, and last."]
    wrapped = "".join(f"<div><div><p>{t}</p></div></div>" for t in texts)
    other = "<div><ul><li><a href=x>Other page</a><li><a href=y>Another page</a></ul></div>"
    assert article_text.main_text(f"<body>{other}<article>{wrapped}</article>") == "\n".join(texts)


@pytest.mark.parametrize("wrapper", [
    "div class='elementor-widget-container'", "div class='content-sidebar-wrap'", "form id='aspnetForm'",
    "div class='post comments-open'"])
def test_article_in_an_element_with_a_misleading_name(wrapper):
    article = "<div><p>First, second, third.</p><p>Fourth, fifth.</p></div>"
    beside = "<div class=sidebar><p>Read this, too.</p></div><form><p>Sign up, now.</p></form>"
    replies = "<div id=comments>" + "<p>Reader, reader, reader, reader.</p>" * 9 + "</div>"
    page = f"<body><{wrapper}>{article}{beside}{replies}</{wrapper.split()[0]}>"
    assert article_text.main_text(page) == "First, second, third.\nFourth, fifth."


@pytest.mark.parametrize("layout", [
    "<article><h1>Title</h1><p>Opening, short.</p><section>{}</section><p>Closing.</p></article>",
    "<article><h1>Title</h1><section>{}</section><section><h2>Also</h2><p>One line.</p></section></article>",
    "<nav><a>Home</a></nav><div><h1>Title</h1><p>By the author</p><div class=body>{}</div></div>",
    "<main><h1>Title</h1><article>{}</article></main>"])
def test_short_parts_of_an_article_stay(layout):
    long = "".join(f"<p>Paragraph {i}, with commas, and with quite a few words in it, as usual.</p>" for i in range(8))
    links = "<ul><li><a href=x>Elsewhere</a><li><a href=y>Other pages</a></ul>"
    page = layout.format(long)
    wanted = re.findall("<(?:p|h1|h2)>([^<]*)<", page)
    assert article_text.main_text(f"<body>{page}").split("\n") == wanted
    assert article_text.main_text(f"<body>{links}{page}{links}").split("\n") == wanted


@pytest.mark.parametrize("part", ["<a", "<a \"", "<x y='", "<!", "</b", "<div>", "<div><td>", "<li>", "<div></p>"])
def test_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    article_text.main_text("<p>Text</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_token_digests_equal_the_reference_encoder(spark, data_root, ranks_path):
    folder = f"{data_root}/sf0.001"
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path),
                                  special_tokens={})
    wanted = set()
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = np.array(reference.encode_ordinary(row.text or ""), dtype="<u4").tobytes()
        wanted.add((row.doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                    hashlib.sha256((row.text or "").encode()).hexdigest()))
    assert {tuple(r) for r in byte_bpe.encode_documents(spark, folder).collect()} == wanted


def test_articles_keep_all_rows_and_columns(spark):
    frame = spark.createDataFrame([(1, PAGE, 2), (2, None, None)], "page_id long, html string, text int")
    rows = article_text.with_main_text(frame).collect()
    assert [r.text[:4] for r in rows] == ["Head", ""] and rows[0].html == PAGE


def test_search_equals_brute_force(spark):
    rnd = np.random.default_rng(3)
    vectors = rnd.normal(size=(500, 24)).astype("float32")
    vectors[50:60] = vectors[49]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, []), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, [1.0])]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                "vec_id % 50 = 0", 10)
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    expected = set()
    for q in range(0, 500, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(500) if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("weights", [
    {"a": 61, "b": 25, "c": 9, None: 4, "e": 0.001},
    {"big": 10_000 ** 0.7, **{f"s{i}": 1_000 ** 0.7 for i in range(19)}}])
def test_schedule_stays_within_one_block_of_the_given_weights(weights):
    length = 20_000
    slots = mixing.schedule(weights, dict.fromkeys(weights, length))
    order = sorted((slot, s) for s, turns in slots.items() for slot in turns)[:length]
    done, total = dict.fromkeys(weights, 0), sum(weights.values())
    for now, (slot, source) in enumerate(order, 1):
        assert slot == now - 1
        done[source] += 1
        assert all(abs(done[s] - now * w / total) < 1 for s, w in weights.items())


def test_mixing_keeps_the_given_weights_over_many_periods(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}  # a period of 20 slots
    rows = spark.range(8000).selectExpr("id AS doc_id", "substring('abcd', 1 + id % 4, 1) AS source")
    mixed = mixing.mix(rows, weights, block_rows=2).sort("slot", "place").toPandas()
    done = dict.fromkeys(weights, 0)
    for slot, source in zip(mixed.slot[::2], mixed.source[::2]):
        done[source] += 1
        if max(done.values()) == 1000:  # a source has run out
            break
        assert all(abs(done[s] - (slot + 1) * w) < 1 for s, w in weights.items())
    assert slot > 1990
    assert not mixed.duplicated(["slot", "place"]).any() and len(mixed) == 8000


def test_mixing_many_sources(spark):
    rows = spark.range(6000).selectExpr("id AS doc_id", "concat('s', id % 1500) AS source")
    mixed = mixing.mix(rows, block_rows=1).toPandas()
    assert sorted(mixed.slot) == list(range(6000)) and mixed[mixed.slot < 1500].source.nunique() == 1500
    given = mixing.mix(rows, {"s7": 1, "s1400": 1}, block_rows=1).toPandas()
    assert set(given.sort_values("slot").source[:8]) == {"s7", "s1400"}
    assert not given.duplicated(["slot", "place"]).any() and len(given) == 6000


def test_mixing_places_every_row_once(spark):
    rows = [(i, "big" if i % 3 else "small") for i in range(3000)] + [(5000, None), (None, "big")]
    mixed = mixing.mix(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, slot int"),
                       {"big": 1, "small": 1}, block_rows=10).toPandas()
    assert len(mixed) == len(rows) and not mixed.duplicated(["slot", "place"]).any()
    first = mixed[mixed.slot < 100]
    assert abs((first.source == "big").mean() - 0.5) < 0.02
    assert mixed[mixed.source.isna()].slot.min() > mixed[mixed.source == "small"].slot.max()
    assert mixing.mixed_order(spark.createDataFrame([], "doc_id long, source string")).count() == 0


def test_pipeline_over_odd_tables(spark, odd_dir, ranks_path):
    result = corpus_pipeline.run(spark, odd_dir)
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert 0.5 * documents.count() < result.count() < documents.count()
    order = result.select("doc_id", "source", "slot", "place").toPandas()
    assert not order.duplicated(["slot", "place"]).any()
    again = mixing.mix(result.select("doc_id", "source")).toPandas()
    assert sorted(order.slot) == sorted(again.slot)
    tokens = byte_bpe.decode(result, byte_bpe.share_ranks(spark, ranks_path)).where("n_tokens > 0").first()
    assert bytes(tokens.decoded).decode()
    assert hashlib.sha256(tokens.decoded).hexdigest() == tokens.decoded_sha256


def test_search_of_an_empty_table_and_repeated_keys(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.0]), (2, [0.25, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.top_k(vectors, "vec_id = 1").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 2, 524288), (2, 2, 262144)]
    assert vector_search.top_k(vectors.limit(0), "vec_id = 1").count() == 0
