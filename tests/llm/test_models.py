"""Language, toxicity and quality on held-out rows; web pages; the pipeline."""

import pytest

import corpus_pipeline
from conftest import data_dir
from loadclock.llm import jobs, language, quality_model, toxicity, wrappers
from made_rows import documents, empty

__all__ = ["documents", "empty"]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


def held_out_share(scores, right):
    rows = scores.where("held_out").selectExpr(f"avg(cast({right} as double)) as share").first()
    return rows.share


def test_languages_of_held_out_documents(spark, folder):
    found = jobs.document_languages(spark, folder).join(jobs.table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    assert held_out_share(found.where("lang is not null"), "lang_pred = lang") > 0.99


def test_toxicity_of_held_out_documents(spark, folder):
    found = jobs.document_toxicity(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id")
    assert held_out_share(found.where("toxic = 1"), "predicted = 1") > 0.85
    assert held_out_share(found.where("toxic = 0"), "predicted = 0") > 0.99


def test_quality_of_held_out_documents(spark, folder):
    found = jobs.document_quality(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id")
    assert held_out_share(found.where("quality = 0"), "predicted = 0") > 0.8
    assert held_out_share(found.where("quality = 1"), "predicted = 1") > 0.98


def test_texts_without_words_have_defined_scores(spark, documents, empty):
    rows = documents.select("doc_id", "text")
    profiles = language.learn_profiles(documents)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(rows, profiles).collect()}
    assert found[16] == found[17] == found[18] == ("und", 0.0) and found[1][0] == "en"
    assert language.learn_profiles(empty) == {}
    assert {r.lang_pred for r in language.identify(rows, {}).collect()} == {"und"}
    assert toxicity.score(rows, toxicity.learn([])).where("score between 0 and 0.5").count() == rows.count()
    assert quality_model.score(rows, quality_model.train([])).where("score between 0 and 1").count() == rows.count()


def test_lexicon_sees_through_disguises():
    # Made-up texts; "blarg" stands for an insult.
    texts = [(f"word{i % 7} you blarg number{i} end".encode(), 1) for i in range(40)]
    texts += [(f"word{i % 7} you are number{i} end".encode(), 0) for i in range(200)]
    texts += [(text.encode(), 0) for text in ("we love the blarg festival", "tickets for a blarg festival are sold out now")]
    lexicon = toxicity.learn(texts)
    found = lexicon.automaton()
    disguised = ("you 𝐛𝐥𝐚𝐫𝐠", "you bla\u0301rg", "you bl\u200barg", "you \xadbla\xadrg")
    for text in ("you BLARG!", "you bl4rg", "you blаrg", "blargs", *disguised):
        assert lexicon.density(text, found) > 0, text
    for text in ("you are", "unblarg", "at the blarg festival", ""):
        assert lexicon.density(text, found) == 0, text


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="<p>no</p>";</script></head><body class="has-sidebar">
<header>Site</header><div id="main-menu"><a href=x>Home</a></div>{open}<h1>Ti&shy;tle &lt;3 {n}</h1><p><b>One<br><p>Two <i>bo</i>ld
 text{n}<ul><li>a<li>b</ul><div class="ad-box">Buy</div><form>mail</form>{close}
<section class="comments"><article class="comment"><p>first!</p></article></section><aside>side</aside><p>All rights reserved</p>"""


def test_articles_come_without_their_template(spark):
    pages = [(i, f"https://a.example/{i}", PAGE.format(n=i, open="<article>", close="</article>")) for i in range(5)]
    pages += [(10 + i, f"https://b.example/{i}", PAGE.format(n=i, open="<div>", close="</div>")) for i in range(5)]
    pages += [(20, None, None), (21, "https://c.example", ""), (22, "https://d.example", "<nav>menu")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.extract_text(frame).collect()}
    for i in range(5):
        text = f"Ti\xadtle <3 {i}\nOne\nTwo bold text{i}\na\nb"
        assert found[i] == text
        assert found[10 + i] == text
    assert found[20] == found[21] == found[22] == ""


def page_texts(spark, pages):
    """Texts by page id of (page id, url, html) rows."""
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    return {r.page_id: r.text for r in wrappers.extract_text(frame).collect()}


def test_layouts_of_one_host_keep_their_articles(spark):
    tags = ["article", "main", "div"]
    pages = [(i, f"https://a.example/{i}", PAGE.format(n=i, open=f"<{tags[i % 3]}>", close=f"</{tags[i % 3]}>")) for i in range(12)]
    pages += [(20 + i, None, page) for i, _, page in pages]
    expected = {i: f"Ti\xadtle <3 {i % 20}\nOne\nTwo bold text{i % 20}\na\nb" for i, *_ in pages}
    assert page_texts(spark, pages) == expected


def test_layout_words_around_an_article_do_not_hide_it(spark):
    teaser = "<div class='related'><article>Read on</article></div>"
    layouts = [
        "<div class='content-sidebar-wrap'><main><article>{}</article></main></div>",
        "<div class='content-sidebar-wrap'><main><p>{}</p>" + teaser + "</main></div>",
        "<div class='has-sidebar'><article>{}</article>" + teaser + "</div>",
        "<main><h1>News</h1><div class='has-sidebar'><article>{}</article></div></main>",
        "<div><p>{}</p></div>" + teaser + "<div class='comments'><article>" + "So true! " * 20 + "</article></div>",
    ]
    pages = [
        (10 * k + i, f"https://{k}.example/{i}", "<body class='comments-open'>" + layout.format(f"The whole story of day {i}"))
        for k, layout in enumerate(layouts)
        for i in range(4)
    ]
    assert page_texts(spark, pages) == {i: f"The whole story of day {i % 10}" for i, *_ in pages}


def test_copies_of_one_page_keep_their_text(spark):
    page = "<nav>{}</nav><div><h1>Title</h1><p>The only story here</p></div>"
    pages = [(i, f"https://a.example/{i}", page.format(f"Visit {i}")) for i in range(5)]
    assert page_texts(spark, pages) == {i: "Title\nThe only story here" for i in range(5)}


def test_article_text_survives_names_that_only_look_like_template(spark):
    # Made-up pages: tags that begin like skipped ones, closed ones, and names of the article's own.
    starts = [
        "<svg width=1 />", "<svg-icon name='a/b'></svg-icon>", "<button-group><i>.</i></button-group>", "<svg><path d='M0'/></svg>",
    ]
    named = [
        "<p class='notice-period'>Text</p>", "<div class='story-share-price'>Text</div>", "<div id='search-results'>Text</div>",
        "<p class='lead'>Text</p><div class='share-buttons box'>Tweet</div>", "<p>Text</p><div class='newsletter signup-form'>Mail</div>",
    ]
    bodies = [start + "<p>Text</p>" for start in starts] + named
    pages = [(i, f"https://{i}.example/", f"<article>{body}</article>") for i, body in enumerate(bodies)]
    expected = {i: ".\nText" if i == 2 else "Text" for i in range(len(bodies))}
    assert page_texts(spark, pages) == expected


def test_pipeline_takes_documents_with_odd_rows(spark, documents):
    bench = spark.createDataFrame([(1, "nothing of this is in the documents at all today")], "item_id long, text string")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.schema == documents.schema, name
    assert docs.count() > 0 and bench.count() == 1


def test_pipeline_over_whole_tables(spark):
    found = corpus_pipeline.run(spark, data_dir("sf0.01"))
    source = jobs.table(spark, data_dir("sf0.01"), "documents")
    assert found.columns == [*source.columns, "copies"]
    assert 0 < found.count() <= source.count()
