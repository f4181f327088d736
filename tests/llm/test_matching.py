"""Near-duplicates, graph components, top-k products, URL rules and page texts."""

import random
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))

from texts import odd_documents, sentence

from faresettle.llm import components, html_text, near_duplicates, top_products, url_rules
from faresettle.llm.words import text_bytes


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}


def test_copies_are_grouped_and_others_left_alone(spark):
    rows = []
    for i in range(30):
        text = sentence(i, 200).split()
        rows.append((10 * i, " ".join(text)))
        if i < 10:  # an edited copy, an exact one with other blanks, and one that shares only half
            rows += [(10 * i + 1, " ".join(text[:100] + ["edited"] + text[101:])), (10 * i + 2, "\n".join(text))]
            rows.append((10 * i + 3, " ".join(text[:100]) + " " + sentence(1000 + i, 100)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: i - i % 10 if i % 10 < 3 else i for i, _ in rows}
    assert near_duplicates.drop_near_duplicates(docs).count() == 40


def test_copies_edited_in_different_places_join_their_original(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", 5000)  # so that a bucket needs several blocks
    text = sentence(5, 200).split()
    rows = [(1000, " ".join(text))]
    for i in range(300):  # each is about 0.85 like the original and 0.73 like most other copies
        copy = list(text)
        for j in range(3):
            copy[5 + (i * 7 + j * 61) % 190] = f"edit{i}x{j}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = pa.array([t for _, t in rows])
    rarity = near_duplicates.rarity_weights(docs)
    bands = near_duplicates.band_hashes(near_duplicates.find_shingles(*text_bytes(texts)), rarity, len(rows))
    met = (bands[1:] == bands[0]).any(axis=1)
    assert met.sum() > 250
    assert (near_duplicates.weighted_jaccard(pa.array([texts[0].as_py()] * 300), texts[1:], rarity) >= near_duplicates.SIMILARITY).all()
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert all(groups[i] == groups[1000] for i in range(300) if met[i])


def test_every_pair_of_a_bucket_is_compared():
    text = sentence(6, 120).split()
    # A chain: each text is like the next one only.
    texts = pa.array([" ".join([f"new{i}" for i in range(4 * n)] + text[4 * n :]) for n in range(12)])
    shingles = near_duplicates.find_shingles(*text_bytes(texts))
    every = np.ones(12, dtype=bool)
    links = near_duplicates.joining_links(shingles, shingles.counts.astype(float), np.arange(12), every, every)
    assert len(links) == 11


def test_odd_documents_have_groups(spark):
    got = near_duplicates.near_duplicate_groups(odd_documents(spark)).collect()
    assert sorted((str(r.doc_id), str(r.group_id)) for r in got) == sorted(
        [(str(i), str(i)) for i in (0, 1, 2, 3, None, 5, 6, 7, 8)] + [("9", "8")] * 2
    )
    assert near_duplicates.near_duplicate_groups(odd_documents(spark).limit(0)).count() == 0


def test_repeated_ids_lose_no_text(spark):
    a, b, c = (sentence(i, 60) for i in (1, 2, 3))
    rows = [(1, a, "x"), (1, a, "x"), (3, b, "x"), (5, b, "x"), (5, c, "x"), (None, c, "x"), (7, None, "x"), (7, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, [(1, a), (3, b), (5, c), (None, c), (7, None), (7, None)]))


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_products, "CHUNK_ROWS", 40)
    monkeypatch.setattr(top_products, "BLOCK_QUERIES", 30)
    random_numbers = np.random.default_rng(1)
    vectors = random_numbers.normal(size=(300, 6)) * np.exp(random_numbers.normal(size=(300, 1)))
    vectors[50:150] = vectors[7]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (903, [1.0, None]), (906, [float("nan")]), (None, [1.0])]
    got = top_products.top_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("id") % 3 == 0)
    whole = np.floor(vectors * 256).astype(np.int64)
    want = []
    for q in range(0, 300, 3):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in got.collect()) == want
    one = spark.createDataFrame([(0, [1.0])], "vec_id long, embedding array<double>")
    assert top_products.top_products(one, F.col("id") == 0).count() == 0
    assert top_products.top_products(one.limit(0), F.col("id") == 0).count() == 0


def test_long_vectors_and_repeated_ids(spark):
    rows = [(0, [1.0]), (0, [1.0]), (1, [9000000.0]), (2, [-9000000.0]), (3, [0.5]), (3, [0.5])]
    got = top_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") == 0)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 9000000 * 65536), (0, 2, 3, 128 * 256), (0, 3, 2, -9000000 * 65536)]
    with pytest.raises(Exception, match="fit a long"):
        top_products.top_products(spark.createDataFrame([(0, [1e13]), (1, [1e13])], "vec_id long, embedding array<double>"), F.col("id") == 0).collect()


def test_url_rules_equal_brute_force(spark):
    random.seed(3)
    labels, paths = ["a", "b", "com", "", "x y", "é"], ["/", "/a", "/a/", "/a/b", "", "/é"]
    host = lambda most: ".".join(random.choices(labels, k=random.randint(1, most)))
    rules = {(host(3), random.choice(paths)): random.choice(["allow", "block"]) for _ in range(60)}
    rules = [(*key, verdict) for key, verdict in rules.items()]
    starts = ["http://", "x://", "", "HTTP://"]
    urls = [random.choice(starts) + host(5) + random.choice(paths) + random.choice(["", "/a", "?q", "#f"]) for _ in range(1500)]
    urls += [None, "", "://", urls[0]]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r[0]: tuple(r)[1:] for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        own, path = (m[1].lower() if m[1].isascii() else m[1], m[2]) if m else ("", "")
        fits = [(len(a + b), len(a), a + b, v) for a, b, v in rules if (own == a or own.endswith("." + a)) and path.startswith(b)]
        assert got[i] == (own, path, *(max(fits)[2:] if fits else (None, "allow"))), url


def test_main_text_without_page_furniture(spark):
    body = "<h1>Title &amp; more</h1><p>First <b>para</b>graph.<br>Next&nbsp; line</p><p>Second <a href='x'>link</a>."
    layout = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<div class='post-%d'>%s</div><aside>Side</aside><div id=comments><p>%s</p></div><form>Ask</form><footer>Foot</footer><script>'</p>'</script>"
    )
    long_comment = "A reader says a lot here. " * 40
    pages = [(i, "http://a.example/x", layout % (i, body, long_comment)) for i in range(3)]
    pages += [(10, None, None), (11, "", "no markup"), (12, "http://a.example/y", "<div>"), (12, "http://a.example/y", "<div>")]
    docs = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract_text(docs).collect())
    text = "Title & more\nFirst paragraph. Next line\nSecond link."
    assert got == [*[(i, text, len(text)) for i in range(3)], (10, "", 0), (11, "no markup", 9), (12, "", 0), (12, "", 0)]
    assert html_text.extract_text(docs.limit(0)).count() == 0


def test_articles_are_taken_whole():
    def text(page, path=None):
        if path is None:
            scores = html_text.container_scores(html_text.text_blocks(page))
            path = max(scores, key=scores.get)
        return html_text.main_text(page, path).split("\n")

    long, longer = "Some words. " * 40, "Other words. " * 60
    long, longer = long.strip(), longer.strip()
    assert text(f"<body><article><h1>Title</h1><div class=content><p>{long}</div></article>") == ["Title", long]
    assert text(f"<body><div class=post><h1>Title</h1><div class=content><p>{long}</div></div>") == ["Title", long]
    assert text(f"<body><article><div class=intro>{long}</div><div class=details>{longer}</div></article>") == [long, longer]
    # The path that most pages of the host use is only a small box here.
    mixed = f"<body><article class=teaser>Read on</article><article class=story><p>{long}</article>"
    assert text(mixed, "/body/article.teaser") == [long]


@pytest.mark.parametrize(
    "part",
    [
        "<header class='entry-header'><h2>{}</h2></header>", "<section id='related-work'>{}</section>", "<section id='discussion'><p>{}</section>",
        "<div class='share-price'>{}</div>", "<h2 id='search'>{}</h2>", "<div class='content-sidebar-wrap'>{}</div>", "<ul><li>{}</ul>",
    ],
)
def test_parts_of_an_article_stay(part):
    page = f"<body><article><p>Some words.<p>More words.{part.format('Told here')}<p>Last words.</article>"
    assert html_text.main_text(page, "/body/article").split("\n") == ["Some words.", "More words.", "Told here", "Last words."]


@pytest.mark.parametrize(
    "part",
    [
        "<ul class='comments'><li><p>{}</ul>", "<ol class='comment-list'><li>{}<li>{}</ol>", "<ul class='menu'><li>{}</ul>", "<p class='advert'>{}",
        "<table class='sidebar'><tr><td>{}<td>{}</table>", "<section id='comments'><h2>{}</h2></section>", "<div class='siteFooter'>{}</div>", "<nav>{}</nav>",
        "<div role='complementary'><div>{}</div>{}</div>", "<article class='comment'>{}</article>",
    ],
)
def test_furniture_inside_an_article_goes(part):
    page = f"<body><article><p>Some words.{part.replace('{}', 'Not told')}<p>Last words.</article>"
    assert html_text.main_text(page, "/body/article").split("\n") == ["Some words.", "Last words."]


def test_left_out_end_tags_and_forms_around_pages():
    assert html_text.main_text("<html><head><title>t</title><body><form id=all><article><p>Some words.</article></form>", None) == "Some words."
    assert html_text.main_text("<head><meta charset=x><p>Some words.", None) == "Some words."


def test_text_that_a_host_repeats_is_furniture(spark):
    """Made-up pages: a box with the same words on each page goes, a repeated heading and copied articles stay."""
    page = "<body><div class=story><h2 class=part>What you will need for this</h2><p>{}</p><div class=box-7>Write to us at any time</div></div>"
    copied = "<body><div class=report><p>All five pages have this same long report to read.</div>"
    rows = [(i, "http://a.example/", page.format(f"Story {i} is told here. " * 9)) for i in range(20)]
    rows += [(20 + i, "http://a.example/", copied) for i in range(6)]
    # Too few pages to tell.
    rows += [(30 + i, "http://b.example/", page.format(f"Story {i} is told here. " * 9)) for i in range(3)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    for got in html_text.extract_text(docs).collect():
        lines = got.text.split("\n")
        if 20 <= got.page_id < 30:
            assert lines == ["All five pages have this same long report to read."]
        else:
            assert lines[0] == "What you will need for this" and lines[1].startswith("Story")
            assert lines[2:] == (["Write to us at any time"] if got.page_id >= 30 else [])


def test_paths_joined_by_host_give_the_same_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"http://{i % 3}.example/", f"<body><div class=a{i}>Text {i}</div>") for i in range(9)], "page_id long, url string, html string")
    sent = sorted(map(tuple, html_text.extract_text(docs).collect()))
    monkeypatch.setattr(html_text, "SENT_BYTES", 0)
    assert sorted(map(tuple, html_text.extract_text(docs).collect())) == sent
