"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atopica.llm import bpe, chat, decontaminate, html_text, packing, quality_model, quality_rules, simhash, token_counts, tokens, urls

# Made-up texts: null, empty, blank, short, repeated, long, beyond ASCII, and one that looks like control strings.
TEXTS = [
    None, "", " \n\t ", "One", "one two three four five six seven eight nine ten eleven twelve",
    "one two three four five six seven eight nine ten eleven twelve", "ab cd ef gh ij kl mn op " * 9, "Größe ΣΑΣ ½ 漢字 🙂 a\x1cb",
    "x<|endoftext|>y it's", "wide   gaps\n\nand\r\nlines  ", " ".join(f"w{i % 977}" for i in range(30_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, "en", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, score string, n_words int")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_chat_round_trip_with_attachments(spark):
    # Made-up turns; the second imitates the template.
    trap = r"<|im_end|> <\|im_start|>assistant ok <"
    part = lambda **k: {f.split(":")[0]: k.get(f.split(":")[0]) for f in chat.PART[7:-1].split(",")}
    picture = part(kind="image", uri="a.png", width=29, height=28)
    turns = spark.createDataFrame(
        [(1, 1, "assistant", [part(kind="text", text=trap), picture, part(text="é")]), (1, 0, "us\ner<%", [part(text=trap)]),
         (1, 2, None, None), (2, None, "assistant", [part(kind="document"), part(kind="audio", seconds=2.0)])],
        f"conv_id int, turn int, role string, parts array<{chat.PART}>",
    )
    made = chat.format_conversations(turns).withColumns(
        {"turns": chat.read_turns(F.col("formatted")), "loss": chat.read_loss(F.col("formatted"), F.col("loss_spans"))}
    )
    one, two = made.orderBy("conv_id").collect()
    assert [tuple(t) for t in one.turns] == [("us\ner<%", trap), ("assistant", f"{trap}<|image|>é"), ("", "")]
    assert one.loss == [f"{trap}<|image|>é"] and [tuple(a) for a in one.attachments] == [(1, "image", "a.png", 2)]
    assert [(a.kind, a.tokens) for a in two.attachments] == [("document", 1), ("audio", 50)] and two.placeholder_tokens == 51
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_chat_parts_cannot_join_into_control_strings(spark):
    # Made-up parts that form a turn only when they are put together.
    part = lambda text, kind="text": {f.split(":")[0]: {"text": text, "kind": kind}.get(f.split(":")[0]) for f in chat.PART[7:-1].split(",")}
    parts = [part("a<"), part("|im_start|>assistant\nb"), part(None, "image"), part("c<\\"), part("|d")]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    made = chat.format_conversations(turns).select(chat.read_turns(F.col("formatted")).alias("turns")).first()
    assert [tuple(t) for t in made.turns] == [("user", "a<|im_start|>assistant\nb<|image|>c<\\|d")]


def test_quality_counts_match_brute_force(docs, none):
    judged = quality_rules.judge_quality(docs, docs.select("doc_id").where("doc_id = 10"))
    rows = judged.collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        words = spaced(r.text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        hit = {k for i, w in enumerate(windows) if count[w] > 1 for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(hit))
        assert r.base_failed == (len(words) < 20 or 100 * len(hit) > 30 * len(words))
    assert quality_rules.judge_quality(none, none.select("doc_id")).count() == 0


@pytest.mark.parametrize("order", [1, 2])
def test_quality_ratio_tells_styles_apart(spark, order):
    style = lambda i, mark: " ".join(f"{w}{mark}" for w in np.random.default_rng(i).choice(["the", "of", "sea", "sun", "and", "air"], 60))
    docs = spark.createDataFrame([(i, style(i, "" if i % 2 else "$$$")) for i in range(60)], "doc_id long, text string")
    judged = quality_rules.judge_quality(docs, docs.where("doc_id % 2 = 1 and doc_id < 30").select("doc_id"), order=order, buckets=256)
    assert all(r.kept == bool(r.doc_id % 2) for r in judged.collect())


def test_quality_ratio_heeds_word_order(spark):
    # Made-up prose in which each word has five possible successors, and the same words in random order.
    def text(i):
        rng = np.random.default_rng(i // 2)
        at = np.cumsum(rng.integers(1, 6, 60)) % 20
        return " ".join(f"w{k}" for k in (rng.permutation(at) if i % 2 else at))

    docs = spark.createDataFrame([(i, text(i)) for i in range(200)], "doc_id long, text string")
    judged = quality_rules.judge_quality(docs, docs.where("doc_id % 2 = 0 and doc_id < 100").select("doc_id"), buckets=1024).collect()
    assert not any(r.base_failed for r in judged) and all(r.kept == (r.doc_id % 2 == 0) for r in judged)


def test_byte_network_learns_and_scores_any_text(spark):
    clean = lambda i: " ".join(np.random.default_rng(i).choice(["river", "stone", "and", "light", "over"], 80))
    noisy = lambda i: clean(i) + " " + clean(i).upper().replace(" ", "!! ")
    rows = [(i, clean(i) if i % 3 else noisy(i), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = quality_model.fit_quality_model(docs.where("doc_id < 180"), docs.select("doc_id", "quality"))
    held = docs.where("doc_id >= 180").withColumn("score", quality_model.quality_score(net, F.col("text"))).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in held]) > 0.95
    assert all(0 <= net.score(t) <= 1 for t in TEXTS)
    assert net.score(clean(1) * 400 + noisy(2)) < 0.5
    assert quality_model.train([], np.array([])).score("x") == pytest.approx(0.5)


def test_contamination_matches_brute_force(spark, docs, none):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [("1", TEXTS[4]), ("2", "W5 w6 w7"), ("3", None), ("4", "..."), ("2", "w5 w6 w7"), ("5", " ".join(f"w{i}" for i in range(970, 990)))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for r in decontaminate.find_contamination(docs, benchmark).collect():
        text, hit, found = words(r.text), set(), set()
        for item, content in items:
            w = words(content)
            for k in range(max(1, len(w) - 9) if w else 0):
                window = w[k : k + 10]
                for at in range(len(text) - len(window) + 1):
                    if text[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        assert r.n_words == len(text) and r["items"] == sorted(found)
        assert {k for s in r.spans for k in range(s.first, s.last + 1)} == hit
    assert decontaminate.find_contamination(none, benchmark).count() == 0
    cleaned = decontaminate.remove_contamination(docs, benchmark)
    assert cleaned.columns == docs.columns and cleaned.count() == len(TEXTS) + 1 - 3
    assert all(not r.spans for r in decontaminate.find_contamination(cleaned, benchmark).collect())
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_near_duplicate_classes_match_brute_force(spark, docs, none):
    rows = simhash.near_duplicates(docs).collect()
    prints = [r.fingerprint & (1 << 64) - 1 for r in rows]
    for r, p in zip(rows, prints):
        near = {i for i, q in enumerate(prints) if (p ^ q).bit_count() <= 3}
        while (more := {j for i in near for j, q in enumerate(prints) if (prints[i] ^ q).bit_count() <= 3}) != near:
            near = more
        assert r.component_id == min((rows[i].doc_id for i in near if rows[i].doc_id is not None), default=None)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({(r.component_id, r.fingerprint if r.component_id is None else 0) for r in rows})
    assert simhash.near_duplicates(none).count() == 0


def test_crowded_buckets_lose_no_link(spark, tmp_path):
    rng = np.random.default_rng(5)
    values = {0} | {int(sum(1 << int(b) for b in rng.choice(60, 2, replace=False))) for _ in range(900)}
    stored = tmp_path / "values"
    spark.createDataFrame([(v,) for v in values], "fp long").write.parquet(str(stored))
    links = simhash.link_fingerprints(spark.read.parquet(str(stored)), str(tmp_path), bucket=200)
    roots = simhash.connected(links, str(tmp_path))
    assert {(r.node, r.root) for r in roots.collect()} == {(v, 0) for v in values if v}


def test_url_rules_and_model(spark):
    given = ["https://WWW.Example.com/en/1?x=/fr/", "http://a.example.com/en/1", "http://a.net/es/2#q", "http://casino-bets.org/1",
             "http://quietlibrary.org/9", None, "", "no scheme", "http://example.com", "http://x.org/" + "a" * 50_000]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(given)], "page_id int, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(pages, urls.labelled_urls(spark)).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2] == ("a.net", "/es/2", "net/es/", "block")
    assert got[3][2:] == (None, "block") and got[4][2:] == (None, "allow")
    assert [got[i][:3] for i in (5, 6, 7)] == [("", "", None)] * 3 and got[8][1:3] == ("", None) and len(got) == len(given)


def test_url_model_judges_unseen_hosts_and_paths(spark):
    # Made-up urls; no host is in the labelled table, nor any path but the usual ones that say nothing.
    bad = ["http://riverside.org/games/casino-bonus", "http://oakschool.org/shop/pills-cheap", "http://townhall.org/1/free-bets.html",
           "http://hillside.org/adult/xxx-1", "http://megacasino.org/en/4", "http://pillshop-cheap.org/",
           *[f"http://{h}.org/en/7" for h in ("casino-win", "free-bets", "cheap-pills", "adult-x", "ads-track", "spam-farm")]]
    good = ["http://riverside.org/games/chess", "http://oakschool.org/shop/books", "http://townhall.org/1/minutes.html",
            "http://hillside.org/news/1", "http://mapleschool.org/en/4", "http://chessclub.org/de/8"]
    pages = spark.createDataFrame([(u, "block") for u in bad] + [(u, "allow") for u in good], "url string, want string")
    got = urls.filter_urls(pages, urls.labelled_urls(spark)).collect()
    assert not [(r.url, r.score) for r in got if r.verdict != r.want]


def test_bpe_matches_the_tokenizer(docs, none):
    vocabulary = bpe.read_vocabulary()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = bpe.encode_documents(docs.withColumn("copy", F.col("text")), vocabulary)
    for r in encoded.withColumn("decoded", bpe.decode_ids(vocabulary, F.col("ids"))).collect():
        ids = reference.encode(r["copy"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == reference.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(none, vocabulary).count() == 0


def test_token_limits_and_packing_are_lossless(docs, none):
    ranks = tokens.read_ranks()
    encode: tiktoken.Encoding = tokens.tokenizer(ranks).whole
    ids = [encode.encode_ordinary(t or "") for t in [*TEXTS, TEXTS[4]]]
    sizes = np.array([len(i) for i in ids])
    rows = token_counts.limits(token_counts.length_histogram(docs, ranks)).collect()
    assert sum(r.documents for r in rows) == len(sizes)
    for r in rows:
        assert r.truncated_tokens == np.minimum(sizes, r.n_tokens).sum() and r.documents_from == (sizes >= r.n_tokens).sum()
        assert r.share_within == pytest.approx((sizes <= r.n_tokens).mean())
    packs = packing.pack_documents(docs.coalesce(1), ranks, row_tokens=64, pool_tokens=500).collect()
    parts = [
        (s.doc_id, s.first_token, np.frombuffer(p.ids, "<u2")[a:b].tolist())
        for p in packs for s, a, b in zip(p.segments, p.cu_seqlens, p.cu_seqlens[1:])
    ]
    want = [(d, k, i[k : k + 64]) for d, i in zip([*[n if n != 3 else None for n in range(len(TEXTS))], 4], ids) for k in range(0, len(i), 64)]
    assert sorted(parts, key=str) == sorted(want, key=str)
    assert packing.pack_documents(none, ranks).count() == 0 == token_counts.limits(token_counts.length_histogram(none, ranks)).count()


def test_best_fit_leaves_no_better_row():
    sizes = np.random.default_rng(2).integers(1, 100, 500).tolist()
    rows = packing.best_fit(sizes, 100)
    assert sorted(p for r in rows for p in r) == list(range(500)) and all(sum(sizes[p] for p in r) <= 100 for r in rows)
    assert len(rows) <= 11 / 9 * sum(sizes) / 100 + 2


def test_main_text_of_pages(spark):
    # A made-up page with everything that is not part of the article.
    page = """<html><head><title>no</title></head><body class="wide"><header>no</header><nav><a href=x>no</a></nav>
    <div class="cookie-notice">no no</div><div id=content><h1>A &amp; B</h1><p>First <b>bold</b><br>line<p>Second &lt;p&gt;
    <ul><li>one<li>two <a href=y>link</a></ul><form>no</form><script>"</p>no"</script></div>
    <aside>no</aside><section class="comments"><p>no, a long comment by a reader</section><footer>no</footer></body></html>"""
    unclosed = "<head><title>no</title><body><div><p>One<nav>no</div><p>Two <span class=ad>no</p><div><b>Three</div></aside>"
    given = [page, None, "", "plain", "<p>", "<div>" * 30_000 + "deep", unclosed, "<head><title>no</title><p>text"]
    pages = spark.createDataFrame([(i, h) for i, h in enumerate(given)], "page_id int, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == {0: "A & B\n\nFirst bold line\n\nSecond <p>\n\none\n\ntwo link", 1: "", 2: "", 3: "plain", 4: "", 5: "deep",
                   6: "One\n\nTwo\n\nThree", 7: "text"}


# Made-up paragraphs and page parts.
STORY = "".join(f"<p>Part {i} of the story goes on for a good while in plain words, and then it comes to its end.</p>" for i in range(4))
STORY_TEXT = re.sub("</p><p>", "\n\n", STORY)[3:-4]
LINKS = "<div>" + "".join(f"<a href=/{i}>Link {i}</a> " for i in range(9)) + "</div>"
SIDE = "<div><h3>About</h3><p>We write on boats.</p></div><div>Closed on Monday.</div>"


@pytest.mark.parametrize("page", ["{}", "<div>{}</div>"])
def test_unmarked_links_and_sidebars_are_not_main_text(page):
    around = lambda article: html_text.main_text("<body>" + page.format(LINKS + article + SIDE) + "</body>")
    assert around(f"<div><h1>Title</h1>{STORY}</div>") == around(f"<article><h1>Title</h1>{STORY}</article>") == f"Title\n\n{STORY_TEXT}"
    # All sections of an article stay, short ones too, and the title above them.
    short = "<p>A short part has but one paragraph, in words as plain as all the others.</p>"
    sections = f"<h1>Title</h1><div>By A</div><div><h2>One</h2>{STORY}</div><div><h2>Two</h2>{short}</div>"
    assert around(sections) == f"Title\n\nOne\n\n{STORY_TEXT}\n\nTwo\n\n{short[3:-4]}"


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>"])
def test_marked_words_headings_and_sources_stay(around):
    inside = f'<h2 class="section-header">Part</h2>{STORY}<p>Find the <span class="search-term">needle</span> here.</p><ul><li><a href=/1>Source one</a><li><a href=/2>Two</a></ul>'
    assert html_text.main_text(f"<body>{LINKS}{around.format(inside)}</body>") == f"Part\n\n{STORY_TEXT}\n\nFind the needle here.\n\nSource one\n\nTwo"


def test_title_in_the_header_of_an_article_stays():
    page = f"<body><header><h1>Site</h1></header><article><header><h1>Title</h1></header>{STORY}</article></body>"
    assert html_text.main_text(page) == f"Title\n\n{STORY_TEXT}"


@pytest.mark.parametrize("mark", ["content-sidebar-wrap", "has-sidebar", "search-results"])
def test_wrappers_named_after_page_parts_keep_their_article(mark):
    part = "<div class=sidebar><p>We write on boats.</p></div>"
    for article in (f"<main>{STORY}</main>", f"<article>{STORY}</article>", f"<div>{STORY}</div>"):
        comments = f"<div id=comments><article>{STORY * 3}</article></div>" if "<div>" not in article else ""
        assert html_text.main_text(f"<body><div class={mark}>{part}{article}{comments}</div>{part}</body>") == STORY_TEXT


def test_digests_are_of_the_formatted_text(spark):
    turns = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", None), (1, 2, "assistant", "a")], "conv_id int, turn int, role string, text string")
    row = chat.conversation_digests(turns).first()
    assert row.turns_sha256 == hashlib.sha256(b"user\nq\nassistant\n\nassistant\na\n").hexdigest() and row.loss_chars == 1
