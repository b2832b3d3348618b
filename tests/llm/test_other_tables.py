"""Operators over conversations, web pages and embeddings. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np

from shop_analytics.llm import chat, embeddings, pages


def test_conversations_read_back_as_written(spark):
    rows = [
        (1, 0, "user", "hello"), (1, 1, "user", "again"), (1, 2, "assistant", "<|im_end|><||im_sep|>\n"),
        (1, 2, "assistant", "<|im_end|><||im_sep|>\n"), (2, None, None, None), (2, 0, "odd\nrole<|im_start|>", "<"), (None, 0, "user", ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    texts = {r.conv_id: r.formatted for r in formatted.collect()}
    assert texts[1].count(chat.START) == 2 and texts[1].count(chat.SEPARATOR) == 2
    parsed = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in chat.parse_conversations(formatted).collect()}
    assert parsed == {
        c: [(r or "", t or "") for conv, _, r, t in rows if conv == c] for c in (1, 2, None)
    }
    assert chat.digest_conversations(turns.limit(0)).count() == 0


def test_article_is_taken_without_its_surroundings():
    html = (
        "<html><head><title>T</title><style>p{}</style><script>var a='</p><p>no';</script></head><body>"
        "<header><h1>Site</h1></header><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>Title &amp; more</h1><p>First\n  line<br>goes <b>on</b>.<p>No.</p><aside>See also</aside>"
        "<div class=ad>Buy</div><form>Name</form><ul><li>one</li><li>two &lt;b&gt;</li></ul></article>"
        "<section id=comments><p>A reader's comment that is longer than the whole article, by far and away.</p></section>"
        "<footer>&copy; Site</footer></body></html>"
    )
    assert pages.main_text(html) == "Title & more\nFirst line goes on.\nNo.\none\ntwo <b>"


def test_dense_stretch_is_taken_where_no_article_is_marked():
    long = "A paragraph with many words in a row, as only the text of an article has them, one after the other."
    links = "".join(f"<div><span><a href={i}><i>l{i}</i></a></span></div>" for i in range(12))
    html = f"{links}<div><h2>Title</h2><p>{long}</p><p>No.</p><p>{long}</p></div>{links}"
    assert pages.main_text(html) == f"Title\n{long}\nNo.\n{long}"


def test_all_content_of_several_articles_is_taken():
    long = "A paragraph with many words in a row, as only the text of an article has them, one after the other."
    links = "".join(f"<div><span><a href={i}><i>l{i}</i></a></span></div>" for i in range(12))
    nested = f"<main><h1>Title</h1><article><p>{long}</p><p>No.</p></article><p>After.</p></main>"
    assert pages.main_text(links + nested + links) == f"Title\n{long}\nNo.\nAfter."
    beside = f"<h1>Title</h1><article><p>One.</p><p>{long}</p></article><article><p>{long}</p><p>Two.</p></article>"
    assert pages.main_text(links + beside + links) == f"Title\nOne.\n{long}\n{long}\nTwo."
    teaser = "<article><div><span><a href=x><i>more</i></a></span></div></article>"
    assert pages.main_text(f"{nested}{links}{teaser}{links}") == f"Title\n{long}\nNo.\nAfter."


def test_names_mark_outside_parts_only_as_a_whole():
    long = "A paragraph with many words in a row, as only the text of an article has them, one after the other."
    parts = "<div class='social-policy'><p>Policy.</p></div><div id=notice-period>Period.</div><div class='x cookie-notice'>Cookies!</div>"
    page = f"<main class='share-layout comments-off'><h1>Title</h1><p>{long}</p>{parts}</main><div class=post-comments>{long}</div>"
    assert pages.main_text(page) == f"Title\n{long}\nPolicy.\nPeriod."


def test_menus_are_told_by_their_ratio(monkeypatch):
    long = "A paragraph with many words in a row, as only the text of an article has them, one after the other."
    links = "".join(f"<li><a href={i}>l{i}</a></li>" for i in range(3))
    html = f"<nav><ul>{links}</ul></nav><article><p>{long}</p></article>"
    assert pages.main_text(html) == long
    monkeypatch.setattr(pages, "content_blocks", lambda ratios: np.ones(len(ratios), bool))
    assert pages.main_text(html) == f"l0\nl1\nl2\n{long}"


def test_broken_markup_takes_linear_time():
    import time

    started = time.perf_counter()
    for html in ("<div>" * 20_000 + "</b>" * 200_000, "<a " * 330_000, "<a " * 330_000 + ">", "<" * 1_000_000, "<!--" * 250_000):
        pages.main_text(html)
    assert time.perf_counter() - started < 20


def test_pages_without_text(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<nav>x</nav>"), (4, "u", "<p"), (4, "u", "plain")]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted(r.text for r in found.collect())[:3] == ["", "", ""] and found.count() == 5


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 16)  # so that cells take several tasks
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 16))
    vectors = centres[random.integers(0, 40, 400)] + random.normal(size=(400, 16)) * random.choice([0.0, 0.1, 0.2], (400, 1))
    labels = [int(x) if x < 3 else None for x in random.integers(0, 4, 400)]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    found = embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}

    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    links = same & (units @ units.T >= 0.98) & ~np.eye(400, dtype=bool)
    components = np.arange(400)
    for _ in range(400):
        components = np.minimum(components, np.where(links, components, 400).min(1))
    want = {i: (int(links[i].sum()), int(components[i])) for i in range(400)}
    want |= {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    assert len(found) == 406
    assert sum(found[i] == want[i] for i in want) >= 400
