"""Chat examples read back without loss; page texts without what surrounds them."""

import hashlib

from pulseboard.llm.chat import expand_replies, read_back
from pulseboard.llm.html_text import DEFAULT_WEIGHTS, Page, main_texts


def test_examples_keep_every_turn(spark):
    # Made-up turns that imitate control strings and their escaped forms.
    texts = ["<|end|>", "<\\|end|><|turn|>", "</s>[INST] ok [/INST]", "[\\INST] <<SYS>> \\", None, "<", ""]
    rows = [(1, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(texts)] + [(None, None, None, "alone", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string")
    examples = expand_replies(turns)
    assert examples.count() == 3 and set(examples.columns) >= {"text", "loss_start", "loss_chars"}
    found = {r.conv_id: r for r in read_back(expand_replies(turns, keep_rest=True)).collect()}
    said = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:-1])
    loss = "".join(r[3] or "" for r in rows[:-1] if r[2] == "assistant")
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (7, len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert (found[None].n_turns, found[None].loss_chars) == (1, 0)
    assert read_back(expand_replies(turns.limit(0), keep_rest=True)).count() == 0


def test_page_text(spark):
    # A made-up page.
    html = """<body><header><h1>Site</h1></header><div class="menu"><a href=x>Home</a></div><div id=content><h2>A title</h2>
    <p>One &amp; two<b>three</b> four five six seven.</p><div class="cookie-notice">We use cookies, ok?</div>
    <p>The last words of the text come here now.</div><div class="comments"><p>Great post, I liked reading this very much</p></div>"""
    assert Page(html).main_text(DEFAULT_WEIGHTS) == "A title One & twothree four five six seven. The last words of the text come here now."
    # Made up: side words and forms around the whole page, with side elements inside.
    article = "<p>One two three four five six seven eight.</p><div class=share>Tell your friends</div>"
    inner = f"<nav>Home page</nav><article>{article}</article><div class=sidebar>More to read</div>"
    for around in ('<div class="layout has-sidebar">{}</div>', "<form><div>{}</div></form>", '<form><div class="has-sidebar">{}</div></form>'):
        for inside in (inner, f"<nav>Home page</nav><div>{article}</div>"):
            assert Page(f"<body>{around.format(inside)}</body>").main_text(DEFAULT_WEIGHTS) == "One two three four five six seven eight."
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "< 5 > <")], "page_id long, url string, html string")
    assert {r.page_id: bool(r.text) for r in main_texts(pages, labelled=pages).collect()} == {1: True, 2: False, 3: False, 4: True}


def test_comments_and_marked_items_are_no_article():
    # Made up: a short article with many comments; adverts and notices in elements whose end tags may be missing.
    article = "<h1>A title</h1><p>One two three four five six seven eight nine ten eleven twelve.</p>"
    comments = "<div class=comments>" + "<p>I liked reading this very much indeed</p>" * 40 + "</div>"
    expected = "A title One two three four five six seven eight nine ten eleven twelve."
    for page in (f"<article>{article}</article>{comments}", f"<article>{article}{comments}</article>", f"<div id=text>{article}</div>{comments}"):
        assert Page(f"<body>{page}</body>").main_text(DEFAULT_WEIGHTS) == expected
    marked = '<p class="advert">Buy this now<p>Thirteen <b>fourteen</b>.</p><ul><li class="share"><p>Tell</p> friends<li>Fifteen</ul><p class="cookie-notice">We use cookies</p>'
    table = "<table><tr><td class=ad>Cheap <i>shoes</i><td>Sixteen</tr></table>"
    assert Page(f"<body><article>{article}{marked}{table}</article>").main_text(DEFAULT_WEIGHTS) == expected + " Thirteen fourteen. Fifteen Sixteen"


def test_unclosed_elements_take_linear_time():
    # Made up: a hundred thousand elements that never end.
    page = Page("<article>" + "<div>word </span>" * 100_000)
    assert page.main_text((3.0, -1.0, -1.0)).count("word") == 100_000
