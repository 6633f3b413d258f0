"""Main text of pages made up for the test."""

from __future__ import annotations

from feedmill.llm.html_text import extract_main_text, main_text

LONG = "Some words of a paragraph that belongs to the article, with commas and a full stop."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body class="has-sidebar">
      <nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>no</p> --><script>var t = "</p><p>no";</script>
      <div class="wrap banner"><div class="ad">Buy this</div>
      <article><header><h1>Head&amp;line</h1></header><p><b>{LONG}<br>next<p>Two
      lines &lt;b&gt; and <i>in</i>line</p><form><input><button>Send</button></form>
      <section class="comments"><p>A reader says so.</p></section></article></div>
      <aside>See also</aside><div id="cookie-notice">We use cookies</div><p hidden>Not shown</p><footer>&copy; me</footer>"""
    assert main_text(page) == f"Head&line {LONG} next Two lines <b> and inline"


def test_densest_part_without_article_element():
    links = "".join(f'<li><a href="/{i}">Link number {i}</a></li>' for i in range(40))
    page = f"<body><div><ul>{links}</ul></div><div><div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div></div></body>"
    assert main_text(page) == " ".join([LONG] * 3)


def test_several_articles():
    texts = [" ".join([LONG] * n) for n in (5, 4, 3)]
    parts = [[f"{i}{j} {t}" for j in range(5 - i)] for i, t in enumerate(texts)]
    for n in (2, 3):
        body = "".join("<article>" + "".join(f"<p>{p}</p>" for p in part) + "</article>" for part in parts[:n])
        want = " ".join(p for part in parts[:n] for p in part)
        assert main_text(f"<body><nav>Menu</nav><div>{body}</div></body>") == want


def test_blocks_beside_the_article_in_main():
    links = "".join(f'<li><a href="/{i}">Link number {i}</a></li>' for i in range(9))
    body = f"<article><h1>Head</h1><p>{LONG}</p><p>{LONG}</p><p>Short.</p></article>"
    page = f"<main><div><ul>{links}</ul></div>{body}<div><p>{LONG}</p></div><div><b>12</b> <i>likes</i></div></main>"
    assert main_text(page) == f"Head {LONG} {LONG} Short. {LONG}"


def test_forms_and_names_keep_running_text():
    text = f"<p>{LONG}</p><p>{LONG}</p>"
    controls = '<input name="q"><select><option>One</option></select><button>Go</button>'
    assert main_text(f'<body><form action="/">{controls}<div>{text}</div></form></body>') == f"{LONG} {LONG}"
    assert main_text(f"<body><form>{controls}<article>{text}</article></form></body>") == f"{LONG} {LONG}"
    assert main_text(f'<body><div class="has-sidebar">{text}</div></body>') == f"{LONG} {LONG}"
    page = f"""<article>{text}<h2 id="search">Search</h2><section id="related-work"><h3>Work</h3>{text}</section>
      <pre>x = 1 <span class="hljs-comment"># one</span></pre><div class="share"><a href="/x">Share this</a></div></article>"""
    assert main_text(page) == f"{LONG} {LONG} Search Work {LONG} {LONG} x = 1 # one"


def test_comments_adverts_and_notices_stay_out_however_long():
    text = f"<p>{LONG}</p>" * 3
    for name in ('class="comments"', 'id="comment-12"', "class=ad", 'class="box cookie-notice"', 'class="newsletter-signup"'):
        page = f"<article><h1>Head</h1>{text}<div {name}><p>{LONG * 5}</p></div>{text}</article>"
        assert main_text(page) == " ".join(["Head", *[LONG] * 6])
    assert main_text(f'<article><div class="has-comments no-ads">{text}</div></article>') == " ".join([LONG] * 3)


def test_quotes_in_unquoted_attributes():
    page = f"""<article><p title=it's>{LONG}</p><p data-x="a>b" title = 'c>d' y=>{LONG}</p><a href=x"y>in</a> <i b'>out</i></article>"""
    assert main_text(page) == f"{LONG} {LONG} in out"


def test_short_headline_and_last_paragraph_without_article_element():
    links = "".join(f'<li><a href="/{i}">Link number {i}</a></li>' for i in range(3))
    text = "<div>" + f"<p>{LONG}</p>" * 9 + "</div>"
    page = f"""<body><h2>Menu</h2><ul>{links}</ul><div><h1>Short</h1><div class="share">Share</div>{text}<div><p>The end.</p></div></div>
      <div><p>&copy; Us.</p></div><h3>More</h3><ul>{links}</ul><p>Not this.</p></body>"""
    assert main_text(page) == " ".join(["Short", *[LONG] * 9, "The end."])


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain  text\n only"), (4, "u", "<p>a<p>b"), (5, "u", "<<a <div"),
            (6, "u", "<article>x"), (6, "u", "<article>x"), (7, "u", "<div>" * 3000 + "deep"), (8, "u", "</div></p>z")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, text string")
    got = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    assert got == [(1, ""), (2, ""), (3, "plain text only"), (4, "a b"), (5, "<<a <div"), (6, "x"), (6, "x"), (7, "deep"), (8, "z")]
    assert extract_main_text(pages.limit(0)).collect() == []
