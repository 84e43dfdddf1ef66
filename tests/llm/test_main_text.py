from plantilla.llm import main_text

# An invented page with everything that is not its article.
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a><li>More</ul></nav><div class="cookie-notice">We use cookies</div>
<div id="wrap"><article class="post-17 entry"><header><h1>Caf&eacute; &amp; more</h1></header><p>First   line<br>goes
on <b>bold<p>Second, with a <a href="#">link</a>.</p><aside>Related</aside><form><p>Your mail</p></form>
<ul><li>one<li>two</ul><div class="comments"><p>Nice post!</p></div></article><div class="sidebar">Popular</div></div><footer>&copy; us</footer>"""


def test_keeps_the_article_alone():
    text = main_text.text_at(main_text.read_page(PAGE), None)
    assert text == "Café & more\n\nFirst line goes on bold\n\nSecond, with a link.\n\none\n\ntwo"


def test_elements_around_the_article_stay():
    article = "<article class='post category-cookies'><p>" + "the story " * 30 + "</p><div class='comments'><p>" + "me too " * 90 + "</p></div></article>"
    plain = "<div><p>" + "the story " * 30 + "</p></div>"
    for around in ("<div class='layout sidebar-right'>{}</div>", "<form>{}<p class='notice'>We use cookies</p></form>", "<div id='widget'>{}</div>", "<main><div class='promo'>{}</div></main>"):
        for inner in (article, plain):
            page = "<body><nav>Home</nav>" + around.format(inner) + "<aside><article>A teaser</article></aside>" * (inner == article)
            assert main_text.text_at(main_text.read_page(page), None) == ("the story " * 30).strip()


def test_body_tags_can_be_left_out():
    article = "<h1>Title</h1>" + "<p>A paragraph of the story.</p>" * 20
    expected = "\n\n".join(["Title", *["A paragraph of the story."] * 20, "A small box"])
    for page in ("<title>t</title>{}<div>A small box</div>", "<html><body class='p-7'>{}<div>A small box</div></body></html>"):
        assert main_text.text_at(main_text.read_page(page.format(article)), None) == expected


def test_title_lead_and_end_outside_the_long_text():
    story = "the story " * 100
    post = f"<h1>Title</h1><p>{'lead ' * 20}</p><div class='text'><div><p>{story}</p></div></div><p>The end.</p>"
    expected = "\n\n".join(["Title", ("lead " * 20).strip(), story.strip(), "The end."])
    links = "<div class='more'><a href='/a'>Another story</a> <a href='/b'>One more</a></div>"
    for page in ("<div class='post'>{}</div>", "<article><div><div><div>{}</div></div></div></article><p>All rights reserved</p>", "<main>{}</main>"):
        assert main_text.text_at(main_text.read_page(f"<body>{page.format(post)}{links}"), None) == expected
    head = f"<div class='post'><div class='head'><h1>Title</h1></div><div class='text'><p>{story}</p></div></div>"
    assert main_text.text_at(main_text.read_page(f"<body>{head}{links}"), None) == f"Title\n\n{story.strip()}"


def test_a_host_agrees_on_a_path(spark):
    # one page has a long box that alone would win; the host's other pages outvote it
    normal = '<div class="story-{0}"><p>' + "the story itself " * 20 + '</p></div><div class="box"><p>short box</p></div>'
    odd = '<div class="story-9"><p>short story</p></div><div class="box"><p>' + "long box " * 40 + "</p></div>"
    rows = [(i, "http://h.example/x", normal.format(i)) for i in range(4)] + [(9, "https://H.example?q", odd)]
    found = main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()}[9] == "short story"


def test_all_containers_of_a_page_vote(spark):
    # the only container that the pages share has seven of their own in it
    names = [chr(97 + i) for i in range(20)]
    pages = ["<div class='shared'>" + "".join(f"<div class='{n}{k}'>" for k in range(7)) + "the story " * 20 for n in names]
    found = main_text.host_paths(spark.createDataFrame([("http://h", p) for p in pages], "url string, html string"), "url", "html")
    assert [r["path"] for r in found.collect()] == [main_text.read_page(pages[0]).elements[1].path]


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, "x", "no tags &am &lt;b&gt;"), (4, "http://a", "<<div <p></"), (None, "http://a", "<p>x"), (5, "http://b", "<p>y" * 20_000)]
    schema = "page_id long, url string, html string, text string, _host string"
    found = main_text.extract_text(spark.createDataFrame([(*r, "old", "h") for r in rows], schema).drop("_host"))
    text = {r["page_id"]: r["text"] for r in found.collect()}
    assert text[1] == text[2] == "" and text[3] == "no tags &am <b>" and text[None] == "x" and len(text[5].split("\n\n")) == 20_000
    assert main_text.extract_text(spark.createDataFrame([], schema)).count() == 0


def test_self_closed_tags_and_generated_ids():
    read = lambda page: main_text.text_at(main_text.read_page(page), None)
    story = "the story " * 30
    for tag in sorted(main_text.VOID | main_text.NO_TEXT):
        page = f"<article><h1><{tag} class='icon'/>Title</h1><p>{story}<{tag}/></p><{tag} src='v'/><p>The end.</p></article>"
        assert read(page) == f"Title\n\n{story.strip()}\n\nThe end.", tag
    page = f"<article><h2 id='cookies'>Cookies</h2><p>{story}</p><section id='sharing'><p>How to share.</p></section><section id='comments'><p>Nice!</p></section></article>"
    assert read(page) == f"Cookies\n\n{story.strip()}\n\nHow to share."
