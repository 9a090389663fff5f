"""Main text of pages made up for the tests."""

from pyspark.sql import functions as F

from ledgerline.llm.extraction import extract_main_text, main_text

TEXT = "A sentence of the article that is long enough to look like content, and then some more of it."


def test_article_without_its_surroundings():
    html = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header>Site <b>name</b></header>
    <nav><ul><li><a href="/">Home</a><li><a>More</a></ul></nav><div class="cookie-notice">{TEXT} We use cookies.</div>
    <article><header><h1>Caf&eacute; &amp; bar</h1></header><div class="ad">{TEXT} Buy!</div><p><b>{TEXT}<br>Second
       line <span class="advert">now</span> ends.<p>{TEXT}<script>var t="</p>";</script> Rest.<form><p>Your name</p></form><ul><li>One<li>Two</ul>
    <section id="comments"><p>{TEXT} I disagree.</p></section></article><aside>{TEXT}</aside><footer>&copy; us</footer>"""
    assert main_text(html).split("\n\n") == ["Café & bar", f"{TEXT} Second line ends.", f"{TEXT} Rest.", "One", "Two"]


def test_page_without_article_element():
    menu = "".join(f"<div><a href='/{i}'>item {i}</a></div>" for i in range(12))
    html = f"<body>{menu}<div id=content><h2>Title</h2><p>{TEXT}</p><p>Short.</p><div>{TEXT}</div></div>{menu}<div>imprint</div></body>"
    assert main_text(html).split("\n\n") == ["Title", TEXT, "Short.", TEXT]


def test_short_title_and_closing_paragraphs_without_article_element():
    menu = "".join(f"<div><a href='/{i}'>item {i}</a></div>" for i in range(12))
    want = ["A short name", *[(TEXT * 5)[:400]] * 5, "So it ended.", "Good night."]
    story = f"<h1>{want[0]}</h1>" + "".join(f"<p>{text}</p>" for text in want[1:])
    for html in (f"<div><div>{story}</div></div>", f"<section>{story}</section>", story):
        assert main_text(f"<body>{menu}{html}{menu}</body>").split("\n\n") == want
    assert main_text(f"<body>{menu}<div><div>Name</div><div>{TEXT}</div></div>{menu}</body>").split("\n\n") == ["Name", TEXT]


def test_form_around_the_whole_page():
    menu = "<div class='nav-primary'><a href='/'>Home</a></div>"
    story = f"<h1>A title</h1><p>{TEXT}</p><p>{TEXT}</p><form><p>Your mail address</p></form>"
    for inner in (f"<div id='content'>{story}</div>", f"<article>{story}</article>"):
        html = f"<body><form id='aspnetForm' class='form'>{menu}{inner}<div class='comment-list'><p>{TEXT} No!</p></div></form><div>imprint</div></body>"
        assert main_text(html).split("\n\n") == ["A title", TEXT, TEXT]


def test_one_word_of_a_compound_name_sets_nothing_apart():
    html = f"""<body><article class="related-work"><h1>A title</h1><p>{TEXT}</p><div id="form-factor"><p>{TEXT} Small.</p></div>
    <div class="related-posts"><p>{TEXT} More.</p></div><div class="cookie-notice">{TEXT}</div><div id="comments-2">{TEXT}</div></article></body>"""
    assert main_text(html).split("\n\n") == ["A title", TEXT, f"{TEXT} Small."]
    assert main_text(f"<article class='related'><h1>A title</h1><p>{TEXT}</p></article>").split("\n\n") == ["A title", TEXT]


def test_head_of_a_block_is_kept_and_that_of_the_site_is_not():
    html = f"""<body><div id="page"><header><h1>The site</h1></header><div class="post"><header><h1>A title</h1></header><p>{TEXT}</p><p>{TEXT}</p></div>
    <div><a href="/">Home</a></div></div></body>"""
    assert main_text(html).split("\n\n") == ["A title", TEXT, TEXT]


def test_page_of_comments_only_has_no_text():
    remarks = "".join(f"<div class='comment'><p>{TEXT}</p></div>" for _ in range(9))
    assert main_text(f"<body><nav><a href='/'>Home</a></nav><div id='comments'>{remarks}</div></body>") == ""


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "<html><script>x</script>", 4: "plain & simple", 5: "<article>" + f"<p>{TEXT}" * 5000, 6: "<b>" * 3000 + "deep", 7: "<p>a < b </ p > &#x41;"}
    df = spark.createDataFrame(list(pages.items()), "page_id long, html string")
    got = {r[0]: r[1] for r in df.select("page_id", extract_main_text(F.col("html"))).collect()}
    assert (got[1], got[2], got[3], got[4], got[6]) == ("", "", "", "plain & simple", "deep")
    assert got[5].count(TEXT) == 5000 and got[7].startswith("a < b")
