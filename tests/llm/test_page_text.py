import pytest

from grimoire.llm.page_text import align, extract_main_text, fold, infer_wrapper, main_text, match, read

# Made-up pages of one site.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="comment">
<header>Site</header><nav><ul>{menu}</ul></nav><div class="cookie-notice">We use cookies</div>
<{tag}><h1>{title} &amp; more</h1><p>First   <b>bold</b>&nbsp;text<br>goes on.<p>Second &eacute;</p>{extra}
<script>if (a < b) document.write("<p>no</p>")</script><form><p>Your name</p></form><!-- <p>old</p> -->
<div class='ad banner'><p>Buy</p></div><p>Share this page</p></{tag}>
<section id="comments"><p>Nice!</p></section><aside>Other</aside><footer>&copy; Site</footer></body></html>"""


def page(i, tag="article"):
    menu = "".join(f"<li><a href='/{k}'>m{k}</a></li>" for k in range(i % 4 + 1))
    return PAGE.format(menu=menu, title=f"Title {i}", extra="<ul><li>one</li><li>two</li></ul>" * (i % 2), tag=tag)


def expected(i, template=()):
    lines = [f"Title {i} & more", "First bold text goes on.", "Second é", *(["one", "two"] * (i % 2)), "Share this page"]
    return "\n".join(x for x in lines if x not in template)


def test_fold_and_align():
    assert fold("a b c b c b c d".split()) == ["a", "(b c)+", "d"]
    assert align(["a", "b", "d"], ["a", "c", "d"]) == ["a", "(b)?", "(c)?", "d"]
    wrapper = ["a", "(b)?", "(c)?", "d"]
    assert align(wrapper, ["a", "b", "d"]) == wrapper


def test_reads_the_article_only():
    alone = {"wrapper": "", "article": ["?"], "template": []}
    for tag in ("article", "main", "div"):
        for i in range(2):
            assert main_text(page(i, tag), alone) == expected(i)


def test_wrapper_tells_template_from_text():
    wrapper = infer_wrapper([page(i) for i in range(6)])
    assert ")+" in wrapper["wrapper"] and ")?" in wrapper["wrapper"]
    assert "Share this page" in wrapper["template"]
    assert "Title 1 & more" not in wrapper["template"]


def test_unclosed_and_broken_markup():
    assert [x.words for x in read("<p>a < b <p>c</div><i>d</i> &lt;e&gt; <script>x")[1]] == ["a < b", "c", "d <e>"]


@pytest.mark.parametrize(
    "outer",
    [
        "<div class='content has-sidebar'>{}</div>",
        "<article class='post no-comments'>{}</article>",
        "<form id='page'>{}</form>",
        "<main><div class='content has-sidebar'><article>{}</article></div></main>",
    ],
)
def test_outer_elements_with_frame_names_keep_their_text(outer):
    text = "<h1>Title</h1><p>A first paragraph of the text.</p><div class='ad'>Buy</div><p>And a second one.</p>"
    page = f"<body><nav><ul><li>Home</li></ul></nav>{outer.format(text)}<div id='comments'><p>Nice!</p></div></body>"
    assert main_text(page, {"article": ["?"], "template": []}) == "Title\nA first paragraph of the text.\nAnd a second one."


def test_rows(spark):
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(4)]
    rows += [(10, "http://b.example/", None), (11, None, ""), (None, "nonsense", "plain words"), (0, "http://a.example/0", page(0))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows)
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts == {**{i: expected(i) for i in range(4)}, 10: "", 11: "", None: "plain words"}
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_text_that_pages_share_stays_in_the_article(spark):
    shared = "<h2>References</h2><p>Written by the staff.</p>"
    menu = "<div class='top'><p>Home</p><p>News</p></div>"
    part = lambda i, k: f"<div class='part'><p>Part {k} of text {i}.</p>{shared if k == 2 else ''}</div>"
    rows = [(i, f"http://a.example/{i}", f"<body>{menu}<article><p>Text {i}.</p>{shared}</article></body>") for i in range(20)]
    rows += [(i, f"http://b.example/{i}", f"<body>{menu}{part(i, 1)}{part(i, 2)}</body>") for i in range(20, 40)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    end = "\nReferences\nWritten by the staff."
    expected = {i: f"Text {i}." + end if i < 20 else f"Part 1 of text {i}.\nPart 2 of text {i}." + end for i in range(40)}
    assert {r["page_id"]: r["text"] for r in found} == expected


@pytest.mark.parametrize(
    "part, text",
    [
        ("<section id='related-work'><p>Earlier results.</p></section>", "Earlier results."),
        ("<div class='search-algorithms'><p>Sort first.</p></div>", "Sort first."),
        ("<p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p>", "Let x=1."),
        ("<p class='share-price lead'>Up by 3.</p>", "Up by 3."),
        ("<p class='ad'>Buy <b>now</b>!</p>", ""),
        ("<p class='ad'>Buy now!<p>After it.", "After it."),
        ("<ul><li>One</li><li class='advert'><p>Buy</p><ul><li>now</li></ul></li><li>Two</li></ul><p>End.</p>", "One\nTwo\nEnd."),
        ("<ul><li class='ad-slot'>Buy</ul><p>End.</p>", "End."),
        ("<p>Before <span class='ad'>buy <span>now</span></span>after.</p>", "Before after."),
        ("<p>Before <span class='ad'>buy<p>After.</p>", "Before\nAfter."),
        ("<div class='comment-list'><p>Nice!</p></div>", ""),
        ("<p>See <a class='related' href='x'>this</a>.</p>", "See this."),
    ],
)
def test_parts_of_an_article(part, text):
    page = f"<body><nav>Menu</nav><article><h1>Title</h1><p>A paragraph that is long enough.</p>{part}</article></body>"
    found = main_text(page, {"wrapper": "", "article": ["?"], "template": []})
    assert found == "Title\nA paragraph that is long enough." + (text and f"\n{text}")


def test_match_finds_places_in_order():
    assert align(["a", "b"], ["(a)+", "b"]) == ["(a)+", "b"]
    assert match("a b c b c a d".split(), "!a (b c)+ (a)?") == [0, 1, 2, 1, 2, 3, None]


@pytest.mark.parametrize("names", ["", " class='x{}'"])
def test_menus_that_differ_from_page_to_page(spark, names):
    # Made-up pages without article element: the menu changes, and the text lies in several divisions.
    def source(i):
        menu = "".join(f"<p><a href='/{k}'>Topic {k}</a></p>" for k in range(i, i + 2 + i % 3))
        parts = "".join(f"<div{names.format('b')}><p>Part {k} of text {i}.</p></div>" for k in range(3))
        links = f"<div{names.format('b')}><p><a href='/'>Source {i}</a></p></div>" if i == 7 else ""
        return f"<body><div{names.format('a')}>{menu}</div>{parts}{links}</body>"

    rows = [(i, f"http://a.example/{i}", source(i)) for i in range(20)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = lambda i: "\n".join([f"Part {k} of text {i}." for k in range(3)] + ["Source 7"] * (i == 7))
    assert {r["page_id"]: r["text"] for r in found} == {i: text(i) for i in range(20)}
