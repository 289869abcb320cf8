"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

from quayside.llm.html_text import extract_main_text

LONG_TEXT = (
    "The harbour of the town was full of ships, and it is said that this was the busiest day of all the year. "
    * 2
)
LONG_TEXT = LONG_TEXT.strip()
MEDIUM_TEXT = "This is a sentence of middling length that has some of the words which are common in prose."
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(4)) + "</ul>"
)

PAGES = {
    None: "",
    "": "",
    "<html><head><title>Title</title></head><body></body></html>": "",
    LINKS: "",
    LONG_TEXT: LONG_TEXT,
    f"<div>{LINKS}</div><div><p>{MEDIUM_TEXT}</p></div><div>© Someone</div>": MEDIUM_TEXT,
    # Without semantic markup, short blocks are classified by their neighbours, or by their siblings at a boundary.
    f"<div>Site</div>{LINKS}<div><h2>Ships</h2><p>{LONG_TEXT}<p>Yes.<p>{LONG_TEXT}<p>The end.</div><div>Print</div>{LINKS}": (
        f"Ships\n{LONG_TEXT}\nYes.\n{LONG_TEXT}\nThe end."
    ),
    f"{LINKS}<p>{MEDIUM_TEXT}</p>{LINKS}<div><p>{LONG_TEXT}</p></div>": LONG_TEXT,
    (
        f"<div class='a'>{MEDIUM_TEXT}</div><div class='b'><p>{LONG_TEXT}<p>{LONG_TEXT}<p>{LONG_TEXT}</div><div class='b'><p>{MEDIUM_TEXT}</div>"
        f"<div class='c'><h3>Replies</h3><div><a href='/ana'>Ana</a><p>{LONG_TEXT}</div><div><p>{MEDIUM_TEXT}</div></div>"
    ): f"{LONG_TEXT}\n{LONG_TEXT}\n{LONG_TEXT}\n{MEDIUM_TEXT}",
    f"{LINKS}<div><p>{'港の船 ' * 30}<p>end</div><div>Print</div>": f"{'港の船 ' * 29}港の船\nend",
    f"<form><div class='content-sidebar'><h1>Title</h1><p>{LONG_TEXT}<aside>More</aside></div></form>": f"Title\n{LONG_TEXT}",
    # Even prose is treated as boilerplate when the markup identifies it as such.
    (
        f"<body class='has-sidebar'><header>{LONG_TEXT}</header><div id='cookie-notice'>{LONG_TEXT}</div><div><p>{LONG_TEXT}</div>"
        f"<form><p>{LONG_TEXT}</form><section class='comments'><article>{LONG_TEXT}!</article></section><aside>{LONG_TEXT}</aside>"
    ): LONG_TEXT,
    (
        f"<div>{LONG_TEXT}</div><article><header><h1><a href='/'>Title</a></h1></header><p>{LONG_TEXT}<div class='ad'>Buy</div>"
        f"<p>x | y | z<p><a href='/more'>Read more</a><footer>Tags</footer></article>"
    ): f"Title\n{LONG_TEXT}\nx | y | z",
    "<article><p><b>Un<i>closed</i><br><p> a &amp;\n b&nbsp;&#233; &lt;p&gt;<br>c<br> <br>d</article></div>after": (
        "Unclosed\na & b é <p> c\nd"
    ),
    "<main><script>a='</p><p>b'</script><style>p{}</style><!-- <p>c --><p hidden>d<p>e<![if x]>f<button>g": "ef",
    "<article>" + "<div>" * 5000 + "<p>deep" * 20_000: "\n".join(["deep"] * 20_000),
}


def test_extracts_main_text_with_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, html, "old", "other", "other") for html in PAGES] * 2
    pages_df = spark.createDataFrame(
        rows, "url string, html string, text string, blocks string, row string"
    )
    extracted_df = extract_main_text(pages_df)
    result_rows = extracted_df.collect()
    assert extracted_df.columns == pages_df.columns and len(result_rows) == len(rows)
    for row in result_rows:
        assert row.text == PAGES[row.html]


def test_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []
