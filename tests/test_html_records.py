import os

import pytest

from postlake.functions import html
from postlake.functions.selectors import Selector, read_records
from postlake.plans.pages import QUOTE_CONTAINER, QUOTE_FIELDS, extract_html_records
from postlake.sources.html_records import extract_records


def values(page, container, *selectors):
    fields = {str(k): (Selector.parse(s), None) if isinstance(s, str) else (Selector.parse(s[0]), s[1]) for k, s in enumerate(selectors)}
    return [(record, int(name), value) for record, name, _, value in read_records(page, Selector.parse(container), fields)]


PAGE = """<ul id=top><li class="x a">1<li class=b data-k="en-GB">2 <b>b&amp;c</b><ul><li class=a>3</ul>
<li><p>4<div class=a>5</div><a href="u?a=1&amp;b" href=v>6<br/>7</a><a>8</a></ul><script>"<li class=a>no</li>"</script>"""


@pytest.mark.parametrize("selector, want", [
    ("li.a", ["1", "3"]), ("ul > li > ul li", ["3"]), ("#top > .b", ["2 b&c3"]), ("li li, b", ["b&c", "3"]), ("[data-k|=en] > b", ["b&c"]),
    ("li > div", ["5"]), ("p", ["4"]), ("a[href^='u?']", ["67"]), ("li.x.a", ["1"]), ("script", ['"<li class=a>no</li>"']), ("i", []), ("*.b b", ["b&c"]),
])
def test_selectors(selector, want):
    assert [v.strip() for *_, v in values(f"<html>{PAGE}</html>", "html", selector)] == want


def test_records_attributes_and_nesting():
    page = "<div class=q>a<i>1</i><div class=q><i>2</i></div></div><i>3</i><div class='q'/><i title>4"
    assert sorted(values(page, "div.q", "i")) == [(0, 0, "1"), (0, 0, "2"), (1, 0, "2"), (2, 0, "4")]
    assert values(page, "div.q", ("i[title]", "title"), ("i", "id")) == [(0, 1, None), (0, 1, None), (1, 1, None), (2, 0, ""), (2, 1, None)]
    with pytest.raises(ValueError):
        Selector.parse("> a")
    with pytest.raises(ValueError):
        Selector.parse("a:hover")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quotes_of_captured_pages(spark, scale):
    """Compared with a walk over the whole tree of each page."""
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    text = lambda node: "".join(c if isinstance(c, str) else text(c) for c in node.children)
    within = lambda node, tag, word=None: [n for n in node.descendants() if n.tag == tag and (not word or word in n.classes())]
    want = []
    for page in spark.read.parquet(f"{d}/html_pages.parquet").select("page_id", "html").collect():
        for record, div in enumerate(within(html.parse(page.html), "div", "quote")):
            found = {
                "text": [text(n) for n in within(div, "span", "text")],
                "author": [text(n) for n in within(div, "small", "author") if n.parent.tag == "span" and n.parent is not div],
                "author_url": [n.attrs.get("href") for n in within(div, "a") if n.parent.tag == "span"],
                "tag": [text(n) for tags in within(div, "div", "tags") for n in within(tags, "a", "tag")],
            }
            want += [(page.page_id, record, name, k, v) for name, vs in found.items() for k, v in enumerate(vs)]
    got = sorted(map(tuple, extract_html_records(spark, d).collect()))
    assert len(want) > 100 and got == sorted(want)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (None, "<div class=quote><span class=text>a</span>"), (3, "<p>" * 20_000)], "record_index long, html string")
    got = extract_records(df.withColumnRenamed("record_index", "key"), QUOTE_CONTAINER, QUOTE_FIELDS, "key")
    assert [tuple(r) for r in got.collect()] == [(None, 0, "text", 0, "a")]
