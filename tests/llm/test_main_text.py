"""Test main-text extraction on synthetic HTML pages with various layouts."""

import pytest

from answerscape.llm.main_text import composite_density, extract_main_text
from answerscape.llm.page_tree import Node
from tests.llm.helpers import documents, get_physical_plan, make_text

PAGES_SCHEMA = "page_id long, html string, text string"

A = make_text(1, 60)
B = make_text(2, 45)
C = make_text(3, 70)
BODY = f"<p>{A}</p><p>Yes.</p><p>{B}</p><p>{C}</p>"
TEXT = f"{A}\nYes.\n{B}\n{C}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_text(n, 3)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader{n}</b><p>{make_text(n, 200)}</p></div>" for n in range(9)
)
SHORT_COMMENTS = "".join(
    f"<div><a href=u>reader</a><p>{make_text(n, 30)}</p></div>" for n in range(12)
)
THREAD = "".join(
    f"<div><a href=u>reader</a> wrote:<p>{make_text(n, 90)}</p></div>"
    for n in range(12)
)
STORY = f"<h1>Title</h1>{BODY}"
STORY_TEXT = f"Title\n{TEXT}"
NOTICE = f"<div><p>{make_text(4, 300)}</p></div>"

CASES = {
    "declared furniture": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><h1>Title</h1>{BODY}</article>"
        f"<aside>{make_text(9, 99)}</aside><footer>{make_text(8, 50)}</footer>",
        f"Title\n{TEXT}",
    ),
    "nothing but density to go by": (
        f"<div>{LINKS}</div><div>We use cookies. <a href=x>Accept</a></div>"
        f"<div><div><h2>Title</h2>{BODY}</div><div><h3>More</h3>{LINKS}</div></div>"
        f"<div>All rights reserved.</div>",
        f"Title\n{TEXT}",
    ),
    "table layout": (f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint</table>", TEXT),
    "comments longer than the article": (
        f'<div class="post">{BODY}</div><div id="userComments">{COMMENTS}</div>',
        TEXT,
    ),
    "furniture within the article": (
        f"<article><header><h1>Title</h1><p>By someone</p></header><p>{A}</p>"
        f'<div class="ad-slot">{B}</div><div>{LINKS}</div><form>Sign up</form><p>{C}</p></article>',
        f"Title\n{A}\n{C}",
    ),
    "title outside": (
        f"<div><h1>Title</h1><div>{BODY}</div>{LINKS}</div>",
        f"Title\n{TEXT}",
    ),
    "sections": (
        f"{LINKS}<div><section>{BODY}</section><section><h2>End</h2><p>Bye.</p></section></div>",
        f"{TEXT}\nEnd\nBye.",
    ),
    "unnamed notice, comments and sidebar": (
        f"<div>{make_text(7, 40)}</div><div><div><h1>Title</h1>{BODY}</div><div>{SHORT_COMMENTS}</div>"
        f"</div><div><h3>About</h3><p>{make_text(8, 25)}</p>{LINKS}</div>",
        f"Title\n{TEXT}",
    ),
    "text in two parts": (
        f'{LINKS}<div class="no-ads"><div>{BODY}</div><div>Buy now</div><div>{BODY}</div></div>',
        f"{TEXT}\n{TEXT}",
    ),
    "deeply wrapped paragraphs": (
        "".join(
            f'<div class="block"><div><div><p>{p}</p></div></div></div>'
            for p in ("Hi.", A)
        ),
        f"Hi.\n{A}",
    ),
    "one long quotation": (
        f"{LINKS}<div><p>Said:</p><blockquote>{BODY}</blockquote></div>",
        f"Said:\n{TEXT}",
    ),
    "misleading wrapper": (
        f'<form><div class="has-sidebar">{LINKS}<div><h1>Title</h1>{BODY}</div></div></form>',
        f"Title\n{TEXT}",
    ),
    "title in a header of the post": (
        f'{LINKS}<div class="post"><div class="post-header"><h1>Title</h1><p>By someone</p></div>'
        f'<div class="post-body">{BODY}</div></div>',
        STORY_TEXT,
    ),
    "title in a header of the main element": (
        f"<header><h1>Site</h1></header><main><header><h2>Title</h2></header>{BODY}</main>",
        STORY_TEXT,
    ),
    "header of a section": (
        f"<article><h1>Title</h1><section><header><h2>One</h2></header>{BODY}</section></article>",
        f"Title\nOne\n{TEXT}",
    ),
    "header never closed": (f"<article><header>{STORY}</article>", STORY_TEXT),
    "title in a box of its own": (
        f"{LINKS}<div><div><h1>Title</h1></div><div>By someone</div><div>{BODY}</div></div>",
        STORY_TEXT,
    ),
    "name of the site above a menu": (
        f"<div><h1>Site</h1></div>{LINKS}<div>{BODY}</div>",
        TEXT,
    ),
    "names that describe the layout": (
        f'<div class="content-sidebar-wrap"><div class="entry share-enabled tag-social">{BODY}'
        f'</div><div class="sidebar">{LINKS}<p>{A}</p></div></div>',
        TEXT,
    ),
    "names run together": (
        f'<div id="topnav">{B}</div>{STORY}<ol class="commentlist"><li><p>{A}</p></ol>',
        STORY_TEXT,
    ),
    "ids that spell out a heading": (
        f'<article>{STORY}<h2 id="related-work">Related work</h2><section id="social-history">'
        f'<h2>Social history</h2><p>{A}</p></section><section id="comments"><h2>Comments</h2>'
        f"<p>{B}</p></section></article>",
        f"{STORY_TEXT}\nRelated work\nSocial history\n{A}",
    ),
    "custom elements": (
        f"<site-nav>{B}</site-nav><cookie-banner>{A}</cookie-banner>{STORY}"
        "<p>Said <relative-time>today</relative-time>.</p>",
        f"{STORY_TEXT}\nSaid today.",
    ),
    "furniture known by its label": (
        f'<article>{STORY}<div aria-label="Advertisement"><p>{A}</p></div>'
        f'<section aria-label="Cookie consent"><p>{B}</p></section></article>',
        STORY_TEXT,
    ),
    "label that is a title": (
        f'<article>{STORY}<section aria-label="Social history"><p>{A}</p></section></article>',
        f"{STORY_TEXT}\n{A}",
    ),
    "icons": (
        '<article><h1>Title<a href="#top" aria-hidden="true">#</a></h1>'
        f'<p><i aria-hidden="true">star</i> <span aria-hidden="false">{A}</span></p></article>',
        f"Title\n{A}",
    ),
    "page behind a dialog": (
        f'<app-root aria-hidden="true"><div aria-hidden="true">{STORY}</div></app-root>'
        f'<div role="dialog">{A}</div>',
        STORY_TEXT,
    ),
    "page within a form": (
        f"<form>{LINKS}<div><h2>Title</h2>{BODY}</div></form>",
        STORY_TEXT,
    ),
    "comments known by their heading": (
        f"{LINKS}<div><div>{STORY}</div><div><h3>9 Comments</h3>{COMMENTS}</div></div>",
        STORY_TEXT,
    ),
    "comments known by their bylines": (
        f"{LINKS}<div><div>{STORY}</div><div>{THREAD}</div></div>",
        STORY_TEXT,
    ),
    "dated list among the paragraphs": (
        f"<div>{STORY}<ul>{f'<li>In 1999<p>{B}</p></li>' * 3}</ul></div>",
        STORY_TEXT + f"\nIn 1999\n{B}" * 3,
    ),
    "short article beside long texts": (
        f"{NOTICE}<article><h1>Title</h1><p>Yes.</p></article><section>{COMMENTS}</section>",
        "Title\nYes.",
    ),
    "short main part beside a long text": (
        f'{LINKS}<div role="main"><h1>Title</h1><p>Yes.</p></div>{NOTICE}',
        "Title\nYes.",
    ),
    "the only article is a teaser": (
        f"<div><h2>Title</h2>{BODY}</div><div><article><h3><a href=x>More</a></h3>"
        f"<p>{make_text(5, 12)}</p></article>{LINKS}</div>",
        STORY_TEXT,
    ),
    "inline furniture": (
        f'<article><p>{A} <span class="ad">Buy</span></p><ins class="adsbygoogle">{C}</ins>'
        '<pre>x <span class="comment"># y</span></pre><a class="share" href=x>Share</a></article>',
        f"{A}\nx # y",
    ),
    "paragraph of links": (
        f"{STORY}<p><a href=a>Home</a> | <a href=b>About</a> | <a href=c>Contact</a></p>",
        STORY_TEXT,
    ),
    "paragraph with links": (
        f"{STORY}<p><a href=a>Ants</a>, like <a href=b>wasps</a>, are <a href=c>insects</a>.</p>",
        f"{STORY_TEXT}\nAnts, like wasps, are insects.",
    ),
    "inline markup and references": (
        '<P title="a>b">un<B>break</B>able \n\t<a href=x>link</a> &lt;i&gt;&amp;amp;&#233;&#x1F600;'
        "&nbsp;1 < 2<br>next<p>unclosed",
        "unbreakable link <i>&amp;é😀 1 < 2\nnext\nunclosed",
    ),
    "unseen content": (
        '<!DOCTYPE html><title>t</title><style>p{}</style><script>a="</p><p>"</script><!-- <p>c -->'
        '<p>seen<svg><text>no</text></svg><span hidden>no</span><div style="display: none">'
        "<div>no</div>no</div><p hidden>no<p>too<script>never closed",
        "seen\ntoo",
    ),
    "plain text": ("just  words", "just words"),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{A}</footer>", ""),
    "deep nesting": ("<div>" * 20_000 + A + "</p>" * 20_000, A),
    "very long": (f"<article>{BODY * 2000}</article>", "\n".join([TEXT] * 2000)),
    "endless tag and reference": (
        f"<p>&#{'9' * 5000};</p>" + '<a b="' * 20_000,
        "\ufffd",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = documents(
        spark, [(None, html, "stale") for html, _ in CASES.values()] * 2, PAGES_SCHEMA
    )
    return extract_main_text(pages_df).collect()


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text(extracted, case):
    html, expected_text = CASES[case]
    actual = [(row.text, row.n_chars) for row in extracted if row.html == html]
    assert actual == [(expected_text, len(expected_text))] * 2


def test_links_reduce_density_for_equal_text_length():
    body = Node("body", -1, chars=5000, link_chars=1000)
    densities = [
        composite_density(
            Node("div", 0, chars=400, link_chars=c, tags=8, link_tags=t), body
        )
        for c, t in [(0, 0), (40, 2), (300, 6), (400, 8)]
    ]
    assert densities == sorted(densities, reverse=True) and densities[-1] == 0


def test_handles_empty_input_and_does_not_shuffle(spark):
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).count() == 0
    assert "Exchange" not in get_physical_plan(
        extract_main_text(documents(spark, [(1, "", "")], PAGES_SCHEMA))
    )
