"""Pages with broken markup, all made up for the tests."""

import time

import pytest

from tessera.llm.main_text import parse


def shown(page):
    return " ".join("".join(" " if text is None else text for _, text in parse(page).pieces).split())


@pytest.mark.parametrize("page, text", [
    ('<p class="a"">Hello</p>', "Hello"),
    ("<p title='it's'>Hello</p>", "Hello"),
    ('<p data-x="1 > 0">Hello</p>', "Hello"),
    ('Before<p class="never closed>Hello</p>', "Before"),
    ("Before <b", "Before"),
    ("a </ > b </> c", "a b c"),
    ("1 < 2", "1 < 2"),
    ("<script>x</scripts>y</script >Hello", "Hello"),
])
def test_no_markup_reaches_the_text(page, text):
    assert shown(page) == text


def test_stray_end_tags_and_open_elements_keep_their_places():
    page = parse("<div><p>One<table><tr><td>Two<p>Three</i></table>Four</div>Five")
    inside = {text: page.tags[element] for element, text in page.pieces if text}
    assert inside == {"One": "p", "Two": "td", "Three": "p", "Four": "div", "Five": "#page"}


@pytest.mark.parametrize("part", ["<a '", "<a =\"", "<!", "</", "<b>", "</i>", "<b><div>", "<script></script"])
def test_time_grows_with_the_length(part):
    begin = time.process_time()
    parse(part * 60_000)
    parse("<b>" * 60_000 + part * 60_000)
    assert time.process_time() - begin < 15
