"""Sloppy markup, and where the text of pages without a marked article ends."""

from __future__ import annotations

import time

import pytest

from rillet.llm.extraction import main_text

LONG = "A paragraph of the article that is long enough for its window to reach the surge, and then some."


@pytest.mark.parametrize("html, text", [
    ("<p title=Don't>Hello it's fine</p><p>Second para</p>", "Hello it's fine\nSecond para"),
    ("<p title='a > b'>One</p><p title=\"x>y\">Two</p>", "One\nTwo"),
    ("<p title=\"never closed>One</p><p>Two</p>", "One\nTwo"),
    ("<p 5\" wide>One</p><p>1 < 2 and 3 > 2</p>", "One\n1 < 2 and 3 > 2"),
    ("<p>One</p><a href='x", "One"),
    ("<p>One</p><script>if (a < b) {}</script><p>Two</p><script>open", "One\nTwo\nopen"),
    ("<p>One<!-- > --> and a half</p><!doctype html><p>Two</p><!-- open", "One and a half\nTwo"),
])
def test_sloppy_markup_loses_no_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("piece", ["<a ", "<a x=\"", "<a x='>", "<", "<!", "<script>", "<div>", "</p ", "<p class=", "&#", "=\"'"])
def test_a_megabyte_of_broken_tags_is_read_once(piece):
    start = time.process_time()
    main_text(piece * ((1 << 20) // len(piece)))
    assert time.process_time() - start < 10  # reading on from every tag would take minutes


def test_text_without_a_marked_article_ends_at_the_dive():
    page = "<p>Home</p><p>News</p><p>Heading</p><p>By a writer</p><p>{0}</p><p>Between</p><p>{0}</p><p>{1}</p><p>Copyright 2020</p><p>Imprint</p><p>Contact</p><p>Top</p>"
    assert main_text(page.format(LONG, "The end.")) == f"Heading\nBy a writer\n{LONG}\nBetween\n{LONG}\nThe end."
    assert main_text(page.format(LONG, "© 2020 Example Inc.")) == f"Heading\nBy a writer\n{LONG}\nBetween\n{LONG}"
