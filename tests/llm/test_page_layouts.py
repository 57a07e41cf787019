"""Main text of made-up pages in layouts that no labelled page has in the same form."""

import pytest

from arbiscope.llm import main_text

ONE = "The old mill by the river was sold last week to a family that wants to grind flour there again."
TWO = "It had stood empty since the flood, and most of its windows were broken by boys from the village."
MENU = '<ul class="nav"><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul>'
FOOT = '<div class="footer">All rights reserved by the owners of this site.</div>'
TEXT = f"<p>{ONE}</p><p>They start soon.</p><p>{TWO}</p>"
WANTED = f"{ONE} They start soon. {TWO}"


@pytest.fixture(scope="module")
def model():
    return main_text.default_model()


@pytest.mark.parametrize("body, wanted", [
    (f"<div>{TEXT}</div>", WANTED),
    (f'<div class="post-content">{TEXT}</div>', WANTED),
    (f'<div id="content">{TEXT}</div>', WANTED),
    (TEXT, WANTED),
    (f"<table><tr><td>{TEXT}</td></tr></table>", WANTED),
    (f"<article><div>{ONE}</div><div>{TWO}</div></article>", f"{ONE} {TWO}"),
    (f"<article><p>{ONE}</p><ul><li><a href='/x'>The mill</a></li><li><a href='/y'>The river</a></li></ul></article>",
     f"{ONE} The mill The river"),
    (f'<div><div class="story">{TEXT}</div><div class="comments"><p>{TWO}</p></div></div>', WANTED),
    (f'<article class=a"><p class=b">{ONE}</p></article>', ONE),
])
def test_layouts(model, body, wanted):
    assert main_text.extract(f"<html><body>{MENU}{body}{FOOT}</body></html>", model) == wanted
