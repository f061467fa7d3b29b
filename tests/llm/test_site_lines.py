"""Boilerplate lines of sites, and the text of web pages."""

from __future__ import annotations

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from yieldlake.llm import site_lines
from yieldlake.llm.site_lines import drop_site_lines, html_text


def test_common_lines_go_per_site(spark):
    rows = [(i, "a.org", f"  Menu\nown line {i}\n\nonly here {i}") for i in range(6)]
    rows += [(10 + i, "b.org", f"Menu\nother {i}" if i < 3 else f"text {i}") for i in range(20)]
    rows += [(40, "a.org", "Menu"), (41, None, "Menu\nkept"), (42, "a.org", None), (43, "a.org", "")]
    rows += [(50 + i, "c.org", "a whole page\nthat is copied") for i in range(9)]
    got = {r.page_id: r.text for r in drop_site_lines(
        spark.createDataFrame(rows, "page_id long, host string, text string"), F.col("host")).collect()}
    want = {i: text for i, _, text in rows} | {i: f"own line {i}\n\nonly here {i}" for i in range(6)} | {40: ""}
    assert got == want


def test_body_of_near_copies_stays(spark):
    body = [prose(100 + i, 8) for i in range(20)]
    rows = [(i, "a", "\n".join(["Menu", *body, f"version {i}"])) for i in range(6)]
    rows += [(i, "a", f"Menu\n{prose(i, 40)}") for i in range(6, 100)]
    got = drop_site_lines(spark.createDataFrame(rows, "page_id long, host string, text string"), F.col("host")).collect()
    assert {r.page_id: r.text for r in got} == {i: text.removeprefix("Menu\n") for i, _, text in rows}


def test_small_sites(spark):
    rows = [(i, "four", f"{prose(i, 40)}\nContact") for i in range(4)]
    rows += [(10 + i, "two", f"{prose(10 + i, 40)}\nContact") for i in range(2)]
    rows += [(20 + i, "half", prose(20 + i, 40) + "\nContact" * (i < 2)) for i in range(4)]
    rows += [(30, "one", "Contact")]
    got = drop_site_lines(spark.createDataFrame(rows, "page_id long, host string, text string"), F.col("host")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: text.removesuffix("\nContact") if host == "four" else text for i, host, text in rows}


def plain_cleaning(rows):
    """What is left of (key, host, text) rows by counting lines in plain Python."""
    sites = {}
    for _, host, text in rows:
        sites.setdefault(host, set()).add(text)
    common = {}
    for host, pages in sites.items():
        counts = Counter(line for text in pages for line in {line.strip(" \t\r") for line in text.split("\n")} - {""})
        common[host] = {line for line, n in counts.items() if n - 2 > 0.08 * len(pages)}
    return {key: "\n".join(line for line in text.split("\n") if line.strip(" \t\r") not in common[host]) for key, host, text in rows}


@pytest.mark.parametrize("limit", [2_000_000, 0])
def test_templates_and_headings_match_plain_counting(spark, monkeypatch, limit):
    """Made-up sites: one of template pages with few words of their own, one with a heading on a few pages."""
    monkeypatch.setattr(site_lines, "BROADCAST_LINES", limit)
    menu = "\n".join(f"Menu item {i}" for i in range(30))
    rows = [(i, "shop", f"{menu}\n{prose(i, 24)}") for i in range(200)]
    rows += [(200 + i, "recipes", ("Ingredients\n" if i < 20 else "") + f" Footer\n{prose(200 + i, 30)}") for i in range(320)]
    rows += [(600 + i, "small", "Footer\n" * (i < 4) + prose(600 + i, 20)) for i in range(10)]
    got = {r.page_id: r.text for r in drop_site_lines(
        spark.createDataFrame(rows, "page_id long, host string, text string"), F.col("host")).collect()}
    assert got == plain_cleaning(rows)
    assert not any("Menu" in text or "Footer" in text for text in got.values())
    assert sum("Ingredients" in text for text in got.values()) == 20


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    cleaned = drop_site_lines(odd_docs, F.col("source"))
    assert cleaned.columns == odd_docs.columns
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, odd_docs.collect()))
    assert drop_site_lines(no_docs, F.col("source")).count() == 0


def test_html_becomes_lines(spark):
    page = ("<html><head><title>T &amp; C</title><script>var a='</p>';</script></head><body><!-- <p>no</p> --><ul><li>"
            "<a href='/x'>One</a></li><li>Two</li></ul><p>Some <b>bold</b> text<br>next &lt;line&gt;&nbsp;caf&eacute;&#8217;s</p></body></html>")
    assert spark.range(1).select(html_text(F.lit(page))).first()[0] == "T & C\nOne\nTwo\nSome bold text\nnext <line> café’s"


def test_html_takes_linear_time():
    start = time.perf_counter()
    for piece in (" ", "<", "<a", "<!--", "<script>", "a<b ", "&lt", "\n ", "<p", "</"):
        site_lines.visible_text(piece * 300_000)
    site_lines.visible_text("<" + "a" * 1_000_000)
    assert time.perf_counter() - start < 20
    assert site_lines.visible_text("a<!-- b") == "a" and site_lines.visible_text("2 < 3 <style>x") == "2 < 3"
    assert site_lines.visible_text(None) is None and site_lines.visible_text("") == ""
