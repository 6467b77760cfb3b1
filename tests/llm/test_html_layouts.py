"""Main text of made-up pages whose layouts and sentences the model was not trained on, and of broken pages."""

import time

import pytest

from ledgerloom.llm import html_extract, jobs

A = "The harbour was rebuilt after the great fire, and every house along the quay got a roof of slate that still holds today."
B = "Nobody remembers who drew the first map of these islands, but the names on it are the ones that sailors use."
MENU = "<a href=1>Start</a> <a href=2>Maps</a> <a href=3>Contact</a>"
MODEL = html_extract.train()


@pytest.mark.parametrize("page, text", [
    (f"<article><h1>Slate</h1><p>{A}</p><p><a href=x>{B}</a></p><ul><li><a href=y>Read the whole report on slate roofs here</a></li></ul></article>",
     f"Slate\n{A}\n{B}\nRead the whole report on slate roofs here"),
    (f"<body><div>{MENU}</div><div><div>{A}</div><div>{B}</div></div></body>", f"{A}\n{B}"),
    (f"<body><div>{MENU}</div><div>{A}</div><div>{B}</div></body>", f"{A}\n{B}"),
    (f"<div>{A}</div>", A),
    (f"{A}\n  {B}", f"{A} {B}"),
    ("Hello &amp; welcome", "Hello & welcome"),
    (f"<table><tr><td>{MENU}</td><td>{A}</td></tr></table>", A),
    (f'<article><p title="a > b">{A}</p><p class="open>{B}', A),
])
def test_other_layouts(page, text):
    assert html_extract.main_text(page, MODEL) == text


@pytest.mark.parametrize("page", [
    "<a " * 330_000, "<a '" * 250_000, '<a "<a" ' * 120_000, "<div>" * 90_000 + "</p></x>" * 70_000, "<i><div>" + "<span>" * 90_000 + "</i>" * 90_000,
    "<!--" * 250_000, "<script>" * 120_000,
], ids=["tags", "quotes", "quoted tags", "unmatched", "other inline", "comments", "scripts"])
def test_broken_pages_take_time_in_proportion(page):
    start = time.process_time()
    html_extract.main_text(page, MODEL)
    assert time.process_time() - start < 15


def test_registered_job_on_odd_pages(spark, tmp_path):
    schema = "page_id long, url string, html string, text string, n_chars string"
    rows = [(1, "u", None, "x", "y"), (2, None, f"<p>{A}</p>", "x", "y"), (2, None, f"<p>{A}</p>", "x", "y")]
    for name, some in (("some", rows), ("none", [])):
        spark.createDataFrame(some, schema).write.parquet(str(tmp_path / name / "pages.parquet"))
        got = jobs.page_texts(spark, str(tmp_path / name))
        assert got.columns == ["page_id", "url", "text", "n_chars"]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted([(p, u, A if h else "", len(A) if h else 0) for p, u, h, _, _ in some], key=repr)
