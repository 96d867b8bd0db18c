"""Whole articles stay, whatever their pages share. All pages are made up for the tests."""

from rollcall.llm import main_text

PAGE = "<html><body><nav><a href='/'>Menu</a></nav><article><h1>Head {0}</h1><p title=it's>{1}</p><p>Stay in touch, dear reader.</p></article><footer>Imprint</footer></body></html>"


def texts(spark, rows):
    return {r["page_id"]: r["text"] for r in main_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, token string")).collect()}


def row(i, host, page):
    return (i, f"http://{host}.example/{i}", page, "extra", "extra")


def test_copies_and_shared_sentences(spark):
    said = lambda i: f"It's story {i} > and its 'end'."
    want = lambda i: f"Head {i} {said(i)} Stay in touch, dear reader."
    page = lambda i: PAGE.format(i, said(i))
    rows = [row(i, "copies", page(0)) for i in range(6)]
    rows += [row(i, "mixed", page(0 if i < 16 else i)) for i in range(10, 19)]
    rows += [row(i, "shared", page(i)) for i in range(20, 40)]
    got = texts(spark, rows)
    assert all(got[i] == want(0) for i in range(6))
    assert all(got[i] == want(0 if i < 16 else i) for i in range(10, 19))
    assert all(got[i] == want(i) for i in range(20, 40))


def test_long_pages_and_empty_tables(spark):
    long = " ".join(f"word{i}" for i in range(200_000))
    assert texts(spark, [row(1, "one", PAGE.format(1, long))])[1] == f"Head 1 {long} Stay in touch, dear reader."
    assert texts(spark, []) == {}
