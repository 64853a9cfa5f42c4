from ordermill.llm.url_filter import judged

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]


def parts(url):
    """Host and path by plain string search."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
    path = rest[end:]
    stop = min([i for i, c in enumerate(path) if c in "?#"], default=len(path))
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path[:stop]


URLS = [None, "", "no scheme", "http://", "https://Example.COM/en/a?b=/c#d", "http://www.example.com/en/", "http://a.www.example.com/en/x", "http://example.com",
        "http://example.com?x=/en/", "http://notexample.com/en/1", "http://shop.net/es/1", "http://shop.net/de/1", "ftp://É.net/es/ä", "a://b://c/d", "http://x.org/a\nb", "http://com/"]


def test_parts_and_rules(spark):
    rows = [(i, u, "mine") for i, u in enumerate(URLS)]
    got = {r.page_id: r for r in judged(spark.createDataFrame(rows, "page_id long, url string, depth string"), RULES).collect()}
    assert len(got) == len(URLS)
    for i, url, _ in rows:
        host, path = parts(url)
        fits = [(len(h + p), v, h + p) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, None))
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, best[2]), url
        assert got[i].verdict == best[1] if best[1] else got[i].verdict in ("allow", "block")


def test_trees_learn_from_labels(spark):
    """Invented URLs: long ones full of digits and parameters are unwanted."""
    good = [(f"http://site{i % 7}.org/news/story-{i}", 0) for i in range(300)]
    bad = [(f"http://x{i}.org/{i * 7919}/{i * 104729}/p?id={i * 31}&r={i * 17}&s={i}", 1) for i in range(300)]
    rows = good + bad
    learn = spark.createDataFrame([r for i, r in enumerate(rows) if i % 3], "url string, label int")
    test = spark.createDataFrame([r for i, r in enumerate(rows) if i % 3 == 0], "url string, truth int")
    got = judged(test, [], learn).collect()
    assert sum((r.verdict == "block") == bool(r.truth) for r in got) >= 0.95 * len(got)


def test_no_labels_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.org/x",)], "url string")
    assert [r.verdict for r in judged(pages, RULES).collect()] == ["allow"]
    assert judged(pages.limit(0), RULES).collect() == []
