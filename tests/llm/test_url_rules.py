from vitrina.llm import url_rules as u


def by_hand(url):
    """Host, path and rule by plain string work."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fit = [r for r in u.SITE_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


# URLs made up for the test.
URLS = [
    None, "", "no scheme", "http://", "https://A.Example.ORG/es/1", "http://example.org/en/17?x=1", "http://org", "http://org/",
    "http://notexample.org/es/2", "http://x.com/fr/1#a/b", "http://x.com/de/", "http://x.com?u=/de/", "http://a.net/es/9",
    "ftp://a.com#/de/", "http://Ä.com/de/\n1", "http://com/de/://org/",
]


def test_written_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)) * 2, "page_id long, url string")
    got = u.filter_urls(pages).collect()
    assert len(got) == 2 * len(URLS)
    for r in got:
        host, path, rule, verdict = by_hand(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_learned_combinations_judge_the_rest(spark):
    urls = [f"http://s{i}.example.org/es/{i}" for i in range(50)] + [f"http://s{i}.org/en/{i}" for i in range(200, 250)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://b.net/es/1", "http://b.net/en/3"])), "page_id long, url string")
    got = {r.page_id: r for r in u.filter_urls(pages).collect()}
    assert (got[100].rule, got[100].verdict, got[101].verdict) == (None, "block", "allow")


def test_empty_table(spark):
    assert u.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
