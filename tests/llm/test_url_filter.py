from satpulse.llm import url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
SCHEMA = "page_id long, url string"


def judge(spark, urls, rules=RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), SCHEMA)
    return {urls[r.page_id]: r for r in url_filter.judge_urls(pages, rules).collect()}


def test_parts_and_rules(spark):
    cases = {
        "http://A.Example.com/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://example.com": ("example.com", "", None, None),
        "http://telecom/": ("telecom", "/", None, None),
        "ftp://x.net/es/?://": ("x.net", "/es/", "net/es/", "block"),
        "http://x.com?a/b://c": ("x.com", "", None, None),
        "no scheme.com/": ("", "", None, None),
        None: ("", "", None, None),
        "": ("", "", None, None),
    }
    got = judge(spark, list(cases))
    for url, (host, path, rule, verdict) in cases.items():
        assert tuple(got[url])[1:4] == (host, path, rule)
        assert got[url].verdict == verdict if verdict else got[url].verdict in ("allow", "block")


def test_trees_learn_from_labelled_urls(spark):
    spam = [f"http://win-{i * 7919}.example.net/es/{i}/{i * 31}?id={i}&ref={i * 3}" for i in range(80)]
    good = [f"http://news.example.com/stories/{'abcdefgh'[i % 8]}{'xyzw'[i % 4]}" for i in range(80)]
    unseen = ["http://win-999331.example.org/a/55/99213?id=77&ref=8", "http://news.example.org/stories/qy"]
    got = judge(spark, spam + good + unseen, {"com/": "allow", "net/": "block"})
    assert [got[u].verdict for u in unseen] == ["block", "allow"]


def test_suffixes_outside_the_sample_count(spark, monkeypatch):
    seen = []

    class Trees(url_filter.GBTClassifier):
        def fit(self, dataset):
            model = super().fit(dataset)
            return type("Seen", (), {"transform": lambda _, urls: seen.append(urls) or model.transform(urls)})()

    monkeypatch.setattr(url_filter, "GBTClassifier", Trees)
    urls = [f"http://{i}.s{i % 10}/" for i in range(400)]
    rules = {f"s{i}/": "block" if i % 2 else "allow" for i in range(10)}
    pages = spark.createDataFrame(list(enumerate(urls)), SCHEMA)
    assert url_filter.judge_urls(pages, rules, sample_urls=12).count() == 400
    rates = {r.suffix: r.suffix_blocked for r in seen[0].select("suffix", "suffix_blocked").distinct().collect()}
    assert rates == {f"s{i}": (40 * (i % 2) + 0.5) / 41 for i in range(10)}


def test_without_labels_all_are_allowed(spark):
    assert judge(spark, ["http://x.org/"])["http://x.org/"].verdict == "allow"
    assert judge(spark, ["http://x.org/"], {})["http://x.org/"].rule is None
    assert url_filter.judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
