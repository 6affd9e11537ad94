from sales_star.llm import url_filter
from sales_star.llm.url_filter import Rule, Splitter, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/"), Rule("allow", "com", "/fr/")]
SCHEMA = "page_id long, url string, html string, host int, path int, word string, verdict int"


def pages(spark, urls: list, html: str = "<p>green garden flowers and cheap casino tools</p>"):
    return spark.createDataFrame([(i, url, html, 1, 2, "x", 3) for i, url in enumerate(urls)], SCHEMA)


def test_most_probable_split():
    split = Splitter({"green": 50, "garden": 50, "gar": 5, "den": 5, "flowers": 20, "a": 90}).split
    assert split("greengardenflowers") == ("green", "garden", "flowers")
    assert split("") == () and "".join(split("qqgreenzz")) == "qqgreenzz" and "green" in split("qqgreenzz")


def test_longest_rule_wins_and_odd_addresses_are_empty(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "ftp://shop.com/de/a#b?c": ("shop.com", "/de/a", "com/de/", "block"),
        "x://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://a.org?next=http://b.com/de/": ("a.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    found = judge_urls(pages(spark, list(cases)), RULES).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == list(cases.values())


def test_model_blocks_joined_unwanted_words(spark):
    urls = [f"http://greengarden{i}.net/flowers/{i}" for i in range(40)] + [f"http://cheapcasino{i}.net/win/{i}" for i in range(10)]
    found = judge_urls(pages(spark, urls), RULES).toPandas()
    assert (found["verdict"] == ["allow"] * 40 + ["block"] * 10).all()
    assert judge_urls(pages(spark, urls).where("false"), RULES).count() == 0


def test_rare_words_count_as_much_as_held_ones(spark, monkeypatch):
    urls = [f"http://greengarden{i}.net/flowers/{i}" for i in range(40)] + ["http://rustyescort.net/quiet/night", "http://gardenrusty.net/quiet/night", None, None]
    docs = pages(spark, urls, "<p>green garden flowers green garden flowers</p>").unionByName(pages(spark, ["http://greenrusty.net/"], "<p>rusty</p>"))
    whole = judge_urls(docs, RULES).toPandas().sort_values(["host", "page_id"], ignore_index=True)
    monkeypatch.setattr(url_filter, "_COMMON", 8)
    found = judge_urls(docs, RULES).toPandas().sort_values(["host", "page_id"], ignore_index=True)
    assert found["host_words"].map(list).tolist() == whole["host_words"].map(list).tolist()
    assert ["rusty", "escort"] in found["host_words"].map(list).tolist()
    assert (found["block_score"] - whole["block_score"]).abs().max() < 1e-9
    assert (found["verdict"] == whole["verdict"]).all() and "block" in set(found["verdict"])
