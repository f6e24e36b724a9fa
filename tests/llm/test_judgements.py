"""Models on made-up labelled texts held out from training, rules and site priors on small rows."""

import random

from repopulse.llm import jobs, quality_rules, site_quality, toxicity, url_filter

SCHEMA = "doc_id bigint, text string, source string, lang string, severity string"
BAD = ["nastyword", "nastywords", "vileness", "scumlike"]


def labelled(spark, n=600):
    """Made-up texts: some with insults (toxic), some shouted or full of symbols (bad quality)."""
    rnd = random.Random(8)
    vocabulary = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lmnrst"]
    docs, labels = [], []
    for i in range(n):
        words = [rnd.choice(vocabulary) for _ in range(rnd.randint(20, 60))]
        toxic, good = int(rnd.random() < 0.2), int(rnd.random() < 0.7)
        for _ in range(toxic * rnd.randint(1, 5)):
            words[rnd.randrange(len(words))] = rnd.choice(BAD)
        if not good:
            words = [w + "###" if i % 2 else w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words), f"site{i % 7}", "en", "x"))
        labels.append((i, good, toxic))
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def odd(spark):
    return spark.createDataFrame([(1, None, None, None, None), (1, None, None, None, None), (None, "", "a", None, "x"), (2, "word " * 5000, "a", "en", "x")], SCHEMA)


def test_toxicity_on_held_out_texts(spark):
    docs, labels = labelled(spark)
    model = toxicity.train(docs.where("doc_id < 450"), labels)
    out = toxicity.with_severity(docs.where("doc_id >= 450"), model)
    assert out.columns == ["doc_id", "text", "source", "lang", "severity"]
    rows = out.join(labels, "doc_id").collect()
    assert sum((r["severity"] >= toxicity.TOXIC) != bool(r["toxic"]) for r in rows) <= 3
    assert all(0 <= r["severity"] <= 2 for r in rows)
    assert toxicity.with_severity(odd(spark), model).where("severity < 0.25").count() == 4
    harmless = toxicity.train(docs, labels.where("toxic = 0"))
    assert toxicity.with_severity(docs, harmless).where("severity > 0").count() == 0
    assert toxicity.with_severity(docs.limit(0), toxicity.train(docs, labels.limit(0))).count() == 0


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled(spark)
    model = site_quality.train(docs.where("doc_id < 450"), labels)
    rows = site_quality.site_quality(docs, model).join(labels.withColumnRenamed("quality", "good"), "doc_id").where("doc_id >= 450").collect()
    assert len(rows) == 150 and sum(r["kept"] != bool(r["good"]) for r in rows) <= 3
    assert site_quality.site_quality(odd(spark), model).count() == 4
    assert site_quality.site_quality(docs.limit(0), model).count() == 0


def test_sites_shrink_towards_the_overall_rate(spark):
    neutral = site_quality.QualityModel([-1.0, 0.0, 0.0, 0.0, 0.0, 0.0], 1.0)
    shout, calm = "LOUD WORDS ONLY HERE", "quiet words only here"
    rows = [(i, shout, "bad", "en", "x") for i in range(200)] + [(i + 200, calm, "good", "en", "x") for i in range(200)]
    rows += [(900, calm, "bad", "en", "x"), (901, shout, "tiny", "en", "x"), (902, calm, "tiny", "en", "x")]
    found = {r["doc_id"]: r for r in site_quality.site_quality(spark.createDataFrame(rows, SCHEMA), neutral).collect()}
    assert found[900]["site_quality"] < found[902]["site_quality"] < found[200]["site_quality"]
    assert found[900]["quality"] < found[200]["quality"]


def test_rule_order_never_changes_the_verdict(spark):
    docs, labels = labelled(spark)
    out = quality_rules.judged(docs)
    rows = out.join(labels, "doc_id").collect()
    assert all(r["kept"] == bool(r["quality"]) for r in rows)
    measures = quality_rules.measured(docs).withColumn("base_failed", quality_rules.F.lit(False))
    assert sorted(quality_rules.cascade_order(measures, quality_rules.rules())) == sorted(quality_rules.rules())
    assert [r["rejected_by"] for r in quality_rules.judged(odd(spark)).collect()] == ["base"] * 4
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_url_rules(spark):
    urls = ["https://shop.cheap-pills.example.com/a", "http://a.example.com/en/1?q", "http://www.example.com/en/1", "http://example.com", "HTTP://X.NET/es/#f", None, "no address", "http://cheap.pills.org/", ""]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[:1])], "page_id bigint, url string, host string")
    rules = [url_filter.site_rule("block", "example.com/en/"), url_filter.site_rule("allow", "www.example.com/en/"), url_filter.site_rule("block", "net/es/")]
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judged(pages, rules + url_filter.SPAM_RULES).collect()}
    none = (None, "allow")
    assert found == {
        0: ("cheap-pills", "block"), 1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow"), 3: none, 4: ("net/es/", "block"),
        5: none, 6: none, 7: none, 8: none, 9: ("cheap-pills", "block"),
    }
    assert url_filter.judged(pages, []).where("verdict = 'allow'").count() == 10
    assert url_filter.judged(pages.limit(0), rules).count() == 0


def test_url_rules_without_words(spark):
    urls = ["http://a.example.com/~b", "http://a.example.com/b", "http://shop.пример.рф/x", "http://пример.com/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = [url_filter.Rule("home pages", "block", "/~", (), 1), url_filter.site_rule("block", "пример.рф/"), url_filter.word_rule("casino")]
    found = {r["page_id"]: r["rule"] for r in url_filter.judged(pages, rules).collect()}
    assert found == {0: "home pages", 1: None, 2: "пример.рф/", 3: None}


def test_page_verdicts_name_site_rules_only(spark, scratch):
    urls = ["http://casino.example.org/a", "http://casino.example.com/a", "http://example.org/a"]
    spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").write.parquet(f"{scratch}/pages.parquet")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in jobs.page_verdicts(spark, scratch).collect()}
    assert found == {0: (None, "block"), 1: ("com/", "allow"), 2: (None, "allow")}
