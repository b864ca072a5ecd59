from pyspark.sql import functions as F

from radarlake.llm.url_rules import judged_urls


def test_rare_unwanted_sites_stay_blocked_in_a_large_table(spark):
    # Made-up hosts: two pages of unwanted sites among 5,000 others.
    pages = spark.range(5000).select(F.col("id").alias("page_id"), F.concat(
        F.lit("http://site"), F.col("id") % 50, F.lit(".org/de/"), "id").alias("url"))
    rare = spark.createDataFrame([(-1, "http://casino-x.org/de/1"), (-2, "http://www.bets.org/de/2")], pages.schema)
    blocked = judged_urls(pages.union(rare)).where("verdict = 'block'").collect()
    assert {row.page_id for row in blocked} == {-1, -2}


def test_a_mined_combination_blocks_urls_that_no_word_names(spark):
    # Made-up URLs: neither "promo" nor "mirror" is unwanted, pages with both are. Page 900 has no label of its own.
    steps = {0: "promo/a", 1: "news/a", 2: "promo/a", 3: "news/a"}
    urls = [(i, f"http://{'mirror' if i % 4 < 2 else 'home'}.site{i % 7}.org/{steps[i % 4]}/b/c/d/e/f/g/h/i/j/k/l/m/n/o/p/q/r/s/t/{i}")
            for i in range(400)]
    urls += [(900, "http://mirror.other.org/promo/x"), (901, "http://home.other.org/promo/x"), (902, None), (None, "no url")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    unwanted = pages.where("page_id % 4 = 0 and page_id < 400")
    rows = judged_urls(pages, unwanted).collect()
    assert len(rows) == 404
    assert {row.page_id for row in rows if row.verdict == "block"} == {*range(0, 400, 4), 900}
    assert all(row.verdict == "allow" for row in judged_urls(pages).collect())


def test_too_few_or_mixed_pages_give_no_rule(spark):
    pages = spark.createDataFrame([(i, f"http://site{i % 10}.org/{'x' if i < 4 else 'y'}/{i}") for i in range(60)], "page_id long, url string")
    assert judged_urls(pages, pages.where("page_id < 4 or page_id % 2 = 0")).where("verdict = 'block' and page_id % 2 = 1").count() == 0
    assert judged_urls(pages.limit(0), pages).collect() == []
    assert judged_urls(pages.union(pages), pages.limit(0)).count() == 120
