"""URL filters: explicit host and path rules, and association rules mined from URL tokens.

Explicit rules decide first; the longest fitting one wins. Then words in host names that mark unwanted sites block.
For all other URLs, rules mined from labelled pages decide: FP-growth finds combinations of URL tokens that several
unwanted pages share, and those that wanted pages hardly have are kept in an inverted index under their rarest token,
so a URL meets only the rules that could match it. Labels come from what the pages say, not from their URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.llm.labels import training_labels
from radarlake.llm.text import read_documents, saved
from radarlake.llm.toxicity import THRESHOLD, ToxicityModel

# Unwanted pages that have to share a combination of tokens, however large the table is, and the least share of
# unwanted ones among all pages with it.
LEAST_PAGES = 5
CONFIDENCE = 0.9


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


HOUSE_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)
# Words in host names that mark unwanted sites.
UNWANTED_HOST_WORDS = ("adult", "bets", "casino", "porn", "ads")


def host_of(url: Column) -> Column:
    """What follows the first ://, up to / ? # or the end, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ruled(urls: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """urls (with host and path) plus rule and verdict of the longest rule that fits; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = (F.concat(F.lit("."), "host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return urls.withColumns({"rule": name, "verdict": verdict})


def url_tokens() -> Column:
    """Distinct tokens of host and path: labels of the host, their parts between hyphens, and steps of the path that
    aren't numbers."""
    labels = F.concat(F.split("host", r"\."), F.split("host", "[.-]"))
    steps = F.concat(F.transform(labels, lambda x: F.concat(F.lit("host:"), x)),
                     F.transform(F.split(F.lower("path"), "/"), lambda x: F.concat(F.lit("path:"), x)))
    return F.array_distinct(F.filter(steps, lambda x: ~x.rlike(r"^(host:|path:[0-9]*(\.\w+)?)$")))


def mined_rules(labelled: DataFrame, least: int = LEAST_PAGES, confidence: float = CONFIDENCE) -> DataFrame:
    """(token, tokens) index of the token combinations that go with unwanted pages.

    labelled: (tokens, unwanted). Pages that aren't known as unwanted count against a combination. URLs with the same
    tokens are counted together. Tokens that always come together, such as the steps of one long path, count as
    one, since every combination of them would say the same."""
    urls = saved(labelled.groupBy("tokens").agg(F.count("*").alias("n"), F.count_if("unwanted").alias("unwanted")))
    single = (urls.select(F.explode("tokens").alias("token"), "n", "unwanted", F.xxhash64("tokens").cast("decimal(38, 0)").alias("url"))
              .groupBy("token").agg(F.sum("n").alias("freq"), F.sum("unwanted").alias("together"), F.sum("url").alias("urls"))
              .where(F.col("together") >= least))
    tokens = saved(single.groupBy("freq", "together", "urls").agg(F.min("token").alias("token")).select("token", "freq"))
    baskets = saved(urls.where("unwanted > 0").select(F.xxhash64("tokens").alias("url"), "unwanted", F.explode("tokens").alias("token"))
                    .join(tokens, "token").groupBy("url", "unwanted").agg(F.collect_set("token").alias("items"))
                    .select("items", F.explode(F.sequence(F.lit(1).cast("bigint"), "unwanted"))))
    support = min(1.0, least / max(baskets.count(), 1))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.select(F.array_sort("items").alias("tokens"))
    rarest = F.min(F.struct("freq", "token")).alias("rarest")
    candidates = saved(found.select("tokens", F.explode("tokens").alias("token")).join(tokens, "token")
                       .groupBy("tokens").agg(rarest).select("rarest.token", "tokens"))
    matched = matching(urls, candidates).groupBy("rule").agg(F.sum("n").alias("n"), F.sum("unwanted").alias("unwanted"))
    kept = matched.where((F.col("unwanted") >= least) & (F.col("unwanted") >= confidence * F.col("n"))).select(F.col("rule").alias("tokens"))
    return candidates.join(kept, "tokens").select("token", "tokens")


def matching(urls: DataFrame, index: DataFrame) -> DataFrame:
    """urls (with tokens) once for each rule of the index that they match, in a column `rule`."""
    rules = index.select("token", F.col("tokens").alias("rule"))
    return (urls.withColumn("token", F.explode("tokens")).join(rules, "token")
            .where(F.size(F.array_except("rule", "tokens")) == 0).drop("token"))


def judged_urls(pages: DataFrame, unwanted: DataFrame | None = None, rules: tuple[Rule, ...] = HOUSE_RULES) -> DataFrame:
    """One row per row of pages: page_id, host, path, rule and verdict (allow or block).

    unwanted: page_id of the pages whose content is unwanted, for the mining; without it only explicit rules and host
    words decide. A null url, or one without ://, has empty host and path and is allowed. Repeated rows get equal
    verdicts, and an empty table stays empty."""
    labels = (unwanted.select("page_id").where("page_id is not null").distinct().withColumn("unwanted", F.lit(True))
              if unwanted is not None else pages.select("page_id").limit(0).withColumn("unwanted", F.lit(True)))
    parts = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
             .join(labels, "page_id", "left"))
    word = F.col("host").rlike(rf"(^|[.-])({'|'.join(UNWANTED_HOST_WORDS)})([.-]|$)")
    judged = saved(ruled(parts, rules).withColumns({
        "tokens": F.array_sort(url_tokens()), "verdict": F.coalesce("verdict", F.when(word, "block")),
        "unwanted": F.coalesce("unwanted", F.lit(False))}))
    hits = matching(judged.where("verdict is null").select("tokens").distinct(), mined_rules(judged.select("tokens", "unwanted")))
    return judged.join(hits.select("tokens", F.lit("block").alias("mined")).distinct(), "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit("allow")).alias("verdict"))


def page_text(html: Column) -> Column:
    """Text of a web page without tags, scripts and styles."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page. Pages with toxic text, by a model trained on the labelled documents, are the
    unwanted ones that rules are mined from."""
    pages, labels = (spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet") for name in ("pages", "labels"))
    model = ToxicityModel(read_documents(spark, data_dir), training_labels(labels, "toxic"))
    scored = model.score(pages.select(F.col("page_id").alias("doc_id"), page_text(F.col("html")).alias("text")))
    return judged_urls(pages, scored.where(F.col("score") >= THRESHOLD).select(F.col("doc_id").alias("page_id")))
