"""Filter URLs by a rule list, extended by rules mined from the URLs it judges.

URLs that a listed rule fits carry its verdict as a label.  Frequent-pattern
mining over their tokens finds combinations that go with a verdict, and these
judge the URLs that no listed rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.stored import stored

#: Share of the labelled URLs in which a combination must occur, and share of those that must have its verdict.
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.005, 0.9
#: Fewest URLs that a mined rule rests on, whatever their share.
LEAST_URLS = 3
#: Most letters of a table of token sets that is sent to every executor.
BROADCAST_LETTERS = 20_000_000
#: Verdict of a URL that no rule fits.
DEFAULT = "allow"


def url_part(url: Column, group: int) -> Column:
    """Host (1, with A-Z lower-cased) or path (2) of a URL; empty if it is null or holds no ``://``."""
    part = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*+)([^?#]*+)", group), F.lit(""))
    return F.translate(part, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz") if group == 1 else part


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.org/news/``, that fits the host or a parent domain and begins the path."""
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
    return rule


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL, sorted: domains, the host's labels and the path's words; numbers are left out."""
    labels = F.split(host, r"\.")
    words = F.regexp_extract_all(F.lower(path), F.lit(r"[\p{L}_-]{2,}+"), 0)
    tokens = F.concat(F.transform(labels, lambda x: F.concat(F.lit("host:"), x)), F.transform(words, lambda x: F.concat(F.lit("path:"), x)))
    return F.array_sort(F.array_distinct(tokens))


def _met(kinds: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of a token set in ``kinds`` and a rule whose tokens all occur in it, found by the rules' index of tokens."""
    index = rules.select(F.explode("tokens").alias("token"), F.col("rule"), F.size("tokens").alias("needed"))
    return (kinds.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
            .groupBy("tokens", "rule", "needed").count().where("count = needed").select("tokens", "rule"))


def _frequent(found: DataFrame, least: float) -> DataFrame:
    """The commonest verdict of each ``tokens`` in ``found``, if ``least`` URLs have it, with their number and that of all URLs."""
    return (found.groupBy("tokens", "verdict").agg(F.sum("n").alias("n")).groupBy("tokens")
            .agg(F.max_by("verdict", F.struct("n", "verdict")).alias("verdict"), F.max("n").alias("agreeing"), F.sum("n").alias("seen"))
            .where(F.col("agreeing") >= least))


def _combinations(kinds: DataFrame, least: float) -> DataFrame:
    """Frequent token combinations of labelled URLs, each with its commonest verdict, ``agreeing`` and ``seen``.

    They grow by one token at a time.  One that no longer needs to grow is left
    as it is: if all its URLs have one verdict, more tokens make it no surer,
    and if a part of it occurs in the very same URLs, that part stands for it.
    So URLs with many tokens in common add few combinations.
    """
    found = stored(_frequent(kinds.select(F.explode("tokens").alias("token"), "verdict", "n").withColumn("tokens", F.array("token")), least),
                   "url-combinations")
    every, growing = found, found.where("agreeing < seen")
    # rare tokens come first, since few URLs have to be looked at for what follows them
    ordered = F.array_sort(F.collect_list(F.struct("seen", "token")))["token"]
    held = (kinds.select("tokens", "verdict", "n", F.explode("tokens").alias("token"))
            .join(growing.select(F.col("tokens")[0].alias("token"), "seen"), "token")
            .groupBy("tokens", "verdict", "n").agg(ordered.alias("items")).groupBy("items", "verdict").agg(F.sum("n").alias("n"))
            .select("items", "verdict", "n", F.posexplode("items").alias("last", "token")).withColumn("tokens", F.array("token")).drop("token"))
    while not growing.isEmpty():
        following = F.slice("items", F.col("last") + 2, F.size("items"))
        held = stored(held.join(growing.select("tokens"), "tokens")
                      .select("items", "verdict", "n", "tokens", "last", F.posexplode(following).alias("skipped", "token"))
                      .select("items", "verdict", "n", F.concat("tokens", F.array("token")).alias("tokens"),
                              (F.col("last") + F.col("skipped") + 1).alias("last")), "url-growing")
        parts = F.explode(F.transform("tokens", lambda token: F.array_remove("tokens", token)))
        found = stored(_frequent(held, least).withColumn("part", parts)
                       .join(growing.select(F.col("tokens").alias("part"), F.col("seen").alias("wider")), "part").where("wider > seen")
                       .groupBy("tokens", "verdict", "agreeing", "seen").count().where(F.col("count") == F.size("tokens")).drop("count"),
                       "url-combinations")
        every, growing = every.union(found), found.where("agreeing < seen")
    return every


def mined_rules(labelled: DataFrame) -> DataFrame:
    """Token combinations that imply a verdict, from rows of ``tokens``, ``verdict`` and ``n``, the number of such URLs.

    Returns ``rule`` (a number), ``tokens``, ``verdict``, ``confidence`` and
    ``support``.  All tokens of all URLs are combined.  A combination is left
    out if one of its tokens alone implies the same verdict as surely, or some
    of them do in the very same URLs.
    """
    kinds = stored(labelled, "url-kinds")
    total = kinds.agg(F.sum("n")).first()[0] or 0
    least = max(LEAST_SUPPORT * total, LEAST_URLS)
    if total < least:
        return kinds.sparkSession.createDataFrame([], "tokens array<string>, verdict string, rule long, confidence double, support double")
    rules = stored(_combinations(kinds, least).withColumn("confidence", F.col("agreeing") / F.col("seen"))
                   .where(F.col("confidence") >= LEAST_CONFIDENCE)
                   .select(F.array_sort("tokens").alias("tokens"), "verdict", "confidence", (F.col("agreeing") / total).alias("support"))
                   .withColumn("rule", F.xxhash64("tokens", "verdict")), "url-rules")
    wider = rules.select(F.explode("tokens").alias("token"), F.col("tokens").alias("all"), "verdict", "confidence").join(
        rules.where(F.size("tokens") == 1).select(F.col("tokens")[0].alias("token"), "verdict", F.col("confidence").alias("alone")),
        ["token", "verdict"]).where((F.size("all") > 1) & (F.col("alone") >= F.col("confidence"))).select(F.col("all").alias("tokens"), "verdict")
    return rules.join(wider, ["tokens", "verdict"], "left_anti")


def judge_urls(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps rules to ``allow`` or ``block``.  The longest listed rule
    that fits a URL decides; else the surest mined rule whose tokens all occur
    in it, the more frequent one among equals; else the URL is allowed.  Rules
    are mined from distinct URLs, so a page listed many times counts once.
    Null URLs and those without ``://`` have an empty host and path.  Input
    columns of the four names are replaced, all others are kept.
    """
    given = F.struct(*(F.col(f"`{c}`") for c in urls.columns if c not in ("host", "path", "rule", "verdict"))).alias("given")
    parsed = (urls.select(given, url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"))
              .withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules)))
    listed = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule")) if rules else F.lit(None).cast("string")
    parsed = parsed.withColumn("verdict", F.when(F.col("rule").isNotNull(), listed)).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    mined = mined_rules(parsed.where("verdict is not null").select("host", "path", "tokens", "verdict").distinct()
                        .groupBy("tokens", "verdict").agg(F.count("*").alias("n")))
    # URLs of a site share their tokens, so each combination is matched once
    kinds = parsed.where("verdict is null").select("tokens").distinct()
    best = stored(_met(kinds, mined).join(mined.drop("tokens"), "rule").groupBy("tokens")
                  .agg(F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("mined")), "url-verdicts")
    letters = best.agg(F.sum(F.length(F.array_join("tokens", " ")))).first()[0] or 0
    return (parsed.join(F.broadcast(best) if letters <= BROADCAST_LETTERS else best, "tokens", "left")
            .select("given.*", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(DEFAULT)).alias("verdict")))


def url_report(spark, tables_dir: str) -> DataFrame:
    """Verdicts on the addresses of all ``pages``."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
