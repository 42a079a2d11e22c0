"""Filtering pages by URL: host and path rules first, then a character language model.

Two smoothed Markov models of characters are counted, one over accepted and one over
rejected URLs.  A URL's score is the mean, over its characters, of the difference in
log-likelihood, and the threshold is set between the labelled classes.  Contexts have up
to three characters; one that was never seen hands over to the next shorter.  Everything
runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from buildscope.llm.corpus import read_corpus, small_or_shuffled, stored

ORDER = 4
#: Weight of the next shorter context, in characters seen.
SMOOTHING = 2.0
#: Host and path prefixes with their verdicts.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: URLs whose host holds one of these terms are examples of rejected ones.
REJECTED_TERMS = ("spam", "pills", "casino", "viagra", "porn", "xxx", "warez", "bets", "adult", "gambling", "poker",
                  "escort", "phish", "malware", "adserv", "doubleclick")
#: So are those with one of these as a whole word; inside longer words they say nothing.
REJECTED_WORDS = ("ad", "ads", "advert", "adverts", "banner", "banners", "popup", "popups", "track", "tracker",
                  "trackers", "tracking", "bet", "betting", "sex", "nude", "crack", "cracks", "keygen")
#: Names of several words are usual for hosts registered in bulk, but honest ones have
#: them too, so without a rejected term they are no example of either.
DOUBTFUL_HOST = "[a-z]-+[a-z]"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host, and path, of a URL; both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    ascii_host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return ascii_host, F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null.

    A rule ``host/path`` fits its host and all subdomains if the path starts with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def example_label(host: Column, rejected_terms=REJECTED_TERMS, rejected_words=REJECTED_WORDS) -> Column:
    """Whether a lower-cased host is an example of accepted ones; null if that is doubtful."""
    rejected = F.lit(False)
    if rejected_terms:
        rejected |= host.rlike("|".join(rejected_terms))
    if rejected_words:
        rejected |= host.rlike(f"(^|[^a-z])({'|'.join(rejected_words)})([^a-z]|$)")
    return F.when(rejected, False).when(~host.rlike(DOUBTFUL_HOST), True)


def _grams(host: Column, path: Column) -> Column:
    """All runs of ORDER characters of a URL in a small alphabet, padded at the start."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.concat(host, path)), "[0-9]+", "0"),
                             r"[^a-z0./_-]", "~")
    padded = F.concat(F.lit("^" * (ORDER - 1)), plain, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - ORDER + 1),
                       lambda i: F.substring(padded, i, F.lit(ORDER)))


def character_weights(labelled: DataFrame) -> DataFrame:
    """Log-likelihood ratio of the last character of every run seen in ``labelled``.

    ``labelled(host, path, accepted)`` gives each distinct URL; accepted is null for
    unlabelled ones, whose runs get a weight from shorter contexts.  Returns (gram,
    weight); the small alphabet bounds the number of rows at any input size.
    """
    counts = (labelled.select("accepted", F.explode(_grams(F.col("host"), F.col("path"))).alias("gram"))
              .groupBy("gram").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")))
    counts = stored(counts, "url-runs")
    totals = counts.agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    rows = counts.crossJoin(F.broadcast(totals)).withColumns(
        {"p_good": F.lit(1 / 64), "p_bad": F.lit(1 / 64)})
    for order in range(1, ORDER + 1):
        tail = F.substring("gram", ORDER - order + 1, order)
        seen = counts.groupBy(tail.alias("tail")).agg(F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"))
        rows = rows.withColumn("tail", tail).join(seen, "tail").drop("tail")
        if order > 1:
            context = F.substring("gram", ORDER - order + 1, order - 1)
            before = counts.groupBy(context.alias("context")).agg(
                F.sum("good").alias("c_good"), F.sum("bad").alias("c_bad"))
            rows = rows.withColumn("context", context).join(before, "context").drop("context")
        else:
            rows = rows.withColumns({"c_good": F.col("all_good"), "c_bad": F.col("all_bad")})
        rows = rows.withColumns({f"p_{x}": (F.col(f"n_{x}") + SMOOTHING * F.col(f"p_{x}"))
                                 / (F.col(f"c_{x}") + SMOOTHING) for x in ("good", "bad")}
                                ).drop("n_good", "n_bad", "c_good", "c_bad")
    return rows.select("gram", (F.log("p_good") - F.log("p_bad")).alias("weight"))


def judge_urls(pages: DataFrame, rules=RULES, rejected_terms=REJECTED_TERMS,
               rejected_words=REJECTED_WORDS) -> DataFrame:
    """Add host, path, rule, url_score and verdict to ``pages(url)``, replacing such columns.

    A fitting rule decides; else the score does, and ``allow`` holds for URLs at or
    above the threshold.  The models learn from the URLs that ``example_label`` can tell
    by their host; doubtful ones are only judged.  The threshold
    lies midway between the lowest hundredth of the good and the highest hundredth of
    the bad scores.  Without bad examples, or without host and path, a URL is allowed.
    """
    new = ("host", "path", "rule", "url_score", "verdict")
    rest = [c for c in pages.columns if c.lower() not in new]
    host, path = url_parts(pages["url"])
    split = pages.select(*[pages[c] for c in rest], host.alias("host"), path.alias("path"))
    urls = stored(split.select("host", "path").where("host <> '' OR path <> ''").distinct()
                  .withColumn("accepted", example_label(F.col("host"), rejected_terms, rejected_words)), "urls")
    weights = stored(character_weights(urls), "url-weights")
    scores = stored(urls.select("host", "path", "accepted", F.explode(_grams(F.col("host"), F.col("path"))).alias("gram"))
                    .join(small_or_shuffled(weights), "gram").groupBy("host", "path", "accepted")
                    .agg(F.avg("weight").alias("url_score")), "url-scores")
    limit = scores.agg(
        F.percentile_approx(F.when(F.col("accepted"), F.col("url_score")), 0.01, 1000).alias("good"),
        F.percentile_approx(F.when(~F.col("accepted"), F.col("url_score")), 0.99, 1000).alias("bad")
    ).select(((F.col("good") + F.col("bad")) / 2).alias("threshold"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    blocked = F.coalesce(F.col("url_score") < F.col("threshold"), F.lit(False))
    return (split.join(scores.drop("accepted"), ["host", "path"], "left").crossJoin(F.broadcast(limit))
            .withColumn("_rule", rule)
            .select(*[F.col(f"`{c}`") for c in rest], "host", "path", F.col("_rule.rule").alias("rule"), "url_score",
                    F.coalesce("_rule.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict")))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = read_corpus(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "url_score")
