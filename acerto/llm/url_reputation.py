"""URL filtering by rules and by the reputation of hosts.

Pages with a known outcome (bad or not) tell how trustworthy a host is. Few
pages say little, so each host's rate is shrunk towards the rate of its
registered domain, the domain's towards that of its suffix, and the suffix's
towards the overall rate (empirical Bayes with beta-binomial priors). A host
is blocked when even the lower bound of its posterior bad rate is too high.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.llm import line_quality
from acerto.llm.shared import table, written

MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>"


@dataclass(frozen=True)
class Rule:
    """A listed site: ``site`` is a host and a path prefix, such as ``example.com/de/``."""

    verdict: str
    site: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return self.site[len(self.host) :]


#: Sites that are listed by hand, whatever their pages are like.
RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), path


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        fits = (F.concat(F.lit("."), host).endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, rule.site).otherwise(found)
    return found


def registered_domain(host: Column, long_suffixes: tuple[str, ...] = ("co.uk", "com.br", "com.au", "co.jp")) -> Column:
    """The part of a host that one owner registers: its suffix and one label before it."""
    labels = F.when(F.substring_index(host, ".", -2).isin(*long_suffixes), -3).otherwise(-2)
    return F.when(labels == -3, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def page_outcomes(pages: DataFrame, model: line_quality.Chain | None, least_quality: float = 0.7) -> DataFrame:
    """url and bad (1 when the text is below ``least_quality``) of each page of ``pages`` (url, html) with any text.

    Scripts, styles, comments and tags are no text. Without a model no page
    has an outcome.
    """
    texts = pages.select("url", F.trim(F.regexp_replace("html", MARKUP, " ")).alias("text")).where("text != ''")
    if model is None:
        return texts.select("url", F.lit(None).cast("int").alias("bad"))
    return texts.select("url", (line_quality.scorer(model)("text") < least_quality).cast("int").alias("bad"))


def _shrunk(own: DataFrame, above: DataFrame, key: str, parent: str, strength: float) -> DataFrame:
    """Posterior of each ``key``: its counts plus ``strength`` pages at the rate of its ``parent``."""
    rate = above.select(F.col(parent), F.col("mean").alias("prior"))
    joined = own.join(rate, parent, "left")
    return joined.withColumn("alpha", F.col("bad") + strength * F.col("prior")).withColumn("total", F.col("pages") + F.lit(strength)).withColumn("mean", F.col("alpha") / F.col("total"))


def host_reputation(outcomes: DataFrame, strength: float = 10.0, z: float = 1.645) -> DataFrame:
    """(host, pages, bad, mean, lower) for each host of ``outcomes`` (url, bad 0/1).

    ``strength`` is how many pages a parent's rate weighs; ``lower`` is the
    posterior mean minus ``z`` posterior standard deviations. Outcomes without
    a host or a value are left out.
    """
    host, _ = split_url(F.col("url"))
    hosts = (
        outcomes.select(host.alias("host"), F.col("bad").cast("double").alias("bad"))
        .where((F.col("host") != "") & F.col("bad").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", F.expr("substr(domain, instr(domain, '.') + 1)"))
    )
    hosts = written(hosts)  # one row for each host, read at every level
    add = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*add)
    suffixes = domains.groupBy("suffix").agg(*add).withColumn("everywhere", F.lit(0))
    overall = suffixes.groupBy("everywhere").agg(((F.sum("bad") + 0.5) / (F.sum("pages") + 1)).alias("mean"))
    suffixes = _shrunk(suffixes, overall, "suffix", "everywhere", strength)
    domains = _shrunk(domains, suffixes, "domain", "suffix", strength)
    hosts = _shrunk(hosts, domains, "host", "domain", strength)
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("total") + 1))
    return hosts.select("host", "pages", "bad", "mean", (F.col("mean") - z * deviation).alias("lower"))


def judge_pages(pages: DataFrame, rules: list[Rule], outcomes: DataFrame, most_bad: float = 0.5) -> DataFrame:
    """One row for each page: page_id, host, path, rule, verdict, reputation.

    The longest matching rule decides; without one, a host whose lower bound
    of bad pages exceeds ``most_bad`` is blocked and all others are allowed,
    unknown and missing hosts included.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(outcomes).select("host", F.col("lower").alias("reputation"))
    verdict = F.when(F.col("reputation") > most_bad, "block").otherwise("allow")
    for rule in rules:
        verdict = F.when(F.col("rule") == rule.site, rule.verdict).otherwise(verdict)
    return judged.join(known, "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "reputation")


def judge_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the folder with its rule and verdict.

    The pages have no labelled outcomes. A page counts as bad when its own text
    is of low quality, by the model learnt from the labelled documents.
    """
    pages = table(spark, folder, "pages")
    model = line_quality.fit(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judge_pages(pages.select("page_id", "url"), RULES, page_outcomes(pages, model))
