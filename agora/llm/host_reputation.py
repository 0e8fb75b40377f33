"""Filtering web pages by rules and by the reputation of their hosts.

The labelled pages of a host give its share of bad pages. Most hosts have few
of them, so the share is shrunk: a beta prior centred on the registered domain's
share, itself shrunk towards its suffix and that towards all pages. How strongly
each level pulls is estimated from how much its groups really differ. A page
is blocked when even the lower posterior bound of its host's bad share
exceeds a limit, so hosts with little evidence are left alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.sources.steps import StepTables

# Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz",
                      "co.jp", "ne.jp", "or.jp", "com.br", "com.cn", "com.mx", "co.in", "co.kr",
                      "co.za", "com.tr")
MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 1.64
LEVELS = ("suffix", "domain", "host")


def url_host(url: str | Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, in ASCII lower case; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: str | Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null when none fits.

    ``rules`` is a short editorial list of (verdict, ``host/path``). A rule fits
    its host and all subdomains when the path starts with the rule's path.
    """
    name = verdict = F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        name = F.when(fits, F.lit(rule)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def _levels(host: Column) -> dict[str, Column]:
    last_two = F.substring_index(host, ".", -2)
    two = last_two.isin(*TWO_LABEL_SUFFIXES)
    return {"suffix": F.when(two, last_two).otherwise(F.substring_index(host, ".", -1)),
            "domain": F.when(two, F.substring_index(host, ".", -3)).otherwise(last_two),
            "host": host}


def host_reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Posterior bad shares from labelled pages (``host``, ``bad`` 0 or 1).

    Returns for each level a table of its name, ``alpha`` and ``beta`` of the
    beta posterior. Rows with a null host or outcome don't count.
    """
    store = StepTables(outcomes.sparkSession, "reputation")
    counted = (outcomes.where("host IS NOT NULL AND bad IS NOT NULL").groupBy("host")
               .agg(F.sum(F.col("bad").cast("double")).alias("bad"), F.count("*").alias("n")))
    hosts = store.keep(counted.select(
        *[c.alias(k) for k, c in _levels(F.col("host")).items()], "bad", "n"))
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    overall = ((total.bad or 0) + 1) / ((total.n or 0) + 2)
    tables, parent = {}, None
    for above, level in zip((None, *LEVELS), LEVELS):
        keys = [level] if above is None else [above, level]
        groups = hosts.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        if parent is None:
            groups = groups.withColumn("prior", F.lit(overall))
        else:
            groups = groups.join(parent.select(above, (F.col("alpha") / (F.col("alpha") + F.col("beta")))
                                               .alias("prior")), above)
        strength = _prior_strength(groups)
        parent = store.keep(groups.select(level, (F.col("prior") * strength + F.col("bad")).alias("alpha"),
                                          ((1 - F.col("prior")) * strength + F.col("n") - F.col("bad"))
                                          .alias("beta")))
        tables[level] = parent
    store.keep_only(*tables.values())
    return tables


def _prior_strength(groups: DataFrame) -> float:
    """How many pages the prior counts for, by the method of moments.

    The spread of the groups' shares around their priors beyond what chance
    gives measures how much groups differ; the less they do, the stronger the
    prior. Kept between 1 and 1000 pages.
    """
    share = F.col("prior") * (1 - F.col("prior"))
    row = groups.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2)).alias("spread"),
        F.sum(F.col("n") * share).alias("chance"),
        F.sum(F.col("n") * (F.col("n") - 1) * share).alias("pairs")).first()
    if not row.pairs or row.spread <= row.chance:
        return 1000.0
    correlation = min(0.5, (row.spread - row.chance) / row.pairs)
    return min(1000.0, max(1.0, 1 / correlation - 1))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]],
                id_col: str = "page_id", url_col: str = "url",
                max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share``.

    The longest fitting rule decides. Other pages are blocked when the lower
    posterior bound of the bad share exceeds ``max_bad_share``, for their host
    or, if it has no labelled page, its domain or suffix. Pages without a host
    or without any evidence are allowed, with a null ``bad_share``.
    """
    tables = host_reputation(outcomes)
    judged = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"))
    levels = _levels(F.col("host"))
    judged = judged.select("*", levels["suffix"].alias("_suffix"), levels["domain"].alias("_domain"),
                           F.col("host").alias("_host"))
    for level, table in tables.items():
        judged = judged.join(table.select(F.col(level).alias(f"_{level}"),
                                          F.struct("alpha", "beta").alias(f"_{level}_posterior")),
                             f"_{level}", "left")
    alpha = F.coalesce(*[F.col(f"_{k}_posterior.alpha") for k in reversed(LEVELS)])
    beta = F.coalesce(*[F.col(f"_{k}_posterior.beta") for k in reversed(LEVELS)])
    mean = alpha / (alpha + beta)
    bound = mean - BOUND_DEVIATIONS * F.sqrt(mean * (1 - mean) / (alpha + beta + 1))
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    by_method = F.when((F.col("host") != "") & (bound > max_bad_share), "block").otherwise("allow")
    return judged.select(id_col, "host", "path", rule.alias("rule"),
                         F.coalesce(decision, by_method).alias("verdict"),
                         F.when(F.col("host") != "", mean).alias("bad_share"))
