"""URL filter: hand-written rules first, then the host's estimated reputation.

Reputation is empirical Bayes.  Labelled page outcomes (good or bad) are
counted per host, registered domain and public suffix.  The share of good
pages is shrunk from the top down: each level's posterior mean is the mean of
the beta prior of the level below, and the prior's strength is estimated from
how much the groups of that level differ.  A host is blocked when even the
upper bound of its posterior stays below ``min_good``, so a host without
labels is judged by its domain and suffix and is not blocked for lack of
evidence.

Counts are combined before the shuffle and the page side of the join can be
split, so one host may hold any share of the pages.  A null URL, or one
without ``://``, has an empty host and path, is fit by no rule and allowed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.common import stored

AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The list of publicsuffix.org, with its licence in the file.
SUFFIX_LIST = Path(__file__).with_name("public_suffix_list.dat")
# The policy is a short hand-written list that is compiled into the plan.
MAX_RULES = 1000


@dataclass(frozen=True)
class Rule:
    """``where`` is a host and a path start, such as ``example.com/de/``."""

    where: str
    verdict: str


def host_of(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), AUTHORITY, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of a URL without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), AUTHORITY, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits host (or a parent domain) and path start, else null."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} are compiled into a plan")
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.where)):
        name, _, start = rule.where.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule.where)).otherwise(found)
    return found


@cache
def public_suffixes() -> tuple[str, ...]:
    """All rules of the list; names in other scripts also in the form that URLs use."""
    lines = [x.split()[0] for x in SUFFIX_LIST.read_text(encoding="utf-8").splitlines() if x.strip() and not x.startswith("//")]
    ascii_form = lambda rule: ".".join(x if x.isascii() else "xn--" + x.encode("punycode").decode() for x in rule.split("."))
    return tuple(dict.fromkeys([*lines, *map(ascii_form, lines)]))


def suffix_labels(rules: Sequence[str]) -> Callable[[str | None], int]:
    """A function from a host to the number of labels in its public suffix."""
    known, deepest = frozenset(rules), max((r.count(".") + 2 for r in rules), default=1)

    def labels(host: str | None) -> int:
        parts = (host or "").split(".")[-deepest:]
        for i in range(len(parts)):
            name, above = ".".join(parts[i:]), ".".join(parts[i + 1:])
            if f"!{name}" in known:
                return len(parts) - i - 1
            if name in known or above and f"*.{above}" in known:
                return len(parts) - i
        return 1

    return labels


def domains(host: Column, suffixes: Sequence[str] | None = None) -> dict[str, Column]:
    """Registered domain and public suffix of a host.

    ``suffixes`` are rules as publicsuffix.org writes them (``co.uk``, ``*.ck``,
    ``!www.ck``), by default its whole list.  The longest rule counts, an
    exception before all others; without a rule the suffix is the last label.
    The rules are a set in a Python function, as thousands of literals would
    fill the plan.
    """
    parts = F.split(host, r"\.")
    suffix = F.udf(suffix_labels(public_suffixes() if suffixes is None else suffixes), "int")(host)
    last = lambda n: F.array_join(F.slice(parts, -F.least(F.size(parts), n), n), ".")
    return {"domain": last(suffix + 1), "suffix": last(suffix)}


def _strength(groups: DataFrame) -> float:
    """Prior strength by moments: how many pages the level above is worth.

    ``groups`` has good, n and the prior mean m; one row comes to the driver.
    """
    m = F.col("m")
    row = groups.where("n > 1").agg(
        F.sum(F.pow(F.col("good") / F.col("n") - m, 2) * F.col("n")).alias("spread"),
        F.sum(m * (1 - m)).alias("noise"),
        F.sum(m * (1 - m) * (F.col("n") - 1)).alias("room"),
    ).first()
    if not row["room"]:
        return 10.0
    between = (row["spread"] - row["noise"]) / row["room"]
    return min(1000.0, max(1.0, 1 / between - 1)) if between > 0 else 1000.0


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] | None = None) -> DataFrame:
    """Posterior of each labelled host's share of good pages.

    ``outcomes`` has ``host`` and ``good`` (0 or 1; null rows don't count).
    Returns one row per host, domain and suffix (``level``, ``name``) with the
    parameters ``a`` and ``b`` of its beta posterior; ``level`` ``all`` has the
    share over all pages.  ``new`` is the strength of the belief about a host
    below that has no label yet: hosts differ, so it is weaker than ``a + b``.
    """
    hosts = (
        outcomes.where("host is not null and good is not null")
        .groupBy("host").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    )
    hosts = stored(hosts.withColumns(domains(F.col("host"), suffixes)), "hosts")
    total = hosts.agg(F.sum("good").alias("g"), F.sum("n").alias("n")).first()
    mean = ((total["g"] or 0) + 1) / ((total["n"] or 0) + 2)
    levels = [outcomes.sparkSession.createDataFrame(
        [("all", "", mean * 2, (1 - mean) * 2)], "level string, name string, a double, b double")]
    above, keys, strengths = None, ["suffix", "domain", "host"], []
    for i, key in enumerate(keys):
        parents = keys[max(0, i - 1):i]
        groups = hosts.groupBy(key, *parents).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        groups = groups.join(above, parents[0]) if parents else groups.withColumn("m", F.lit(mean))
        s = _strength(groups)
        strengths.append(s)
        groups = groups.withColumns({
            "a": F.col("m") * s + F.col("good"), "b": (1 - F.col("m")) * s + F.col("n") - F.col("good"),
        })
        levels.append(groups.select(F.lit(key).alias("level"), F.col(key).alias("name"), "a", "b"))
        above = groups.select(key, (F.col("a") / (F.col("a") + F.col("b"))).alias("m"))
    out = None
    for i, level in enumerate(levels):
        # Each level below adds its own share of what is left of the variance, 1 / (strength + 1).
        sure = math.prod(s / (s + 1) for s in strengths[i:])
        sure = F.lit(sure) * (F.col("a") + F.col("b")) / (F.col("a") + F.col("b") + 1)
        level = level.withColumn("new", sure / (1 - sure))
        out = level if out is None else out.unionByName(level)
    return out


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), url: str = "url",
    min_good: float = 0.5, sigmas: float = 2.0, suffixes: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``good_bound`` and ``verdict`` to every page.

    ``good_bound`` is the posterior mean of the narrowest level known (host,
    else domain, else suffix, else all pages) plus ``sigmas`` standard
    deviations.  For a host without labels these include how much hosts differ,
    so that it is never judged more harshly than if it had a bad page.
    """
    mean = F.col("a") / (F.col("a") + F.col("b"))
    bound = mean + sigmas * F.sqrt(mean * (1 - mean) / (F.col("new") + 1))
    known = host_reputation(outcomes, suffixes).select("level", "name", F.least(bound, F.lit(1.0)).alias("bound"))
    level = lambda name: known.where(F.col("level") == name).select(
        F.col("name").alias(f"_{name}"), F.col("bound").alias(f"_{name}_bound"))
    overall = known.where("level = 'all'").first()["bound"]

    out = pages.drop("good_bound").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    # Each host is looked up once, however many pages it has.
    hosts = out.select(F.col("host").alias("_host")).distinct()
    hosts = hosts.withColumns({f"_{k}": v for k, v in domains(F.col("_host"), suffixes).items()})
    for name in ("host", "domain", "suffix"):
        hosts = hosts.join(level(name), f"_{name}", "left")
    hosts = hosts.select(F.col("_host").alias("host"), F.coalesce(
        "_host_bound", "_domain_bound", "_suffix_bound", F.lit(overall)).alias("good_bound"))
    out = out.join(hosts, "host").select(*out.columns, "good_bound")
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.lit(None).cast("string")
    for r in rules:
        verdicts = F.when(F.col("rule") == r.where, F.lit(r.verdict)).otherwise(verdicts)
    return (
        out.withColumn("rule", rule)
        .withColumn("verdict", F.coalesce(
            verdicts, F.when((F.col("host") != "") & (F.col("good_bound") < min_good), "block").otherwise("allow")))
    )
