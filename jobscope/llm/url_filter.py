"""Judge URLs by rules for hosts and paths, and by templates of paths.

Each host's paths form a tree of segments. Numbers in a segment become ``#``,
and segments that are rare among their siblings become ``*``, so that pages
made by one mechanism share a template. Segments that a rule names stay as they
are, since the rule says nothing about their siblings. Sibling templates whose labelled shares
of bad pages do not differ beyond chance are merged. A template is rejected if
most of its labelled pages are bad, smoothed so that a few labels do not decide
and templates without labels pass, and if these are a real share of all its pages.

Everything is a DataFrame expression. The tree is built from distinct path
shapes with their counts, not from single URLs, so a host with very many pages
is counted before anything is moved.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.tables import saved

#: Levels of the tree; all segments below the last level form one.
DEPTH = 4
#: A segment with a smaller share of its siblings' pages becomes a wildcard.
LEAST_SHARE = 0.02
#: Added bad and good pages when a template's share of bad pages is estimated.
PRIOR_BAD, PRIOR_GOOD = 1.0, 3.0
#: Pages with a bad label must make up this share of all pages of a rejected template.
LEAST_BAD_SHARE = 0.2
#: Standard errors by which a branch must differ from its siblings to stay apart.
APART = 2.0
#: Trees of up to this many path shapes are broadcast to the pages.
BROADCAST_SHAPES = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _in_domain(host: Column, domain: str) -> Column:
    return (host == domain) | host.endswith("." + domain)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``size``, ``rule`` and ``verdict``; null if none fits.

    A rule such as ``("example.org/en/", "block")`` holds for its host and all
    its subdomains, on paths that start with its path. The rules become part
    of the query plan, so this is for short lists.
    """
    fitting = []
    for rule, verdict in rules:
        domain, slash, rest = rule.partition("/")
        fits = _in_domain(host, domain) & path.startswith(slash + rest)
        found = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(fits, found))
    return F.array_max(F.array(*fitting))


def _segment(level: int) -> Column:
    parts = F.split(F.col("shape"), "/")
    if level < DEPTH:
        return F.coalesce(F.get(parts, F.lit(level)), F.lit(""))
    return F.array_join(F.slice(parts, level + 1, 1_000_000), "/")


def _named(level: int, rules: Sequence[tuple[str, str]]) -> Column:
    """Whether a rule for the host names the path's segment of this level."""
    found = F.lit(False)
    for rule, _ in rules:
        domain, slash, rest = rule.partition("/")
        parts = re.sub(r"[0-9]+", "#", slash + rest).split("/")
        if level < len(parts) and any(parts[level:]):
            # A segment that ends the rule may go on in the path.
            whole = level == DEPTH or level == len(parts) - 1
            start = "/".join(parts if whole else [*parts[: level + 1], ""])
            found = found | (_in_domain(F.col("host"), domain) & F.col("shape").startswith(start))
    return found


def path_templates(shapes: DataFrame, rules: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Add ``template`` to distinct ``host`` and ``shape`` with ``n`` pages each."""
    out = shapes.withColumn("template", F.lit(""))
    for level in range(1, DEPTH + 1):
        out = out.withColumn("_segment", _segment(level))
        values = out.groupBy("host", "template", "_segment").agg(F.sum("n").alias("_own"))
        siblings = out.groupBy("host", "template").agg(F.sum("n").alias("_all"))
        common = values.join(siblings, ["host", "template"]).where(F.col("_own") >= F.greatest(F.lit(2), F.col("_all") * LEAST_SHARE))
        common = common.select("host", "template", "_segment", F.lit(True).alias("_common"))
        out = out.join(common, ["host", "template", "_segment"], "left")
        literal = (F.col("_segment") == "") | F.col("_common").isNotNull() | _named(level, rules)
        step = F.when(literal, F.col("_segment")).otherwise("*")
        out = out.withColumn("template", F.when(F.col("_segment") == "", F.col("template")).otherwise(F.concat("template", F.lit("/"), step)))
        out = saved(out.drop("_segment", "_common"))
    return out


def bad_templates(shapes: DataFrame, rules: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Each ``host`` and ``shape`` whose template is rejected.

    ``shapes`` has distinct ``host`` and ``shape`` with ``n`` pages, of which
    ``labelled`` have a label from ``rules`` and ``bad`` a bad one.
    """
    placed = path_templates(shapes, rules)
    each = placed.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("n", "labelled", "bad")])
    # Branches of one parent: the same template but for its first segment.
    each = each.withColumn("_parent", F.regexp_replace("template", r"^/[^/]*", "/*"))
    pooled = each.groupBy("host", "_parent").agg(F.sum("labelled").alias("_labelled"), F.sum("bad").alias("_bad"))
    each = each.join(pooled, ["host", "_parent"])
    rate = F.col("_bad") / F.col("_labelled")
    error = F.sqrt(rate * (1 - rate) / F.col("labelled"))
    alike = (F.col("labelled") > 0) & (F.abs(F.col("bad") / F.col("labelled") - rate) <= APART * error)
    alike = F.coalesce(alike, F.lit(False))
    bad, labelled = F.when(alike, F.col("_bad")).otherwise(F.col("bad")), F.when(alike, F.col("_labelled")).otherwise(F.col("labelled"))
    purity = (bad + PRIOR_BAD) / (labelled + PRIOR_BAD + PRIOR_GOOD)
    rejected = each.where((purity > 0.5) & (F.col("bad") >= LEAST_BAD_SHARE * F.col("n"))).select("host", "template")
    return placed.join(rejected, ["host", "template"]).select("host", "shape")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to rows with a ``url``.

    The longest fitting rule decides. Other URLs are judged by their template;
    the URLs that rules decide are its labelled pages. A null URL, or one
    without ``://``, has an empty host and path. Columns of these names that
    exist already are replaced.
    """
    parts = pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    shape = F.regexp_replace("path", r"[0-9]+", "#")
    parts = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("_shape", shape)
    ruled = F.col("_rule").isNotNull()
    shapes = parts.groupBy("host", F.col("_shape").alias("shape")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ruled).alias("labelled"),
        F.count_if(F.col("_rule.verdict") == "block").alias("bad"),
    )
    rejected = saved(bad_templates(saved(shapes), rules).select(F.col("host").alias("_host"), F.col("shape").alias("_of"), F.lit(True).alias("_bad")))
    if rejected.count() <= BROADCAST_SHAPES:
        rejected = F.broadcast(rejected)
    found = parts.join(rejected, (F.col("host") == F.col("_host")) & (F.col("_shape") == F.col("_of")), "left")
    by_template = F.when(F.col("_bad"), "block").otherwise("allow")
    found = found.withColumn("rule", F.col("_rule.rule")).withColumn("verdict", F.coalesce(F.col("_rule.verdict"), by_template))
    return found.drop("_rule", "_shape", "_host", "_of", "_bad")
