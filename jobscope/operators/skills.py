"""Skill tokens: splitting, exploding, counting, co-occurrence and per-group tops.

Tokens are the pieces of ``Skills`` between commas, untrimmed and with case
kept, empty pieces included (``"SQL"``, ``" SQL"`` and ``"sql"`` are three
skills). Every count is a partial + final aggregate on the token key, so the
shuffle carries one row per (task, token) rather than one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.text import normalize_skill, skill_tokens, years_exp_min
from jobscope.operators.ranking import frequency, sort_by_count


def split_skills(jobs: DataFrame, output: str = "skill_list", separator: str = ",") -> DataFrame:
    """Append the token list of ``Skills``; joining it with the separator gives ``Skills`` back."""
    return jobs.withColumn(output, skill_tokens("Skills", separator))


def explode_skills(jobs: DataFrame, keep: tuple[str, ...] = (), separator: str = ",", normalize: bool = False) -> DataFrame:
    """One row per token occurrence, as ``Skill``, beside the columns in ``keep``.

    With ``normalize`` each token is trimmed and lower-cased, and tokens that
    are empty afterwards are dropped.
    """
    out = jobs.select(*keep, F.explode(skill_tokens("Skills", separator)).alias("Skill"))
    if normalize:
        out = out.withColumn("Skill", normalize_skill("Skill")).where(F.col("Skill") != "")
    return out


def skill_counts(jobs: DataFrame, normalize: bool = False) -> DataFrame:
    """``Count_of_skill``, ``Skill``, ``rank`` for every token, largest first."""
    freq = frequency(explode_skills(jobs, normalize=normalize), "Skill", "Count_of_skill")
    return sort_by_count(freq, "Count_of_skill", "Skill").select("Count_of_skill", "Skill", "rank")


def skills_per_group(jobs: DataFrame, group: str) -> DataFrame:
    """``group``, ``Skill``, ``Count_of_skill`` for every token within each value of ``group``."""
    return frequency(explode_skills(jobs, keep=(group,)), [group, "Skill"], "Count_of_skill")


def top_skills_per_group(jobs: DataFrame, group: str = "Company", k: int = 5) -> DataFrame:
    """The ``k`` commonest tokens of each ``group`` value, ties by token, with ``rank`` 1..k.

    The per-group counts are aggregated first; the ranking window then sees one
    row per (group, token), and Spark applies the ``rank <= k`` limit inside
    each task before the window's shuffle (window group limit).
    """
    counts = skills_per_group(jobs, group)
    w = Window.partitionBy(group).orderBy(F.col("Count_of_skill").desc(), F.col("Skill").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(group, F.col("rank").cast("int"), "Skill", "Count_of_skill")


def skill_pair_counts(jobs: DataFrame) -> DataFrame:
    """``skill_a`` < ``skill_b``, ``postings``: postings whose token set holds both.

    Each posting contributes its set of distinct tokens, sorted. Postings with
    the same ``Skills`` text are counted together first, so every distinct
    text emits its pairs once, weighted by how many postings share it. Pairs
    come from two generators: each token (``posexplode_outer``) with every
    later token of the same set (``explode`` of a ``slice``). A set of n tokens
    gives n(n-1)/2 pairs, bounded by the length of that one Skills field.

    Both counts group by plain text, which takes less room in a shuffle than
    token lists or two columns. No token holds a comma, so ``a,b`` stands for
    one pair only.
    """
    several = jobs.where(F.contains("Skills", F.lit(",")))
    weighted = several.groupBy("Skills").agg(F.count(F.lit(1)).alias("weight"))
    sets = weighted.select("weight", F.sort_array(F.array_distinct(skill_tokens("Skills"))).alias("tokens"))
    # Every text has a token. Without "outer", Spark would split all raw postings' texts as well, to check that.
    firsts = sets.select("tokens", "weight", F.posexplode_outer("tokens").alias("i", "skill_a"))
    later = F.slice(F.col("tokens"), F.col("i") + 2, F.size("tokens"))
    pairs = firsts.where(F.col("i") < F.size("tokens") - 1).select("weight", "skill_a", F.explode(later).alias("skill_b"))
    counts = pairs.groupBy(F.concat_ws(",", "skill_a", "skill_b").alias("pair")).agg(F.sum("weight").alias("postings"))
    return counts.select(
        F.substring_index("pair", ",", 1).alias("skill_a"), F.substring_index("pair", ",", -1).alias("skill_b"), "postings"
    )


def years_bracket(years) -> F.Column:
    """Bracket of a minimum-years value: 'unparsed', 'negative', '0-1', '2-4', '5-9' or '10+'."""
    return (
        F.when(years.isNull(), F.lit("unparsed"))
        .when(years < 0, F.lit("negative"))
        .when(years <= 1, F.lit("0-1"))
        .when(years <= 4, F.lit("2-4"))
        .when(years <= 9, F.lit("5-9"))
        .otherwise(F.lit("10+"))
    )


def skills_by_experience(jobs: DataFrame) -> DataFrame:
    """``years_bracket``, ``Skill``, ``Count_of_skill``: token counts per minimum-years bracket."""
    bracketed = jobs.withColumn("years_bracket", years_bracket(years_exp_min("YearsExp")))
    return skills_per_group(bracketed, "years_bracket")
