"""Text expressions: skill tokens and years of experience.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as the old string-to-int cast accepted it: optional sign, ASCII
# digits, optionally a point and more digits (the fraction is dropped). No
# surrounding spaces. ``\z`` so that a trailing line break is not accepted.
_INT_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(text: Column | str) -> Column:
    """Integer value of ``text`` or null when it is not an integer or overflows 32 bits."""
    digits = F.regexp_extract(_col(text), _INT_TEXT, 1)
    return F.when(digits == "", F.lit(None).cast("int")).otherwise(digits.try_cast("int"))


def skill_tokens(skills: Column | str, separator: str = ",") -> Column:
    """Split a skill list at every separator, keeping empty and untrimmed pieces.

    An empty text gives one empty piece; a trailing separator gives a trailing
    empty piece. ``separator`` is a literal, not a pattern.
    """
    import re

    return F.split(_col(skills), re.escape(separator), -1)


def trim_white_space(text: Column | str) -> Column:
    """Trim white space of any kind (Unicode, no-break spaces included) at both ends."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def word_set(text: Column | str) -> Column:
    """The distinct lower-cased words of a text: its longest runs of letters and numbers; none for null."""
    words = F.regexp_extract_all(F.lower(_col(text)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.coalesce(F.array_distinct(words), F.array().cast("array<string>"))


def normalize_skill(token: Column | str) -> Column:
    """Trim white space of any kind (Unicode, no-break spaces included) at both ends and lower-case a skill token."""
    return F.lower(trim_white_space(token))


def years_exp_min(years_exp: Column | str) -> Column:
    """Minimum years of experience from texts such as ``1-3 Yrs of Exp`` or ``5+ Yrs of Exp``.

    The first rule that applies wins:

    1. the text contains ``+``: convert the text before the first ``"+ "``
       (plus, then a space), or the whole text when there is none;
    2. the text contains ``-``: convert the text before the first ``-``;
    3. otherwise 0.

    A failed conversion gives null, so ``7+`` and ``3-5+ Yrs`` are null.
    """
    c = _col(years_exp)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c.contains("+"), lenient_int(F.substring_index(c, "+ ", 1)))
        .when(c.contains("-"), lenient_int(F.substring_index(c, "-", 1)))
        .otherwise(F.lit(0))
    )


def years_exp_max(years_exp: Column | str) -> Column:
    """Upper bound of a range ``a-b``: the text after the first ``-`` up to the first space.

    Only when rule 2 of :func:`years_exp_min` applies (a ``-`` and no ``+``);
    otherwise null.
    """
    c = _col(years_exp)
    upper = F.regexp_extract(c, r"^[^-]*-([^ ]*)", 1)
    return F.when(~c.contains("+") & c.contains("-"), lenient_int(upper)).otherwise(F.lit(None).cast("int"))
