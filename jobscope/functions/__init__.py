"""Column expressions used by the operators."""

from jobscope.functions.text import (
    lenient_int,
    normalize_skill,
    skill_tokens,
    years_exp_max,
    years_exp_min,
)

__all__ = ["lenient_int", "normalize_skill", "skill_tokens", "years_exp_max", "years_exp_min"]
