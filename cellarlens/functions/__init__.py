"""Column expressions built only from Spark built-ins (they stay inside codegen)."""

from cellarlens.functions.numeric import round_half_even, safe_ratio, to_double
from cellarlens.functions.text import strip_text, is_blank

__all__ = ["round_half_even", "safe_ratio", "to_double", "strip_text", "is_blank"]
