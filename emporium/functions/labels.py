"""Label recodes expressed as CASE expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def recode(column: str | Column, mapping: Mapping[str, str | None],
           default: str | None = None, keep_others: bool = True) -> Column:
    """Exact, case-sensitive recode.

    With ``keep_others`` unmatched values and NULL pass through unchanged; otherwise they, NULL
    included, become ``default``. A mapping value of None turns the label into NULL.
    """
    col = _col(column)
    expr = None
    for source, target in mapping.items():
        value = F.lit(target).cast("string")
        expr = F.when(col == F.lit(source), value) if expr is None else expr.when(
            col == F.lit(source), value)
    fallback = col if keep_others else F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def recode_groups(column: str | Column, groups: Mapping[str, Iterable[str]],
                  default: str) -> Column:
    """Many labels to one code each; anything else, NULL included, takes ``default``."""
    col = _col(column)
    expr = None
    for code, labels in groups.items():
        cond = col.isin(*labels)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default))


def compose_recodes(passes: Iterable[Mapping[str, str]]) -> dict[str, str]:
    """One mapping equal to applying the ordered passes one after the other.

    Each pass sees the previous pass's output, so ``Perfumes -> Fragrance`` followed by
    ``Fragrance -> Fragrances`` sends Perfumes to Fragrances.
    """
    composed: dict[str, str] = {}
    for step in passes:
        composed = {src: step.get(dst, dst) for src, dst in composed.items()}
        for src, dst in step.items():
            composed.setdefault(src, dst)
    return {src: dst for src, dst in composed.items() if src != dst}


def sentinel_to_null(column: str | Column, sentinel: str = "NA") -> Column:
    """NULL where the value is exactly the sentinel text, else the value."""
    return F.nullif(_col(column), F.lit(sentinel))
