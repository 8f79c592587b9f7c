"""Named cohort predicates over survey columns.

Every predicate is a plain ``Column`` so it stays inside whole-stage code
generation and can be pushed into the Parquet scan where the column is stored
as is.  NULL inputs make a predicate NULL, which ``where`` treats as false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from labour_analytics import schema as S


def age_between(low: int, high: int | None) -> Column:
    """Age in the inclusive range ``[low, high]``; ``high=None`` means no upper bound."""
    edad = F.col("edad")
    return edad >= low if high is None else edad.between(low, high)


def minors() -> Column:
    """Respondents aged 15 to 17."""
    return age_between(*S.MINOR_AGES)


def youth() -> Column:
    """Respondents aged 15 to 24."""
    return age_between(*S.YOUTH_AGES)


def status_in(*labels: str) -> Column:
    """Activity status equal to one of ``labels``."""
    return F.col("condicion_actividad").isin(*labels)


def unemployed() -> Column:
    """Open or hidden unemployment."""
    return status_in(*S.UNEMPLOYED_LABELS)


def employed(as_published: bool = False) -> Column:
    """Employed respondents.

    The intended meaning is a known status other than open or hidden
    unemployment.  ``as_published=True`` reproduces the published tables,
    whose filter ``status != open OR status != hidden`` holds for every
    non-NULL status and therefore counts the unemployed too.
    """
    status = F.col("condicion_actividad")
    if as_published:
        return (status != S.OPEN_UNEMPLOYMENT) | (status != S.HIDDEN_UNEMPLOYMENT)
    return status.isNotNull() & ~status.isin(*S.UNEMPLOYED_LABELS)


def known_status() -> Column:
    return F.col("condicion_actividad").isNotNull()


def in_province(name: str) -> Column:
    """Decoded province name equal to ``name``."""
    return F.col("provincia") == name


def literacy_centre() -> Column:
    return F.col("nivel_de_instruccion") == S.LITERACY_CENTRE


def reported_income() -> Column:
    """An income that was answered: not NULL and not the 999999 sentinel."""
    income = F.col("ingreso_laboral")
    return income.isNotNull() & (income != S.INCOME_SENTINEL)


def age_band(bands: Sequence[tuple[str, int, int | None]] = S.AGE_BANDS) -> Column:
    """Band label of ``edad``; NULL for NULL ages and ages in no band.

    ``bands`` lists ``(label, low, high)`` with inclusive bounds; ``high=None``
    leaves the last band open.
    """
    edad = F.col("edad")
    expr = None
    for label, low, high in bands:
        cond = edad >= low if high is None else edad.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
