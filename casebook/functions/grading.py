"""Percentage change and PASS / WARNING / ERROR grading ."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS, WARNING, ERROR = "PASS", "WARNING", "ERROR"
LOW, MEDIUM, HIGH = "LOW", "MEDIUM", "HIGH"

#: Grade bands on the absolute percentage change: up to 5 passes, up to 10
#: warns, anything larger is an error.
PASS_LIMIT = 5.0
WARNING_LIMIT = 10.0
DEFAULT_THRESHOLD = 10.0


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_pct_change(numerator, denominator) -> Column:
    """``round(100 * numerator / denominator, 2)`` on exact integers.

    Rounds half away from zero without floating point: with ``d`` the
    numerator, the hundredths are ``sign(d) * ((|d| * 20000 + b) div (2 b))``.
    NULL when the denominator is NULL or not positive.
    """
    d = _c(numerator).cast("long")
    b = _c(denominator).cast("long")
    hundredths = F.signum(d).cast("long") * F.call_function(
        "div", F.abs(d) * F.lit(20000) + b, b * F.lit(2))
    return F.when(b.isNotNull() & (b > 0) & d.isNotNull(), hundredths / F.lit(100.0))


def pct_change(current, prior) -> Column:
    """Percentage change from ``prior`` to ``current`` (NULL if prior is NULL or 0)."""
    return exact_pct_change(_c(current) - _c(prior), prior)


def pct_change_vs_mean(current, total, n) -> Column:
    """Percentage change of ``current`` against the mean ``total / n``, exactly.

    ``100 * (current - total/n) / (total/n) == 100 * (current*n - total) / total``.
    """
    return exact_pct_change(_c(current) * _c(n) - _c(total), total)


def larger_change(a, b) -> Column:
    """The change with the larger absolute value; either may be NULL."""
    a, b = _c(a), _c(b)
    return (F.when(a.isNull(), b).when(b.isNull(), a)
            .when(F.abs(b) > F.abs(a), b).otherwise(a))


def grade(pct, threshold=None) -> tuple[Column, Column]:
    """(status, severity) for a percentage change.

    NULL or |pct| <= 5 is PASS/LOW, <= 10 WARNING/MEDIUM, else ERROR/HIGH.
    Anything above the threshold (default 10) is also ERROR/HIGH, so a rule
    threshold can only tighten the grade.
    """
    pct = _c(pct)
    thr = F.coalesce(_c(threshold) if threshold is not None else F.lit(None).cast("double"),
                     F.lit(DEFAULT_THRESHOLD))
    a = F.abs(pct)
    status = (F.when(pct.isNull(), F.lit(PASS))
              .when(a > thr, F.lit(ERROR))
              .when(a <= PASS_LIMIT, F.lit(PASS))
              .when(a <= WARNING_LIMIT, F.lit(WARNING))
              .otherwise(F.lit(ERROR)))
    return status, severity_of(status)


def severity_of(status) -> Column:
    status = _c(status)
    return (F.when(status == PASS, F.lit(LOW))
            .when(status == WARNING, F.lit(MEDIUM))
            .when(status == ERROR, F.lit(HIGH)))


def grade_changes(df, pct: str = "pct_change", threshold=None,
                  status: str = "status", severity: str = "severity"):
    """Grading as a DataFrame operator: add status and severity columns."""
    st, sev = grade(pct, threshold)
    return df.withColumn(status, st).withColumn(severity, sev)


def status_rank(status) -> Column:
    """ERROR > WARNING > PASS, for picking the worst status of a set."""
    status = _c(status)
    return (F.when(status == ERROR, F.lit(3)).when(status == WARNING, F.lit(2))
            .when(status == PASS, F.lit(1)).otherwise(F.lit(0)))


def rank_status(rank) -> Column:
    rank = _c(rank)
    return (F.when(rank == 3, F.lit(ERROR)).when(rank == 2, F.lit(WARNING))
            .when(rank == 1, F.lit(PASS)))


def sql_pct_change(current: str, prior: str) -> str:
    """SQL text of :func:`pct_change` in exact integer arithmetic (for reference queries)."""
    d = f"({current} - {prior})"
    return (f"CASE WHEN {prior} > 0 THEN sign({d}) * ((abs({d}) * 20000 + {prior}) // (2 * {prior})) / 100.0 END")


def sql_grade(pct: str, threshold: float = DEFAULT_THRESHOLD) -> tuple[str, str]:
    """SQL text of :func:`grade`: (status, severity) expressions."""
    status = (f"CASE WHEN {pct} IS NULL THEN 'PASS' WHEN abs({pct}) > {threshold} THEN 'ERROR' "
              f"WHEN abs({pct}) <= {PASS_LIMIT} THEN 'PASS' WHEN abs({pct}) <= {WARNING_LIMIT} THEN 'WARNING' "
              f"ELSE 'ERROR' END")
    severity = (f"CASE {status} WHEN 'PASS' THEN 'LOW' WHEN 'WARNING' THEN 'MEDIUM' ELSE 'HIGH' END")
    return status, severity
