"""Quantiles of the Beta distribution as a Spark column expression.

Spark SQL has no Beta function, but Spark ships Apache Commons Math, whose regularized
incomplete Beta function ``I_x(a, b)`` is reachable through ``reflect``. The quantile is found
by bisection on ``x`` inside a higher-order ``aggregate``, so it runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """``I_x(a, b)``, the Beta(a, b) cumulative distribution function at ``x``."""
    return F.reflect(
        F.lit(_BETA_CLASS),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def beta_quantile(q: float, a: Column, b: Column, steps: int = 60) -> Column:
    """The ``q`` quantile of Beta(a, b), to within ``2**-steps``."""
    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))

    def halve(acc: Column, _: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2
        below = regularized_beta(mid, a, b) < F.lit(q)
        return F.when(below, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        )

    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, halve)
    return (found["lo"] + found["hi"]) / 2
