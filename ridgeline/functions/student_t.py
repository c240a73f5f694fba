"""Student's t distribution as Column expressions.

Both functions rest on the regularized incomplete beta function of Apache Commons Math,
which ships with Spark, called through ``try_reflect`` (null in, null out). They run on
the executors, once per aggregated group, inside the query plan.

With ``dof`` degrees of freedom and ``x = dof / (dof + t^2)``, the two-sided tail
probability ``P(|T| >= |t|)`` equals ``I_x(dof / 2, 1 / 2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bisection steps for the quantile; 60 halvings of [0, 1] leave an error near 1e-18.
QUANTILE_STEPS = 60


def _reg_beta_half(x: Column, dof: Column) -> Column:
    """I_x(dof / 2, 1 / 2), null when any input is null."""
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (dof / 2).cast("double"),
        F.lit(0.5),
    ).cast("double")


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of statistic ``t`` with ``dof`` degrees of freedom."""
    d = dof.cast("double")
    return _reg_beta_half(d / (d + t * t), d)


def t_quantile(prob: float, dof: Column) -> Column:
    """The ``prob`` quantile (``prob`` above 0.5) of Student's t with ``dof`` degrees.

    Solves ``I_x(dof / 2, 1 / 2) = 2 * (1 - prob)`` for ``x`` by bisection on [0, 1] (the
    left side grows with ``x``) and returns ``sqrt(dof * (1 - x) / x)``.
    """
    if not 0.5 < prob < 1.0:
        raise ValueError("prob must lie strictly between 0.5 and 1")
    tail = 2.0 * (1.0 - prob)
    d = dof.cast("double")
    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))

    def step(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2
        below = _reg_beta_half(mid, d) < F.lit(tail)
        return F.when(below, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        )

    found = F.aggregate(F.sequence(F.lit(1), F.lit(QUANTILE_STEPS)), start, step)
    x = (found["lo"] + found["hi"]) / 2
    return F.when(d > 0, F.sqrt(d * (1 - x) / x))
