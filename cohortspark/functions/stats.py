"""Distribution tails for test statistics, evaluated on the executors.

Spark SQL has no chi-square or normal distribution function, so the tails call the regularised
upper incomplete gamma function of Apache Commons Math, which ships with Spark, through ``reflect``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"


def _gamma_q(a: Column, x: Column) -> Column:
    return F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), a.cast("double"), x.cast("double")).cast("double")


def chi2_sf(statistic, dof) -> Column:
    """Upper tail P(X >= statistic) of a chi-square distribution; 1 when dof is 0 or stat <= 0."""
    s = F.col(statistic) if isinstance(statistic, str) else statistic
    k = F.col(dof) if isinstance(dof, str) else dof
    return (
        F.when(k.isNull() | s.isNull(), F.lit(None).cast("double"))
        .when((k <= 0) | (s <= 0), F.lit(1.0))
        .otherwise(_gamma_q(k / F.lit(2.0), s / F.lit(2.0)))
    )


def normal_two_sided_p(z) -> Column:
    """Two-sided normal p-value 2 * (1 - Phi(|z|)), computed as the chi-square(1) tail of z^2."""
    c = F.col(z) if isinstance(z, str) else z
    return chi2_sf(c * c, F.lit(1))
