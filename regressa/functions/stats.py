"""Distribution functions as Spark column expressions.

Tail probabilities come from the regularized incomplete beta function of Apache
Commons Math, which ships with Spark, called through ``reflect``. They evaluate on executors like any other
column and need no Python library.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _call(cls: str, method: str, *args) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[_d(a) for a in args]).cast("double")


def regularized_beta(x, a, b) -> Column:
    return _call(_BETA, "regularizedBeta", x, a, b)


def log_gamma(x) -> Column:
    return _call(_GAMMA, "logGamma", x)


def t_two_sided_p(t, dof) -> Column:
    """P(|T| >= |t|) for Student-t with ``dof`` degrees of freedom."""
    t, dof = _d(t), _d(dof)
    x = dof / (dof + t * t)
    p = regularized_beta(x, dof / 2.0, F.lit(0.5))
    p = F.when(F.isnan(t), F.lit(None)).when(F.abs(t) == float("inf"), F.lit(0.0)).otherwise(p)
    return F.when(t.isNull() | dof.isNull() | (dof <= 0), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def f_upper_p(f, d1, d2) -> Column:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    x = d2 / (d2 + d1 * f)
    p = regularized_beta(x, d2 / 2.0, d1 / 2.0)
    p = F.when(f == float("inf"), F.lit(0.0)).when(f <= 0, F.lit(1.0)).otherwise(p)
    return F.when(f.isNull() | (d1 <= 0) | (d2 <= 0) | F.isnan(f), F.lit(None).cast("double")).otherwise(p)


def chi_squared_upper_p(x, dof) -> Column:
    """P(X >= x) for the chi-squared distribution with ``dof`` degrees of freedom."""
    x = _d(x)
    p = _call(_GAMMA, "regularizedGammaQ", F.lit(dof / 2.0), F.greatest(x, F.lit(0.0)) / 2.0)
    return F.when(x.isNotNull() & ~F.isnan(x), p)


# Rational approximations of the normal quantile (Wichura's algorithm AS 241), numerator and denominator,
# lowest power first: for the middle, for the tails, and for the far tails.
_MIDDLE = ([3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
            4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3],
           [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3])
_TAIL = ([1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
          1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4],
         [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
          1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9])
_FAR_TAIL = ([6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
              2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7],
             [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
              7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15])


def _ratio(coefficients, x: Column) -> Column:
    top, bottom = (reduce(lambda total, c: total * x + c, reversed(part[:-1]), F.lit(part[-1])) for part in coefficients)
    return top / bottom


def normal_quantile(p) -> Column:
    """Standard normal quantile to about 16 digits, in plain column arithmetic; NULL outside (0, 1)."""
    p = _d(p)
    q = p - 0.5
    r = F.sqrt(-F.log(F.least(p, 1.0 - p)))
    tail = F.when(r <= 5.0, _ratio(_TAIL, r - 1.6)).otherwise(_ratio(_FAR_TAIL, r - 5.0))
    return F.when((p > 0) & (p < 1), F.when(F.abs(q) <= 0.425, q * _ratio(_MIDDLE, 0.180625 - q * q)).otherwise(F.signum(q) * tail))


def _t_upper(t: Column, dof: Column) -> Column:
    """P(T > t) for t >= 0."""
    return regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5)) / 2.0


def _t_density(t: Column, dof: Column) -> Column:
    return F.exp(
        log_gamma((dof + 1.0) / 2.0) - log_gamma(dof / 2.0) - F.log(dof * math.pi) / 2.0
        - (dof + 1.0) / 2.0 * F.log1p(t * t / dof)
    )


def with_t_quantile(df: DataFrame, q: float, dof_col: str, out: str, steps: int = 12) -> DataFrame:
    """Add the upper ``q`` quantile (q > 0.5) of Student-t with ``dof_col`` degrees of freedom.

    Starts from the exact forms for 1 and 2 degrees of freedom and a Cornish-Fisher
    expansion otherwise, then refines with Newton steps on the incomplete-beta tail.
    """
    dof = _d(dof_col)
    z = normal_quantile(F.lit(q))
    cf = z + (z ** 3 + z) / (dof * 4.0) + (z ** 5 * 5.0 + z ** 3 * 16.0 + z * 3.0) / (dof * dof * 96.0)
    one = F.lit(math.tan(math.pi * (q - 0.5)))
    two = F.lit((2 * q - 1) / math.sqrt(2 * q * (1 - q)))
    start = F.when(dof == 1, one).when(dof == 2, two).otherwise(cf)
    tmp = f"_{out}_t"
    df = df.withColumn(tmp, start)
    for _ in range(steps):
        t = F.col(tmp)
        step = (_t_upper(t, dof) - F.lit(1.0 - q)) / _t_density(t, dof)
        df = df.withColumn(tmp, F.when(dof > 2, F.greatest(t + step, t / 2.0)).otherwise(t))
    return df.withColumn(out, F.when(dof > 0, F.col(tmp))).drop(tmp)


def corrected_skew(n: Column, skew_pop: Column) -> Column:
    """Bias-corrected sample skewness from Spark's population skewness."""
    n = _d(n)
    return F.when(n < 3, F.lit(None).cast("double")).otherwise(
        F.sqrt(n * (n - 1.0)) / (n - 2.0) * F.coalesce(skew_pop, F.lit(0.0))
    )


def kolmogorov_p(d: float, m: float, terms: int = 100) -> float:
    """Asymptotic two-sided Kolmogorov-Smirnov p-value Q(sqrt(m) d), clipped to [0, 1].

    Q(x) = 2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 x^2). Evaluated once per feature on
    the driver; below x = 0.05 the series is 1 to double precision.
    """
    x = math.sqrt(m) * d
    if x < 0.05:
        return 1.0
    s = 0.0
    for k in range(1, terms + 1):
        s += (-1.0) ** (k - 1) * math.exp(-2.0 * k * k * x * x)
    return min(max(2.0 * s, 0.0), 1.0)
