"""Column expressions shared by the operators.

Everything here builds native Spark expressions, so the work stays inside the
JVM and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units 1-12 are the training units; every other serial number is a test unit.
TRAIN_UNITS = (1, 12)

# Samples are recorded at 100 lines per second.
SAMPLE_RATE_HZ = 100.0

# Text time layout of series files: date, time and an optional fraction.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_of(sn="sn") -> Column:
    """'train' for units 1-12, 'test' for every other serial number."""
    sn = col_(sn)
    lo, hi = TRAIN_UNITS
    return F.when(sn.between(lo, hi), F.lit("train")).otherwise(F.lit("test"))


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL so that aggregates skip it."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


# Decimal notation with an optional exponent; casts would also take type suffixes and hexadecimal.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def stripped(text) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col_(text).cast("string"), r"^\s+|\s+$", "")


def lenient_number(text) -> Column:
    """Trimmed decimal text as a double; blanks, junk and non-finite values give null."""
    t = stripped(text)
    num = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    finite = ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    return F.when(num.isNotNull() & finite, num)


def code_value(text) -> Column:
    """Anomaly code text as a number: '13', '13.0', ' 13 ' give 13.0, anything else 0.0."""
    return F.coalesce(lenient_number(text), F.lit(0.0))


def text_flag(text) -> Column:
    """'true' / 'false' in any case and spacing as a boolean; anything else is null."""
    t = F.lower(stripped(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False)).otherwise(
        F.lit(None).cast("boolean"))


def time_text_micros(text) -> Column:
    """Strictly formatted date-time text as a TIMESTAMP_NTZ, or null."""
    t = col_(text)
    return F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def seconds_between(start, end) -> Column:
    """Signed seconds from ``start`` to ``end`` (both TIMESTAMP_NTZ), microsecond exact."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end)).cast("double") / 1e6


def safe_ratio(num, den) -> Column:
    """``num / den`` that is null instead of failing when ``den`` is 0."""
    return F.try_divide(col_(num), col_(den))


def guarded_corr(n, sx, sy, sxx, syy, sxy) -> Column:
    """Pearson r from raw sums; null for n < 2 or a constant side."""
    n, sx, sy, sxx, syy, sxy = map(col_, (n, sx, sy, sxx, syy, sxy))
    cxx = sxx - sx * sx / n
    cyy = syy - sy * sy / n
    cxy = sxy - sx * sy / n
    r = F.when((n >= 2) & (cxx > 0) & (cyy > 0), cxy / F.sqrt(cxx * cyy))
    return F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))


def adjusted_skewness(n, m2, m3) -> Column:
    """Sample-size adjusted skewness sqrt(n(n-1))/(n-2) * m3 / m2^1.5.

    ``m2`` and ``m3`` are the central moments with divisor n. Null for fewer
    than three values, 0 for a constant.
    """
    n, m2, m3 = map(col_, (n, m2, m3))
    g1 = F.when(m2 > 0, m3 / F.pow(m2, 1.5)).otherwise(F.lit(0.0))
    return F.when(n >= 3, F.sqrt(n * (n - 1)) / (n - 2) * g1)


def sn_label(sn="sn") -> Column:
    """Unit label such as 'SN07'."""
    return F.format_string("SN%02d", col_(sn))


# Coefficients of Wichura's algorithm AS 241 (PPND16) for the standard normal
# quantile, as published in Applied Statistics 37 (1988). Central region
# numerator and denominator, then the two tail regions.
_AS241_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
            13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
            33430.575583588128105, 2509.0809287301226727]
_AS241_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
            21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
            5226.495278852545925]
_AS241_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
            3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
            0.0227238449892691845833, 7.7454501427834140764e-4]
_AS241_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
            0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
            1.05075007164441684324e-9]
_AS241_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
            0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
            7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
            2.04426310338993978564e-15]


def _poly(coefs, x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p) -> Column:
    """Inverse standard normal CDF as a column expression (AS 241, about 1e-16 relative)."""
    p = col_(p)
    q = p - 0.5
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_AS241_A, r_central) / _poly(_AS241_B, r_central)
    r = F.sqrt(-F.log(F.when(q < 0, p).otherwise(1.0 - p)))
    near = _poly(_AS241_C, r - 1.6) / _poly(_AS241_D, r - 1.6)
    far = _poly(_AS241_E, r - 5.0) / _poly(_AS241_F, r - 5.0)
    tail = F.when(r <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central).otherwise(tail))
