"""Column functions: parsing, derived fields and exact rounding.

All are built from ``pyspark.sql.functions`` so they stay inside the JVM
and whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
# Words ("forty"), look-alikes ("4O"), NaN, infinities and empty text are not.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# An ISO calendar date as written yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Right-closed age bands: (17,24] (24,34] (34,44] (44,54] (54,90].
AGE_BAND_EDGES = [17, 24, 34, 44, 54, 90]
AGE_BAND_LABELS = ["18-24", "25-34", "35-44", "45-54", "55+"]

# Fixed date that tenure is measured to, so results do not change with the day of the run.
TENURE_AS_OF = "2024-01-01"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def parse_decimal(c: Column | str) -> Column:
    """Read text as a finite decimal number after trimming; anything else is null.
    Number columns pass through, as their text may be in exponent form."""
    c = col(c)
    t = trim_ws(c.cast("string"))
    is_number = F.typeof(c).rlike("^(tinyint|smallint|int|bigint|float|double|decimal.*)$")
    value = F.when(is_number, c.try_cast("double")).when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    return F.when(F.abs(value) != float("inf"), value)


def coerce_numeric(c: Column | str) -> Column:
    """Any column to a number: text is parsed as a decimal number, numbers
    pass through; unparseable text and NaN become null."""
    return nan_to_null(parse_decimal(c))


def nan_to_null(c: Column | str) -> Column:
    """NaN is a missing value; turn it into null so it never ranks or sums."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str, nan_is_missing: bool = False) -> Column:
    c = col(c)
    return (c.isNull() | F.isnan(c)) if nan_is_missing else c.isNull()


def is_iso_date(c: Column | str) -> Column:
    """True when text is a real calendar date written yyyy-MM-dd."""
    c = col(c)
    return F.coalesce(
        c.rlike(ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        F.lit(False))


def parse_date(c: Column | str) -> Column:
    """ISO text to a date."""
    return F.to_date(col(c), "yyyy-MM-dd")


def tenure_days(signup: Column | str, as_of: str = TENURE_AS_OF) -> Column:
    """Whole days from signup to a fixed date."""
    return F.datediff(F.lit(as_of).cast("date"), col(signup))


def bin_labels(c: Column | str, edges: list[float] = AGE_BAND_EDGES,
               labels: list[str] = AGE_BAND_LABELS) -> Column:
    """Right-closed bins: (edges[i], edges[i+1]] gets labels[i]; outside is null."""
    c = col(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > lo) & (c <= hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def month_label(c: Column | str) -> Column:
    """Calendar month label such as 2022-03."""
    return F.date_format(col(c), "yyyy-MM")


def quarter_label(c: Column | str) -> Column:
    """Calendar quarter label such as 2022Q3."""
    c = col(c)
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def churn_status(c: Column | str) -> Column:
    """1 is Churned; anything else, null included, is Retained."""
    return F.when(col(c) == 1, "Churned").otherwise("Retained")


def thousandths(c: Column | str) -> Column:
    """Money as an exact whole number of thousandths (amounts carry at most
    three decimals: cents, or half a cent after median imputation)."""
    return F.round(col(c) * 1000).cast("long")


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded to ``places`` decimals, halves away from zero,
    computed exactly in integer arithmetic (den > 0).

    Rounding a floating-point sum can land on the wrong side of a half; this
    works on exact integers (counts, or money in thousandths) instead.
    """
    n = F.abs(num.cast("decimal(38,0)"))
    d = den.cast("decimal(38,0)")
    top = n * F.lit(2 * 10 ** places) + d
    bottom = d * F.lit(2)
    q = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    return F.when(d > 0, F.signum(num) * q / F.lit(float(10 ** places)))


def money_total(thousandths_sum: Column, places: int = 2) -> Column:
    """Sum of money (given in thousandths) rounded half away from zero."""
    return round_ratio(thousandths_sum, F.lit(1000), places)


def money_mean(thousandths_sum: Column, n: Column, places: int = 2) -> Column:
    """Mean of money (sum in thousandths over n items), exactly rounded."""
    return round_ratio(thousandths_sum, n * F.lit(1000), places)


def rate_pct(part: Column, whole: Column, places: int = 1) -> Column:
    """part * 100 / whole, rounded half away from zero from the exact ratio."""
    return round_ratio(part * F.lit(100), whole, places)


def format_id(prefix: str, c: Column | str, width: int) -> Column:
    """Prefix plus zero-padded number; widens instead of truncating."""
    return F.format_string(f"{prefix}%0{width}d", col(c))


def add_days(start: str, c: Column | str) -> Column:
    return F.date_add(F.lit(start).cast("date"), col(c).cast("int"))
