"""Column-level helpers shared by every layer.

Each helper maps ``Column -> Column`` with built-in Spark expressions only, so
they stay inside whole-stage code generation and never leave the JVM.  They
are written to be independent of session settings: ANSI mode may be on, so
every cast that can fail is a ``try_cast`` and every division is guarded.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Study period of the report panels: days outside it are treated as missing.
STUDY_START = _dt.date(2019, 1, 1)
STUDY_END = _dt.date(2024, 12, 31)

# Day zero of spreadsheet day serials (serial 1 is 1899-12-31; 43831 is 2020-01-01).
SPREADSHEET_EPOCH = _dt.date(1899, 12, 30)
# The last day a spreadsheet knows, 9999-12-31.
LAST_SERIAL = 2_958_465

# Label used by the dashboard for a missing subregion.
NO_SUBREGION = "Sem sub-região"

_DEC = "decimal(38,0)"

# Date text accepted by the report panels: yyyy-MM-dd or yyyy/MM/dd, with the same
# separator twice, optionally followed by a space and a time of day.
_DATE_TEXT = r"^\d{4}([-/])\d{2}\1\d{2}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?\z"
_SERIAL_TEXT = r"^\d+\z"
# A plain decimal number: optional sign, digits with at most one point.
_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
_PLAIN_SCRUBBED = r"^-?(\d+\.?\d*|\.\d+)\z"


def col_(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """``upper(trim(c))`` with full Unicode case mapping (ß becomes SS)."""
    return F.upper(F.trim(col_(c)))


def normalize_code(c: Column | str) -> Column:
    """Trimmed, upper-cased location code; empty text becomes NULL."""
    t = normalize_text(c)
    return F.when(t != F.lit(""), t)


def is_aggregate_code(code: Column | str) -> Column:
    """Aggregate pseudo-locations: ``LIKE 'OWID_%'`` (``_`` matches one character)."""
    return col_(code).like("OWID_%")


def nan_to_null(c: Column | str) -> Column:
    """Double column with NaN turned into NULL."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def whole_count(c: Column | str) -> Column:
    """Double rounded half away from zero to a bigint; NULL for NULL, NaN or out of range."""
    c = col_(c)
    return F.when(~F.isnan(c), F.round(c, 0)).try_cast("bigint")


def serial_to_date(n: Column | str) -> Column:
    """Spreadsheet day serial to a date (``43831`` is 2020-01-01)."""
    return F.date_add(F.lit(SPREADSHEET_EPOCH), col_(n).cast("int"))


def bound_dates(d: Column | str, lo: _dt.date | None = STUDY_START,
                hi: _dt.date | None = STUDY_END) -> Column:
    """Keep a date only inside ``[lo, hi]``; otherwise NULL.  ``None`` leaves a side open."""
    d = col_(d)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (d >= F.lit(lo))
    if hi is not None:
        cond = cond & (d <= F.lit(hi))
    return F.when(cond, d)


def parse_report_date(t: Column | str) -> Column:
    """Unbounded report day of already-trimmed text (see :func:`report_date`)."""
    t = col_(t)
    ymd = F.try_to_date(F.translate(F.substring(t, 1, 10), "/", "-"), "yyyy-MM-dd")
    serial = t.try_cast("int")
    return (
        F.when(t.rlike(_DATE_TEXT), ymd)
        .when(t.rlike(_SERIAL_TEXT) & (serial <= F.lit(LAST_SERIAL)), serial_to_date(serial))
    )


def report_date(c: Column | str, lo: _dt.date | None = STUDY_START,
                hi: _dt.date | None = STUDY_END) -> Column:
    """Parse a report-date text into a date.

    After trimming spaces: ``yyyy-MM-dd`` or ``yyyy/MM/dd`` text, optionally followed by
    a time of day, gives that calendar day (impossible days give NULL); all-digit text is
    a spreadsheet day serial; anything else is NULL.  Days outside ``[lo, hi]`` are NULL.
    For whole tables prefer :func:`with_report_date`, which parses each value once.
    """
    return bound_dates(parse_report_date(F.trim(col_(c))), lo, hi)


def with_report_date(df, src: str, out: str, lo: _dt.date | None = STUDY_START,
                     hi: _dt.date | None = STUDY_END):
    """Add column ``out``: the report day parsed from text column ``src``.

    Written as successive projections (trim, parse, bound) so that each step's result is
    computed once per row and then referenced, instead of the optimiser repeating the
    parse inside every expression that uses it.
    """
    t, p = f"{out}__text", f"{out}__parsed"
    return (df.withColumn(t, F.trim(F.col(src)))
            .withColumn(p, parse_report_date(t))
            .withColumn(out, bound_dates(p, lo, hi))
            .drop(t, p))


def plain_number(c: Column | str) -> Column:
    """Text that, once trimmed, is a plain decimal number, as a double; else NULL."""
    t = F.trim(col_(c))
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))


def scrub_number(c: Column | str) -> Column:
    """Strip everything but digits, ``.`` and ``-`` and read what is left as a number.

    ``'12,345'`` gives 12345; ``'1.803.987'`` and ``'n/a'`` give NULL.
    """
    s = F.regexp_replace(col_(c), r"[^0-9.\-]", "")
    return F.when(s.rlike(_PLAIN_SCRUBBED), s.try_cast("double"))


def _floor_div_nonneg(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for non-negative decimals ``a`` and positive ``b``."""
    return ((a - (a % b)) / b).cast(_DEC)


def _exact_ratio(num: Column, den: Column, mult: int, places: int, den_scale: int) -> Column:
    """Unsigned quotient of :func:`ratio_half_up` in 38-digit decimals, for operands of any size."""
    n = F.abs(num.cast(_DEC) * F.lit(mult).cast(_DEC))
    d = F.abs(den.cast(_DEC) * F.lit(den_scale).cast(_DEC))
    q = _floor_div_nonneg(n * F.lit(2).cast(_DEC) + d, d * F.lit(2).cast(_DEC))
    return (q / F.lit(10 ** places).cast(_DEC)).cast("double")


def ratio_half_up(num: Column | str, den: Column | str, scale: int = 1,
                  places: int = 2, den_scale: int = 1) -> Column:
    """``num * scale / (den * den_scale)`` for whole numbers, rounded half away from zero.

    The quotient is computed exactly in integer arithmetic, so the rounding never
    suffers from binary floating point or from intermediate decimal rounding.  Operands
    small enough that every intermediate stays below 2**53 take a fast path in 64-bit
    integers; larger ones fall back to 38-digit decimals.  Returns a double; NULL when an
    operand is NULL or the denominator is 0.
    """
    mult = scale * 10 ** places
    num_c, den_c = col_(num), col_(den)
    small = (F.abs(num_c) <= F.lit((2 ** 51) // mult)) & (F.abs(den_c) <= F.lit((2 ** 50) // den_scale))

    n = F.abs(num_c.cast("bigint")) * F.lit(mult)
    d = F.abs(den_c.cast("bigint")) * F.lit(den_scale)
    fast = F.call_function("div", n * 2 + d, d * 2) / F.lit(float(10 ** places))
    # As a lambda the long decimal formula stays out of the code that Spark generates for a
    # row.  With it, a few ratios make that code too large for the JVM to compile.
    exact = F.get(F.transform(F.array(F.struct(num_c.alias("num"), den_c.alias("den"))), lambda pair: _exact_ratio(
        pair["num"], pair["den"], mult, places, den_scale)), 0)

    sign = F.when((num_c < 0) != (den_c < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    # Adding 0.0 takes the sign off a negative zero.
    out = F.when(small, fast).otherwise(exact) * sign + F.lit(0.0)
    return F.when((den_c != 0) & num_c.isNotNull(), out)


def percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded half away from zero; not capped."""
    return ratio_half_up(part, whole, 100, places)


def per_capita(x: Column | str, population: Column | str, per: int = 100_000,
               places: int = 2) -> Column:
    """``x * per / population`` rounded half away from zero."""
    return ratio_half_up(x, population, per, places)


def cap(c: Column | str, limit: float = 100.0) -> Column:
    """Cap at ``limit``; NULL stays NULL (unlike ``least``)."""
    c = col_(c)
    return F.when(c > F.lit(limit), F.lit(limit)).otherwise(c)


def fill_default(c: Column | str, value) -> Column:
    """``coalesce(c, value)``."""
    return F.coalesce(col_(c), F.lit(value))


def starts_with_ci(c: Column | str, prefix: str) -> Column:
    """Case-insensitive prefix test with NULL read as ''."""
    return F.lower(F.coalesce(col_(c), F.lit(""))).startswith(prefix.lower())


def _day_from_epoch(n: Column, unit: int) -> Column:
    """Calendar day (UTC) of ``n`` units since 1970-01-01, where one day is ``unit`` units."""
    dn = n.cast(_DEC)
    days = _floor_div_nonneg(dn, F.lit(unit).cast(_DEC)).cast("int")
    return F.date_add(F.lit(_dt.date(1970, 1, 1)), days)


def epoch_to_date(n: Column | str) -> Column:
    """Decode a numeric day stamp, choosing its unit by size.

    At least 1e18: epoch nanoseconds; at least 1e12: epoch milliseconds; at least 1e9:
    epoch seconds (each gives the UTC calendar day).  Smaller values are ``YYYYMMDD``
    digits (NULL if not a valid day).  Negative values give NULL.
    """
    n = col_(n).cast("bigint")
    ymd = F.lpad(n.cast("string"), 8, "0")
    return (
        F.when(n < 0, F.lit(None).cast("date"))
        .when(n >= F.lit(10 ** 18), _day_from_epoch(n, 86_400 * 10 ** 9))
        .when(n >= F.lit(10 ** 12), _day_from_epoch(n, 86_400 * 10 ** 3))
        .when(n >= F.lit(10 ** 9), _day_from_epoch(n, 86_400))
        .when(n <= F.lit(99_991_231), F.try_to_date(ymd, "yyyyMMdd"))
    )


def run_clock(now: _dt.datetime | None = None) -> Column:
    """Audit time of a run: an injected instant, or the query's current timestamp."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")
