"""Column rules used to cleanse the feeds.

Each function returns a native Spark ``Column`` expression, so a whole table is
cleansed inside one whole-stage-codegen projection with no Python on the
executors.  ``F.trim`` removes only U+0020 spaces; tabs and no-break spaces
stay, which is the behaviour every rule here relies on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"

# Code tables of the source systems, looked up on the upper-cased raw code.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "Female", "M": "Male"}
# Country spellings mapped to names, matched case-sensitively after trimming.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Leading and trailing U+0020 spaces removed; NULL stays NULL."""
    return F.trim(col(c))


def has_stray_spaces(c: str | Column) -> Column:
    """True when trimming spaces would change the value (NULL for NULL)."""
    return col(c) != F.trim(col(c))


def decode(
    c: str | Column,
    codes: Mapping[str, str],
    *,
    trim: bool = False,
    fold_case: bool = True,
    blank: str | None = None,
    passthrough: bool = False,
    default: str = NOT_AVAILABLE,
) -> Column:
    """Map a raw code to a label.

    ``trim`` removes spaces before matching, ``fold_case`` matches on the
    upper-cased value.  Unmatched values become ``default`` unless
    ``passthrough`` keeps them (trimmed when ``trim``); ``blank`` is the label
    for NULL and empty values when they are kept apart from the default.
    """
    raw = col(c)
    value = F.trim(raw) if trim else raw
    key = F.upper(value) if fold_case else value
    expr = None
    for code, label in codes.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if blank is not None:
        cond = value.isNull() | (value == F.lit(""))
        expr = F.when(cond, F.lit(blank)) if expr is None else expr.when(cond, F.lit(blank))
    fallback = value if passthrough else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def marital_status(c: str | Column) -> Column:
    """CRM marital code, any case, untrimmed: S Single, M Married, else N/A."""
    return decode(c, MARITAL_STATUS_CODES)


def crm_gender(c: str | Column) -> Column:
    """CRM gender code, any case, untrimmed: M Male, F Female, else N/A."""
    return decode(c, CRM_GENDER_CODES)


def product_line(c: str | Column) -> Column:
    """Product line code, trimmed and any case; unknown or NULL gives N/A."""
    return decode(c, PRODUCT_LINE_CODES, trim=True)


def erp_gender(c: str | Column) -> Column:
    """ERP free-text gender: F/M codes decoded, blanks N/A, other text kept trimmed."""
    return decode(c, ERP_GENDER_CODES, trim=True, blank=NOT_AVAILABLE, passthrough=True)


def country(c: str | Column) -> Column:
    """Country text trimmed; DE, US and USA (exact case) named; blanks N/A; rest kept."""
    return decode(
        c, COUNTRY_CODES, trim=True, fold_case=False, blank=NOT_AVAILABLE, passthrough=True
    )


def category_id(product_key: str | Column) -> Column:
    """First five characters of a product key with '-' turned into '_'."""
    return F.translate(F.substring(col(product_key), 1, 5), "-", "_")


def product_number(product_key: str | Column) -> Column:
    """A product key from its 7th character on ('' when shorter, NULL for NULL)."""
    return F.substr(col(product_key), F.lit(7))


def default_cost(c: str | Column) -> Column:
    """A missing cost counts as 0; negative costs are kept for the checks to report."""
    return F.coalesce(col(c), F.lit(0))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive)."""
    value = col(c)
    return F.when(
        value.startswith(prefix), F.substr(value, F.lit(len(prefix) + 1))
    ).otherwise(value)


def remove_all(c: str | Column, text: str) -> Column:
    """Remove every occurrence of ``text``."""
    return F.replace(col(c), F.lit(text), F.lit(""))


def null_after(c: str | Column, as_of) -> Column:
    """A date later than ``as_of`` becomes NULL; earlier dates are kept however old."""
    value = col(c)
    return F.when(value <= F.lit(as_of), value)


def int_to_date(c: str | Column, *, lenient: bool = False) -> Column:
    """A ``yyyymmdd`` integer as a date.

    NULL when the value is NULL, 0, or its decimal text (sign included) is not
    exactly eight characters; no range test.  An eight-character value that is
    no calendar date raises (the load fails), or gives NULL when ``lenient``.
    """
    value = col(c)
    # Compared as a number: writing out three dates of every order line takes longer than all else done to it.
    eight_chars = value.between(10_000_000, 99_999_999) | value.between(-9_999_999, -1_000_000)
    if lenient:
        return F.when(eight_chars & (value > 0), F.try_to_date(value.cast("string"), "yyyyMMdd"))
    # Arithmetic is cheaper than parsing text; under ANSI mode make_date raises
    # for a month or day that does not exist, as parsing would.
    year = F.call_function("div", value, F.lit(10000)).cast("int")
    # A negative value is no date: month 0 makes it fail like any other.
    month = F.when(value < 0, 0).otherwise(F.call_function("div", value, F.lit(100)) % 100).cast("int")
    day = F.pmod(value, F.lit(100)).cast("int")
    return F.when(eight_chars, F.make_date(year, month, day))


def repaired_sales(sales: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Sales amount, recomputed as quantity * |price| when missing, not positive or inconsistent.

    Reads the raw values only; a 32-bit overflow raises under ANSI mode.
    """
    s, q, p = col(sales), col(quantity), col(price)
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def repaired_price(sales: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Unit price, recomputed as raw sales / quantity (truncated) when missing or not positive."""
    s, q, p = col(sales), col(quantity), col(price)
    quotient = _int_div(s, F.nullif(q, F.lit(0)))
    return F.when(p.isNull() | (p <= 0), quotient).otherwise(p)


def _int_div(a: Column, b: Column) -> Column:
    # ``div`` truncates toward zero and returns bigint; the cast back to int
    # raises on overflow under ANSI mode, as the source database would.
    return F.call_function("div", a, b).cast("int")


def prefer_known(primary: str | Column, fallback: str | Column, unknown: str = NOT_AVAILABLE) -> Column:
    """The primary value unless it is ``unknown`` or NULL, else the fallback, else ``unknown``."""
    return F.coalesce(F.nullif(col(primary), F.lit(unknown)), col(fallback), F.lit(unknown))
