"""Number parsing, rounding and exact aggregation expressions.

Raw measures arrive as JSON literals (``152123``, ``"1.523,75"``, ``null``) or as
report cell text. A JSON number keeps its value; text is read with Brazilian
separators: every ``.`` is a thousands mark and ``,`` the decimal mark, so the
text ``"1.5"`` means 15 while the number ``1.5`` means 1.5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.text import strip_ws

# An optional sign, digits and an optional fraction (after separator rewriting).
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The grammar of a JSON number token.
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

TRADE_ZERO_TEXT = ["-", "", "None"]
PORT_ZERO_TEXT = ["-", ""]
CROP_ZERO_TEXT = ["-", "", "nan", "NaN"]


def locale_decimal(text: Column) -> Column:
    """Parse locale text: drop every '.', turn ',' into '.', require a finite decimal.

    Surrounding white space is ignored. Anything else (``n/d``, ``1d``, ``NaN``,
    ``12e3x``) gives null.
    """
    rewritten = F.translate(F.regexp_replace(strip_ws(text), r"\.", ""), ",", ".")
    return F.when(rewritten.rlike(_DECIMAL), rewritten.try_cast("double"))


def json_text(literal: Column) -> Column:
    """The text of a JSON string literal, unescaped; null for other literals."""
    return F.when(literal.startswith('"'),
                  F.get_json_object(F.concat(F.lit('{"v":'), literal, F.lit("}")), "$.v"))


def json_measure(literal: Column, zero_text: list[str] = TRADE_ZERO_TEXT,
                 text: Column | None = None) -> Column:
    """Read a JSON literal measure into ``struct(value double, ok boolean)``.

    SQL NULL means the key was absent: no value and not ok. JSON ``null`` and
    strings that trim to one of ``zero_text`` are 0. A JSON number keeps its
    value. Other strings go through :func:`locale_decimal`. Booleans, arrays,
    objects and junk are not ok. `text` may pass the literal's string text
    already computed in an earlier projection, so it is parsed once per row.
    """
    text = json_text(literal) if text is None else text
    value = (
        F.when(literal.isNull(), F.lit(None).cast("double"))
        .when(literal == "null", F.lit(0.0))
        .when(literal.rlike(_JSON_NUMBER), literal.try_cast("double"))
        .when(text.isNotNull(),
              F.when(strip_ws(text).isin(zero_text), F.lit(0.0)).otherwise(locale_decimal(text)))
    )
    return F.struct(value.alias("value"), value.isNotNull().alias("ok"))


def json_number(literal: Column) -> Column:
    """The value of a literal only when it is a JSON number token (strict)."""
    return F.when(literal.rlike(_JSON_NUMBER), literal.try_cast("double"))


def cell_measure(text: Column, zero_text: list[str] = PORT_ZERO_TEXT) -> Column:
    """Report cell text: trimmed sentinels are 0, else :func:`locale_decimal`."""
    return F.when(strip_ws(text).isin(zero_text), F.lit(0.0)).otherwise(locale_decimal(text))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def r2(x: Column) -> Column:
    """Round to 2 decimals half to even on the scaled value (x*100)."""
    return F.rint(x * 100) / 100


def r4(x: Column) -> Column:
    """Round to 4 decimals half to even on the scaled value (x*10000)."""
    return F.rint(x * 10000) / 10000


def exact_sum(x: Column) -> Column:
    """Order-independent sum: add as DECIMAL(38,10), return a double.

    Double addition depends on the order rows meet in a shuffle; a decimal sum
    does not, so equal groups tie exactly and reruns give the same bits.
    """
    return F.sum(x.cast("decimal(38,10)")).cast("double")


def exact_mean(x: Column) -> Column:
    """Order-independent mean, computed over DECIMAL(38,10) values."""
    return F.avg(x.cast("decimal(38,10)")).cast("double")


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, null when b is 0 or null."""
    return F.when(b != 0, a / b)
