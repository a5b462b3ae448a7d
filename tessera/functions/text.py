"""Column expressions for landed text: field splitting, trimming, strict numbers.

All helpers build JVM-side Catalyst expressions, so they stay inside
whole-stage code generation and behave the same whether or not ANSI mode
is on (every cast here is a ``try_cast`` behind a syntax check).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number (optional sign, digits with an optional fraction or a
# bare fraction, optional exponent), padded by characters up to U+0020.
# No hex, no 'NaN'/'Infinity', no 'd'/'f' type suffixes, all of which a
# bare cast would accept.  Spark's cast itself trims the same padding.
DECIMAL_PATTERN = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*\z"
# A decimal integer with an optional sign, padded likewise.
INTEGER_PATTERN = r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind_columns(df, columns: dict[str, Column]):
    """Add columns computed exactly once per row.

    The optimizer pushes filters below projections by substituting each
    column's defining expression, so a costly parse read by several rules
    would run once per reference.  A one-element ``inline`` generator is a
    boundary that filters on its outputs do not cross, so the columns are
    evaluated once, inside the same code-generated stage.
    """
    struct = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(struct)))


def trim_control(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020.

    This is the trim of the line-oriented formats (space, tab, CR and the
    other control characters), wider than Spark's ``trim`` which only
    removes spaces.
    """
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on a one-character separator, keeping every field.

    Use with :func:`field_count` for the count after dropping trailing empty
    fields; the first fields are the same either way.
    """
    return F.split(_col(c), "\\" + sep, -1)


def field_count(c: Column | str, sep: str = ",") -> Column:
    """Number of fields after dropping trailing empty ones.

    As Java's ``String.split``, except that a string of separators only
    counts one (empty) field instead of none; both are below any useful
    minimum.
    """
    esc = "\\" + sep
    return F.size(F.split(F.regexp_replace(_col(c), esc + r"+\z", ""), esc, -1))


def field(fields: Column, i: int) -> Column:
    """1-based field of an array; null when absent (never raises)."""
    return F.get(fields, i - 1)


def _strict(c: Column | str, kind: str, pattern: str) -> Column:
    t = _col(c)
    v = t.try_cast(kind)
    ok = F.coalesce(t.rlike(pattern), F.lit(False))
    if kind in ("double", "float"):
        ok = ok & (F.abs(v) < F.lit(float("inf")).cast(kind))
    return F.when(ok, v)


def strict_double(c: Column | str) -> Column:
    """A finite double from padded decimal text ('1e3' is 1000), else null."""
    return _strict(c, "double", DECIMAL_PATTERN)


def strict_float(c: Column | str) -> Column:
    """A finite 32-bit float from padded decimal text, else null."""
    return _strict(c, "float", DECIMAL_PATTERN)


def strict_int(c: Column | str) -> Column:
    """A 32-bit integer from padded integer text ('01' is 1, '2.0' is null)."""
    return _strict(c, "int", INTEGER_PATTERN)


def space_tokens(c: Column | str) -> Column:
    """Tokens of a line split on U+0020 alone, as Java's ``String.split(" ")``.

    Leading and doubled spaces give empty tokens; trailing ones give none.
    An empty line gives one empty token, a line of spaces none.
    """
    line = _col(c)
    body = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def java_double_text(c: Column | str) -> Column:
    """Text of a double as Java's ``Double.toString`` writes it.

    Plain with at least one fraction digit for 1e-3 <= |d| < 1e7, else
    ``d.dddE<n>``.  Spark's own double-to-string cast follows this format.
    """
    return _col(c).cast("string")


def plain_double_text(c: Column | str) -> Column:
    """Shortest text of a double in plain notation, never with an exponent.

    Expands the mantissa and exponent of :func:`java_double_text` so that
    1.2345E7 becomes 12345000.0 and 1.5E-4 becomes 0.00015.
    """
    s = java_double_text(c)
    pat = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z"
    sign = F.regexp_extract(s, pat, 1)
    lead = F.regexp_extract(s, pat, 2)
    frac = F.regexp_extract(s, pat, 3)
    exp = F.regexp_extract(s, pat, 4).try_cast("int")
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    digits = F.concat(lead, frac)
    nfrac = F.length(frac)
    # Positive exponent: move the point right, padding with zeros.
    pos = F.when(
        nfrac <= exp,
        F.concat(sign, digits, F.repeat(F.lit("0"), exp - nfrac), F.lit(".0")),
    ).otherwise(
        F.concat(
            sign,
            F.substring(digits, F.lit(1), exp + 1),
            F.lit("."),
            F.substring(digits, exp + 2, F.lit(10_000)),
        )
    )
    # Negative exponent: "0." then zeros, then the digits.
    neg = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    return F.when(~s.contains("E"), s).when(exp >= 0, pos).otherwise(neg)


def shortest_float_text(c: Column | str) -> Column:
    """Text of a 32-bit float in a double column: the fewest digits that read back as the same float.

    Plain or with an exponent as in :func:`java_double_text`.
    """
    value = _col(c)
    tries = [F.format_string(f"%.{digits}e", value).try_cast("double") for digits in range(9)]
    same = [F.when(t.cast("float") == value.cast("float"), t) for t in tries]
    return java_double_text(F.coalesce(*same, value))
