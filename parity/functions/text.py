"""Column expressions for canonical text and the value rules.

Every comparison in parity happens on *canonical text*: a rendering that
depends only on a value and its type, so an integer ``1`` on one system equals
the text ``"1"`` on the other.  All functions here return ``Column``
expressions built from Spark's own functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Unicode White_Space characters.  Spark's own trim() removes only U+0020.
WHITESPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# strip_prefix: a first token without whitespace or underscore, an underscore,
# then any number of lower-case/digit tokens each followed by an underscore;
# group 1 is the remaining name, which must start with a non-space.
_PREFIX = r"(?Ud)^[^\s_]+_\s*(?:[a-z0-9]+_\s*)*(\S.*)$"

# Characters removed from header names besides outer whitespace:
# zero width space and byte order mark.
_INVISIBLE = "[\u200b\ufeff]"


def ws_trim(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.btrim(c, F.lit(WHITESPACE))


def _strip_zeros(text: Column) -> Column:
    """Drop trailing fractional zeros, and the dot if nothing is left after it."""
    return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def _plain_number(text: Column) -> Column:
    """A number's shortest text (``1.5E-7``, ``-0.0``) as a plain decimal with the same digits."""
    sign = F.when(text.startswith("-"), "-").otherwise("")
    mantissa = F.regexp_replace(F.substring_index(text, "E", 1), "^-", "")
    whole = F.substring_index(mantissa, ".", 1)
    fraction = F.when(mantissa.contains("."), F.substring_index(mantissa, ".", -1)).otherwise("")
    power = F.when(text.contains("E"), F.substring_index(text, "E", -1)).otherwise("0").try_cast("int")
    digits, point = F.concat(whole, fraction), F.length(whole) + power
    plain = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits))))
             .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))))
    plain = _strip_zeros(plain)
    return F.when(plain == "0", "0").otherwise(F.concat(sign, plain))


def canonical(c: Column, dtype: T.DataType, decimals: int | None = None) -> Column:
    """Render ``c`` of type ``dtype`` as canonical text; with ``decimals``, numbers are first rounded to that many places.

    * text is unchanged (no trimming, no case change);
    * integers are plain decimal digits;
    * booleans are ``True`` / ``False``;
    * floating point and decimal values are plain decimals with all their digits and
      no trailing zeros (never scientific notation);
    * dates are ``yyyy-MM-dd``; timestamps ``yyyy-MM-dd HH:mm:ss`` with the
      fraction only when it is non-zero (session time zone, UTC by default);
    * binary is hex; arrays, maps and structs are JSON;
    * null stays null.
    """
    if isinstance(dtype, T.StringType):
        return c
    if decimals is not None and isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        # The shortest text of a number, not its binary value, decides how a half is rounded.
        rounded = F.round(c.cast("string").try_cast(f"decimal(38,{decimals + 6})"), decimals)
        return F.coalesce(_plain_number(rounded.cast("string")), canonical(c, dtype))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("string")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = c.cast("string")
        return F.when(text.rlike("^-?[0-9]"), _plain_number(text)).otherwise(text)  # else NaN or an infinity
    if isinstance(dtype, T.DecimalType) and dtype.scale > 0:
        return _plain_number(c.cast("string"))  # its own text may be scientific, such as 0E-9
    if isinstance(dtype, T.DecimalType):
        return c.cast("string")
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return c.cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, T.MapType):
        return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(c))))
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def canonical_frame(df: DataFrame) -> DataFrame:
    """Every column of ``df`` as canonical text, names unchanged."""
    return df.select([canonical(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
                      for f in df.schema.fields])


def bool_to_int(text: Column) -> Column:
    """1 when the trimmed, upper-cased text is ``TRUE`` or ``1``, else 0.

    Everything else gives 0, including null, ``Y``, ``yes`` and ``2``.
    """
    return F.when(F.upper(ws_trim(text)).isin("TRUE", "1"), F.lit(1)).otherwise(F.lit(0))


def strip_prefix(text: Column) -> Column:
    """Remove a batch or environment prefix and upper-case the rest.

    ``Wave3_Laundry`` gives ``LAUNDRY``; ``Trial_run_2_North Dock`` gives
    ``NORTH DOCK``; ``Wave3_OLD_Stock`` keeps ``OLD_STOCK`` because
    upper-case tokens are part of the name.  A value with a line break, or
    one that would be stripped to nothing, is only trimmed and upper-cased.
    """
    trimmed = ws_trim(text)
    stripped = F.when(trimmed.contains("\n"), trimmed).otherwise(
        F.regexp_replace(trimmed, _PREFIX, "$1"))
    return F.upper(stripped)


def fingerprint(values: list[Column]) -> Column:
    """Lower-case hex SHA-256 of the JSON array of ``values``.

    JSON keeps nulls distinct from text and escapes quotes, so no two
    different rows share the input text (unlike a delimiter join).
    """
    arr = F.array(*values) if values else F.array().cast("array<string>")
    return F.sha2(F.to_json(arr), 256)


def delimited_digest(values: list[Column], separator: str = "||", null: str = "nan") -> Column:
    """Lower-case hex SHA-256 of ``values`` joined by ``separator``, nulls written as ``null``.

    For comparing with digests that older runs stored in this form.  Values that
    contain the separator, or the text of a null, can give equal digests; :func:`fingerprint` can't."""
    return F.sha2(F.concat_ws(separator, *[F.coalesce(v, F.lit(null)) for v in values]), 256)


_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _plain_value(number: Column) -> Column:
    """One text per value of a decimal number: no plus sign, no zeros that don't count."""
    digits = F.regexp_replace(F.ltrim(number, F.lit("+-")), "^0+(?=[0-9])", "")
    digits = _strip_zeros(digits)
    return F.when(number.startswith("-") & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)


def difference_cause(a: Column, b: Column) -> Column:
    """Why two differing texts differ; the first that applies, whichever comes first:

    ``missing`` (one is null), ``number`` (equal numbers written differently), ``other`` (different numbers),
    ``case``, ``spaces`` (also case), ``marks`` (only letters and digits agree), ``other``."""
    def without(c: Column, pattern: str) -> Column:
        return F.regexp_replace(F.lower(c), pattern, "")

    spaces = f"[{WHITESPACE}\u200b]"
    marks = r"[^\p{L}\p{Nd}]"
    numbers = a.rlike(_NUMBER) & b.rlike(_NUMBER)
    return (F.when(a.isNull() | b.isNull(), "missing")
            .when(numbers & (_plain_value(a) == _plain_value(b)), "number").when(numbers, "other")
            .when(F.lower(a) == F.lower(b), "case")
            .when(without(a, spaces) == without(b, spaces), "spaces")
            .when((without(a, marks) == without(b, marks)) & (without(a, marks) != ""), "marks")
            .otherwise("other"))


def html_escape(text: Column) -> Column:
    """Escape ``&``, ``<``, ``>``, double and single quotes as HTML entities."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def clean_name(c: Column) -> Column:
    """Header cleaning: outer whitespace trimmed, U+200B and U+FEFF deleted."""
    return ws_trim(F.regexp_replace(c, _INVISIBLE, ""))


def fold_name(c: Column) -> Column:
    """The key used to match a header: the clean name, lower-cased."""
    return F.lower(clean_name(c))


def py_clean_name(name: str) -> str:
    """Driver-side twin of :func:`clean_name` for schema field names."""
    return name.replace("\u200b", "").replace("\ufeff", "").strip()


def py_fold_name(name: str) -> str:
    """Driver-side twin of :func:`fold_name` for schema field names."""
    return py_clean_name(name).lower()
