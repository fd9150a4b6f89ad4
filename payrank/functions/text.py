"""Text and number formatting expressions, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() treats as white space, i.e. what str.strip()
# removes: tab, LF, VT, FF, CR, the four separators 0x1C-0x1F, space, NEL, no-break
# space, ogham space mark, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space, with the same character set as str.strip()."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def shortest_decimal(col: Column | str) -> Column:
    """A double as the shortest decimal that reads back to it, never in exponent form.

    Spark renders doubles like Java (``1.0E7``, ``1.0E-5``); this rewrites the exponent
    form as plain digits with at least one digit after the point (``10000000.0``).
    """
    c = F.col(col) if isinstance(col, str) else col
    s = c.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(mantissa, "[-.]", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = exponent + 1
    n = F.length(digits)
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n)))
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(s == "NaN", F.lit("nan"))
        .when(s == "Infinity", F.lit("inf"))
        .when(s == "-Infinity", F.lit("-inf"))
        .when(s.contains("E"), F.concat(sign, plain))
        .otherwise(s)
    )


def fixed_decimals(col: Column | str, places: int) -> Column:
    """A double with exactly ``places`` decimals, rounded half-even from its exact binary
    value (0.125 -> 0.12, 2.675 -> 2.67), without thousands separators."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.format_number(c, places), F.lit(","), F.lit(""))


def csv_field(col: Column | str) -> Column:
    """Quote a CSV field when it holds a comma, a double quote, CR or LF."""
    c = F.col(col) if isinstance(col, str) else col
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.rlike('[,"\r\n]'), quoted).otherwise(c)


def html_escape(col: Column | str) -> Column:
    """Escape &, < and > for HTML text; quotes are kept."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    return F.replace(c, F.lit(">"), F.lit("&gt;"))


def url_host(col: Column | str) -> Column:
    """The text after '://' up to the next '/', '?', '#' or the end, case kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"://([^/?#]*)", 1)
