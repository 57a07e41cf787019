"""String helpers for item names, wear labels and links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The white-space characters of Python's str.isspace: tab, line feed, vertical
# tab, form feed, carriage return, the four information separators, space,
# next line, no-break space, Ogham space, the en quad to hair space range,
# line and paragraph separators, narrow no-break, medium mathematical and
# ideographic spaces.
WHITE_SPACE = ("\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0"
               "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def strip(col: Column) -> Column:
    """Remove outer white space, including tabs, line breaks and Unicode spaces.

    Spark's ``trim`` only removes the ASCII space; ``btrim`` with the full set
    does what Python's ``str.strip`` does, without a regex.
    """
    return F.btrim(col, F.lit(WHITE_SPACE))


def spelling_key(name: Column) -> Column:
    """The name without differences in letter case and white space."""
    return F.lower(F.regexp_replace(strip(name), f"[{WHITE_SPACE}]+", " "))


def name_strip_parens(col: Column) -> Column:
    """Remove the span from the first '(' to the last ')' after it.

    ``'A (x) B (FT) C'`` gives ``'A  C'``; names without such a span are unchanged.
    """
    return F.regexp_replace(col, r"(?s)\(.*\)", "")


def name_cut_at_paren(col: Column) -> Column:
    """Keep the text before the first '(' (all of it when there is none)."""
    return F.substring_index(col, "(", 1)


def strip_line_breaks(col: Column) -> Column:
    """Remove every CR and LF and change nothing else."""
    return F.translate(col, "\r\n", "")


def strip_wear_label(col: Column) -> Column:
    """Strip the wear text, then drop every 'Wear: ' ('Wear: 21.5%' gives '21.5%')."""
    return F.replace(strip(col), F.lit("Wear: "), F.lit(""))


def absolute_url(prefix: Column, href: Column) -> Column:
    """Site prefix followed directly by the link; no slash added or removed."""
    return F.concat(F.coalesce(prefix, F.lit("")), href)


def whole_json(text: Column, schema: T.DataType) -> Column:
    """The JSON value that is the whole text; null if anything follows it.

    A field put behind the text can only be read when the text ends with its value.
    """
    framed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')),
                         T.StructType([T.StructField("value", schema), T.StructField("end", T.IntegerType())]))
    return F.when(framed["end"] == 1, framed["value"])
