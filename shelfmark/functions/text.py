"""String helpers built from Spark's JVM string functions."""

from __future__ import annotations

from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.arrays import col_


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space (tabs, newlines, no-break spaces) at both ends."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def squeeze_spaces(c: Column | str) -> Column:
    """Each run of white space to one space, then trimmed."""
    return utrim(F.regexp_replace(col_(c), r"(?U)\s+", " "))


def upper_first(c: Column | str) -> Column:
    """Upper-case the first character only; the rest is unchanged."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


# Tags and comments: '<' followed by a name or '/', up to the next '>'.
MARKUP_PATTERN = r"<!--.*?-->|<[A-Za-z/][^>]*>"


# Names that browsers accept without the closing semicolon, such as ``&copy``.
_OPEN_NAMES = "|".join(sorted((n for n in html5 if not n.endswith(";")), key=lambda n: (-len(n), n)))
# Numbers 128 to 159 stand for the characters of Windows-1252, not for control characters.
_WINDOWS = {chr(n): unescape(f"&#{n};") for n in range(128, 160) if unescape(f"&#{n};") != chr(n)}


def decode_entities(c: Column | str) -> Column:
    """Decode HTML character references (named, decimal and hex) in the JVM.

    Uses the HTML 4 entity table of Apache Commons Text, which ships with
    Spark, plus ``&apos;`` from HTML 5.  Old names also count without their
    semicolon, and numbers 128 to 159 give the Windows-1252 characters.
    """
    c = F.regexp_replace(col_(c), f"&({_OPEN_NAMES})(?![A-Za-z0-9]*;)", "&$1;")
    decoded = F.call_function(
        "java_method",
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        c,
    )
    decoded = F.translate(decoded, "".join(_WINDOWS), "".join(_WINDOWS.values()))
    return F.replace(decoded, F.lit("&apos;"), F.lit("'"))


def strip_markup(c: Column | str) -> Column:
    """Remove tags and comments, decode entities, compact white space.

    Entities are decoded only in values that hold an ``&``; markup that
    appears after decoding stays as text.
    """
    no_tags = F.regexp_replace(col_(c), "(?s)" + MARKUP_PATTERN, "")
    decoded = F.when(F.instr(no_tags, "&") > 0, decode_entities(no_tags)).otherwise(no_tags)
    return squeeze_spaces(decoded)
