"""Post text cleaning and shaping, as Column expressions.

The cleaning chain (lower case, URL removal, letters-and-CJK only, whitespace
squeeze, split) is the one the streaming cleaner applies; every pattern is a
parameter with the stream's behaviour as default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# URLs: 'http' or 'www' followed by any character and a run of non-whitespace.
# The dot after 'www' is deliberately unescaped, as in the original cleaner.
URL_PATTERN = r"http\S+|www.\S+"
# Everything except ASCII letters, ASCII whitespace and CJK unified ideographs.
NON_LETTER_PATTERN = r"[^a-zA-Z\s\u4e00-\u9fff]"
WHITESPACE_RUN = r"\s+"
# Unicode white space as Python's str.strip() sees it: tab, LF, VT, FF, CR, the
# information separators U+001C-U+001F, space, NEL, NBSP, Ogham space mark, the
# U+2000-U+200A spaces, line and paragraph separators, narrow NBSP, medium
# mathematical space and the ideographic space.
UNICODE_SPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
                       r"\u2028\u2029\u202F\u205F\u3000]")
# A leading list number such as '2. ' (the anchored alternative to first-'. ' stripping).
ANCHORED_NUMBERING = r"^\d+\.\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def clean_text(df: DataFrame, text: str | Column, url_pattern: str = URL_PATTERN,
               keep_pattern: str = NON_LETTER_PATTERN) -> DataFrame:
    """Add lower_message, no_urls, only_alpha_or_chinese, trimmed and cleaned_data.

    Text that cleans to nothing gives ``[""]``; NULL text gives NULL columns.
    """
    return (df
            .withColumn("lower_message", F.lower(_col(text)))
            .withColumn("no_urls", F.regexp_replace("lower_message", url_pattern, ""))
            .withColumn("only_alpha_or_chinese", F.regexp_replace("no_urls", keep_pattern, ""))
            .withColumn("trimmed", F.trim(F.regexp_replace("only_alpha_or_chinese", WHITESPACE_RUN, " ")))
            .withColumn("cleaned_data", F.split("trimmed", " ")))


def cleaned_tokens(text: str | Column, url_pattern: str = URL_PATTERN,
                   keep_pattern: str = NON_LETTER_PATTERN) -> Column:
    """The cleaned_data array of one text column, as a single expression."""
    lower = F.lower(_col(text))
    no_urls = F.regexp_replace(lower, url_pattern, "")
    letters = F.regexp_replace(no_urls, keep_pattern, "")
    return F.split(F.trim(F.regexp_replace(letters, WHITESPACE_RUN, " ")), " ")


def nonempty_tokens(tokens: str | Column) -> Column:
    """Tokens without the empty string."""
    return F.filter(_col(tokens), lambda t: t != F.lit(""))


def strip_commas(c: str | Column) -> Column:
    """Delete every ASCII comma; full-width commas stay."""
    return F.translate(_col(c), ",", "")


def strip_numbering(line: str | Column, anchored: bool = False) -> Column:
    """Drop list numbering from a post line.

    Default: keep what follows the first '. ' (so an unnumbered line loses its first
    sentence, as the generator did). ``anchored=True`` removes only a leading '12. '.
    """
    if anchored:
        return F.regexp_replace(_col(line), ANCHORED_NUMBERING, "")
    return F.element_at(F.split(_col(line), r"\. ", 2), -1)


def kept_lines(body: str | Column) -> Column:
    """Split a text block at LF, strip each line of Unicode white space, drop empty lines."""
    lines = F.transform(F.split(_col(body), "\n"), strip_unicode)
    return F.filter(lines, lambda s: s != F.lit(""))


def iso_utc(ts: str | Column) -> Column:
    """Render a timestamp as 'yyyy-MM-ddTHH:mm:ss.ffffffZ' in UTC, whatever the session zone."""
    us = F.unix_micros(_col(ts))
    day_us = F.lit(86_400_000_000)
    days = F.floor(us / day_us)
    rem = us - days * day_us
    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.format_string("T%02d:%02d:%02d.%06dZ",
                        (rem / F.lit(3_600_000_000)).cast("int"),
                        F.pmod((rem / F.lit(60_000_000)).cast("long"), F.lit(60)).cast("int"),
                        F.pmod((rem / F.lit(1_000_000)).cast("long"), F.lit(60)).cast("int"),
                        F.pmod(rem, F.lit(1_000_000)).cast("int")))


# '\z' (end of input) rather than '$', which would also accept a trailing line break.
ISO_Z_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
ISO_Z_STRICT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"


def parse_iso_utc(c: str | Column, strict: bool = False) -> Column:
    """Timestamp of an ISO-8601 UTC string ending in 'Z'; NULL for any other form or an impossible date.

    ``strict`` allows at most six fraction digits.
    """
    s = _col(c)
    pattern = ISO_Z_STRICT_PATTERN if strict else ISO_Z_PATTERN
    return F.when(s.rlike(pattern), s.try_cast("timestamp"))


def trimmed_tags(rules: str | Column = "matching_rules") -> Column:
    """Distinct non-empty rule tags, trimmed of Unicode white space."""
    tags = F.transform(_col(rules), lambda r: strip_unicode(r["tag"]))
    return F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (t != F.lit(""))))
