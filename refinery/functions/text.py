"""Text cleansing expressions for contact fields and HTML fragments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python and the Unicode White_Space property define it, plus
# the separators U+001C-U+001F: Java's \s, the Z categories, NEL and 1C-1F.
WS = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]"

# Markup removed from titles and descriptions: comments first, then tags.
COMMENT_PATTERN = r"<!--[^>]*-->"
TAG_PATTERN = r"<[^>]+>"

# Characters deleted from titles: Latin-1 supplement, zero-width and
# direction marks, line/paragraph separators and embedding controls.
TITLE_DROP_CHARS = r"[\x{80}-\x{FF}\x{200B}-\x{200F}\x{2028}-\x{202E}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def clean_name(c: Column | str) -> Column:
    """Trim spaces; NULL stays NULL."""
    return trim_spaces(c)


def clean_email(c: Column | str) -> Column:
    """Trim spaces, then lower-case by Unicode rules; no validation."""
    return F.lower(trim_spaces(c))


def clean_phone(c: Column | str) -> Column:
    """Keep ASCII digits only; 'n/a' gives '' and full-width digits vanish."""
    return F.regexp_replace(_col(c).cast("string"), r"[^0-9]", "")


def blank_to_null(c: Column | str) -> Column:
    """NULL for the empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), rf"\A{WS}+|{WS}+\z", "")


def collapse_ws(c: Column | str) -> Column:
    """Make every run of white space one U+0020."""
    return F.regexp_replace(_col(c), rf"{WS}+", " ")


def strip_markup(c: Column | str) -> Column:
    """Delete HTML comments, then tags; entities stay encoded."""
    return F.regexp_replace(F.regexp_replace(_col(c), COMMENT_PATTERN, ""), TAG_PATTERN, "")


def clean_title(c: Column | str, drop_chars: str = TITLE_DROP_CHARS) -> Column:
    """Entry title: markup and ``drop_chars`` removed, white space stripped."""
    return strip_ws(F.regexp_replace(strip_markup(c), drop_chars, ""))


def clean_description(c: Column | str, width: int = 250) -> Column:
    """Entry description: markup removed, stripped, white-space runs made one space, cut to ``width``."""
    return F.substring(collapse_ws(strip_ws(strip_markup(c))), 1, width)


def ellipsize(c: Column | str, width: int) -> Column:
    """The text itself when at most ``width`` characters, else its first ``width`` and '...'."""
    c = _col(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def date_label(c: Column | str, drop_commas: bool, width: int = 12) -> Column:
    """First ``width`` characters of the date text, commas removed first when asked."""
    c = _col(c)
    if drop_commas:
        c = F.replace(c, F.lit(","), F.lit(""))
    return F.substring(c, 1, width)
