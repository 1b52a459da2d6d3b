"""Column expressions for corpus text.

Python's ``str.split()`` splits on 29 code points; Java's ``\\s`` knows only six of
them. ``WS`` below is a regex class body that matches exactly Python's set, so
that counts computed in the JVM equal what a Python corpus tool reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() sees it: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# One run of anything but ``WS``. Java tests a character against each range of a class
# in turn, so its own Unicode whitespace (all of ``WS`` but U+001C-001F) is much faster.
TOKEN = r"(?U)[^\s\x1C-\x1F]+"

# Letters that make a word: ASCII letters and the Georgian letters U+10D0-U+10F0.
WORD_LETTERS = "a-zA-Zა-ჰ"

NBSP = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_nbsp(c: Column | str) -> Column:
    """Replace each no-break space by an ordinary space; nulls stay null."""
    return F.translate(_col(c), NBSP, " ")


def clean_text(c: Column | str) -> Column:
    """Profiling form of a text column: null read as '' and U+00A0 as a space."""
    return normalize_nbsp(F.coalesce(_col(c), F.lit("")))


def strip_ws(c: Column | str) -> Column:
    """Trim Python whitespace at both ends (Spark's ``trim`` only trims spaces)."""
    return F.regexp_replace(_col(c), F.lit(f"^[{WS}]+|[{WS}]+$"), F.lit(""))


def collapse_ws(c: Column | str) -> Column:
    """Collapse whitespace runs to one space and trim, like ``' '.join(s.split())``."""
    return strip_ws(F.regexp_replace(_col(c), F.lit(f"[{WS}]+"), F.lit(" ")))


def words_count(c: Column | str, letters: str = WORD_LETTERS) -> Column:
    """Words of a string: delete every character that is neither a letter nor
    whitespace, then count the remaining runs of non-whitespace.

    A hyphenated word is one word, a number alone is none.
    """
    kept = F.regexp_replace(_col(c), F.lit(f"[^{letters}{WS}]"), F.lit(""))
    return F.regexp_count(kept, F.lit(f"[^{WS}]+")).cast("bigint")


def chars_count(c: Column | str) -> Column:
    """Length in code points."""
    return F.char_length(_col(c)).cast("bigint")


def tokens(c: Column | str) -> Column:
    """Whitespace tokens of a string as ``array<string>``; case and punctuation kept."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN), 0)


def profile_string(header: Column | str, text: Column | str, sep: str) -> Column:
    """``header + sep + text`` of already cleaned columns."""
    return F.concat(_col(header), F.lit(sep), _col(text))


def url_host(c: Column | str) -> Column:
    """Host part of a URL exactly as written, or null for an unparsable URL."""
    return F.try_parse_url(_col(c), F.lit("HOST"))
