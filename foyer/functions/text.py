"""Text expressions: folding for comparisons, white space, entities, payees.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blocks of the Latin letters with diacritics: Latin-1 to Latin Extended-B, and Latin Extended Additional.
_LATIN = (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))


def _base_letters() -> dict[str, str]:
    """Each lower-case Latin letter that is a letter with diacritics, and that letter without them."""
    parts = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in _LATIN if chr(c).islower()}
    return {letter: p[0] for letter, p in parts.items() if len(p) > 1}


ACCENTED, UNACCENTED = map("".join, zip(*_base_letters().items()))
# Accents stored as separate marks after their letter; folding drops them.
MARKS = "".join(map(chr, range(0x300, 0x370)))

# White space as Python's str methods see it: Unicode White_Space plus the
# four ASCII information separators.  Java's (?U)\s covers the first part.
WS = r"[\s\x1c-\x1f]"

# Regex flags: (?d) makes "." and "$" treat only \n as a line end, (?U) makes
# \s and \d Unicode-aware.
_FLAGS = "(?dU)"

# Payee cleaning patterns, applied in this order after upper-casing:
# a card token such as "X1234 " at the start,
CARD_TOKEN = r"^[A-Z]\d{4}\s+"
# trailing dates and times such as " 12/03" or " 14H05",
TRAILING_DATES = r"(\s+\d{2}/\d{2}|\s+\d{2}H\d{2})+$"
# and a leading run of transfer and civility words (the dots are wildcards).
LEADING_WORDS = (
    r"^(VIR INST\s+|WEB\s+|DE\s+|VERS\s+|MLLE.\s+|MLLE\s+|MR.\s+|MR\s+|M.\s+|M\s+"
    r"|M.OU\s+|OU\s+|MME\s+|ET\s+)+"
)


def _java(pattern: str) -> str:
    """Java regex with Python's notion of white space and line ends."""
    return _FLAGS + pattern.replace(r"\s", WS)


def fold(col: Column | str) -> Column:
    """Case- and accent-insensitive comparison key (lower case, no accents)."""
    c = F.col(col) if isinstance(col, str) else col
    # Translating goes letter by letter; plain ASCII text has as many bytes as letters and needs none of it.
    return F.when(F.octet_length(c) == F.char_length(c), F.lower(c)).otherwise(
        F.translate(F.lower(c), ACCENTED + MARKS, UNACCENTED))


def collapse_spaces(col: Column) -> Column:
    """Replace each run of two or more white-space characters by one space."""
    return F.regexp_replace(col, _java(r"\s{2,}"), " ")


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.regexp_replace(col, _java(r"^\s+|\s+$"), "")


def normalize_label(col: Column) -> Column:
    """Upper-case a raw payee label and collapse white-space runs."""
    return collapse_spaces(F.upper(col))


def strip_label_noise(normalized: Column) -> Column:
    """Rule-based cleaning of a normalized label, for labels no known payee matches.

    Removes a leading card token, trailing dates and times, leading transfer
    and civility words, then trims.  Trimming comes last, so leading or
    trailing padding defeats the anchored steps.
    """
    s = F.regexp_replace(normalized, _java(CARD_TOKEN), "")
    s = F.regexp_replace(s, _java(TRAILING_DATES), "")
    s = F.regexp_replace(s, _java(LEADING_WORDS), "")
    return strip_spaces(s)


def unescape(col: Column) -> Column:
    """Decode each character entity once, leaving text without '&' untouched."""
    entity = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|lt|gt|quot|apos|nbsp|amp);"
    named = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&nbsp;": "\u00a0", "&amp;": "&"}
    parts = F.split(col, f"(?={entity})|(?<={entity})")

    def piece(p: Column) -> Column:
        digits = F.regexp_extract(p, r"^&#([0-9]{1,7});$", 1)
        hex_digits = F.regexp_extract(p, r"^&#[xX]([0-9a-fA-F]{1,6});$", 1)
        code = F.when(digits != "", digits.try_cast("int")).when(hex_digits != "", F.conv(hex_digits, 16, 10).cast("int"))
        # Surrogates and numbers past the last character stand for nothing and stay as they are.
        sound = (code > 0) & (code < 0x110000) & ~code.between(0xD800, 0xDFFF)
        out = F.when(sound, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        for written, char in named.items():
            out = out.when(p == written, F.lit(char))
        return out.otherwise(p)

    return F.when(col.contains("&"), F.array_join(F.transform(parts, piece), "")).otherwise(col)
