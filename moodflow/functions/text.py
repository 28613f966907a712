"""Column expressions for post text: cleaning, tokens, words, tags and matching.

Everything here is a native Spark expression (regexp_replace, regexp_extract_all,
lower, ...), so it runs inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points that Python's str.split() treats as white space, as a Java
# regex class body.  Java's \s knows only 6 of them, so they are spelled out.
WHITESPACE = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The same 29 code points as a string of characters, for a literal translate.
WHITESPACE_CHARS = "".join(
    chr(c)
    for lo, hi in ((0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
                   (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))
    for c in range(lo, hi + 1)
)

# Cleaning steps, applied in this order to every match, case-sensitively; the
# text is lower-cased only after the last one.
#   mentions, upper-case hashtags, the retweet marker, URLs, the ampersand
#   entity, and Windows-1252 debris of an emoji (U+00F0 U+0178 U+2122).
# Each step is (pattern, is_regex); literal steps use a plain string replace.
CLEAN_DELETIONS = (
    (r"@[A-Za-z0-9_]+", True),
    (r"#[A-Z0-9]+", True),
    ("RT : ", False),
    (r"https?://[A-Za-z0-9./]+", True),
    ("&amp;", False),
    ("ðŸ™", False),
)

# A character that every match of each regex step holds.  Cleaning only deletes,
# so a text whose raw form lacks it cannot match at that step and skips the regex
# (a byte search is far cheaper than running the regex).
REGEX_STEP_GUARDS = {
    r"@[A-Za-z0-9_]+": "@",
    r"#[A-Z0-9]+": "#",
    r"https?://[A-Za-z0-9./]+": "/",
}

# A normalized word: the token's leading optional '#' then ASCII letters and '_'.
WORD_PREFIX = r"^#?[a-zA-Z_]*"

# Text that the line-oriented job scores in place of a blank line.
BLANK_LINE_PLACEHOLDER = "This is a dummy text!"

# What a NULL text is scored as (the string form of a missing value).
NULL_TEXT = "None"

_WORD_CHAR = "A-Za-z0-9_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: str | Column) -> Column:
    """Strip tweet syntax and lower-case, exactly as the lexicon scorer expects.

    Mentions, upper-case hashtags, 'RT : ', URLs, '&amp;' and emoji debris are
    deleted; each LF becomes one space; nothing is trimmed or collapsed.
    A regex step runs only on texts holding a character that all its matches need.
    """
    raw = _col(text)
    out = raw
    for pattern, is_regex in CLEAN_DELETIONS:
        if is_regex:
            stripped = F.regexp_replace(out, pattern, "")
            out = F.when(raw.contains(REGEX_STEP_GUARDS[pattern]), stripped).otherwise(out)
        else:
            out = F.replace(out, F.lit(pattern), F.lit(""))
    out = F.replace(out, F.lit("\n"), F.lit(" "))
    return F.lower(out)


def tokens(clean: str | Column) -> Column:
    """Maximal runs of non-white-space characters, in text order; never empty strings.

    Every white-space character becomes a plain space and the text is split on
    single spaces, a literal split that needs no regex; runs of white space leave
    empty strings, which are removed.  This is about 40% faster than splitting on
    a white-space regex and far faster than extracting every run with one.
    """
    spaced = F.translate(_col(clean), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.array_remove(F.split(spaced, " ", -1), "")


def strip_whitespace(text: str | Column) -> Column:
    """Remove leading and trailing white space (the 29 code points, CR included), without a regex."""
    return F.btrim(_col(text), F.lit(WHITESPACE_CHARS))


def is_blank(text: str | Column) -> Column:
    """True for NULL, empty or white-space-only text (nothing is left once white space is deleted)."""
    c = _col(text)
    return c.isNull() | (F.translate(c, WHITESPACE_CHARS, "") == "")


def normalize_word(token: str | Column) -> Column:
    """Lower-cased leading '#?[a-zA-Z_]*' of a token; may be empty, NULL stays NULL."""
    return F.lower(F.regexp_extract(_col(token), WORD_PREFIX, 0))


def clean_token_word(token: str | Column) -> Column:
    """``normalize_word`` of a token of cleaned text, without lower-casing it again.

    Cleaned text is already lower-cased, and lower-casing never yields A-Z, so
    the leading '#?[a-z_]*' is the normalized word.  Skipping the second
    per-token lower-casing saves about a fifth of the tokenizing time.
    """
    return F.regexp_extract(_col(token), r"^#?[a-z_]*", 0)


def bayes_features(clean: str | Column) -> Column:
    """Distinct maximal runs of a-z in a cleaned text: the Naive Bayes features."""
    return F.array_distinct(F.regexp_extract_all(_col(clean), F.lit("[a-z]+"), 0))


def with_null_as_none(text: str | Column) -> Column:
    """Score a missing text as the string 'None', as the text jobs always have."""
    return F.coalesce(_col(text), F.lit(NULL_TEXT))


def hashtags(text: str | Column) -> Column:
    """Hashtags of raw text, lower-cased with their '#'.

    A tag is '#' plus ASCII letters, digits or '_', not preceded by one of those.
    Lower-casing is ASCII only, so other letters keep their case.
    """
    found = _extract_all_if(_col(text), "#", f"(?<![{_WORD_CHAR}])(#[{_WORD_CHAR}]+)")
    return F.transform(found, lambda t: F.translate(t, _ASCII_UPPER, _ASCII_LOWER))


def mentions(text: str | Column) -> Column:
    """Handles mentioned in raw text, without '@', case kept; e-mail addresses excluded."""
    return _extract_all_if(_col(text), "@", f"(?<![{_WORD_CHAR}])@([{_WORD_CHAR}]+)")


def _extract_all_if(c: Column, needed: str, pattern: str) -> Column:
    """Group 1 of every match of ``pattern``; the regex runs only on texts holding ``needed``.

    Every match holds ``needed``, so a text without it has none; NULL stays NULL.
    """
    found = F.regexp_extract_all(c, F.lit(pattern), 1)
    return F.when(c.contains(needed) | c.isNull(), found).otherwise(F.array().cast("array<string>"))


_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


# Java's case-insensitive Unicode matching equates U+0130 (İ) and U+0131 (ı) with
# 'i'/'I', which Unicode simple case folding does not.  Both are swapped for
# private-use stand-ins, in the text and in the terms, before matching.
_TURKISH_I = "\u0130\u0131"
_TURKISH_I_STANDINS = "\ue000\ue001"
_TURKISH_I_TABLE = str.maketrans(_TURKISH_I, _TURKISH_I_STANDINS)


def quote_literal(term: str) -> str:
    """Escape a term so that a Java regex matches it literally."""
    return "".join(ch if ch.isalnum() or ord(ch) > 127 else "\\" + ch for ch in term)


def keyword_pattern(terms: Iterable[str]) -> str | None:
    """Regex matching any term as a whole word, ignoring case (ASCII and Unicode).

    Whole means the characters just before and after the match, where present,
    are not ASCII letters, digits or '_'.  Terms are trimmed of outer white space
    and empty ones are ignored; returns None when no term is left.
    """
    cleaned = []
    seen = set()
    for term in terms:
        t = term.strip() if term is not None else ""
        if t and t not in seen:
            seen.add(t)
            cleaned.append(quote_literal(t.translate(_TURKISH_I_TABLE)))
    if not cleaned:
        return None
    alternation = "|".join(cleaned)
    return f"(?iu)(?<![{_WORD_CHAR}])(?:{alternation})(?![{_WORD_CHAR}])"


def contains_keyword(text: str | Column, terms: Iterable[str]) -> Column:
    """True when the text holds any term as a whole word; NULL text never matches."""
    pattern = keyword_pattern(terms)
    if pattern is None:
        return F.lit(False)
    return keyword_match(text, pattern)


def keyword_match(text: str | Column, pattern: str) -> Column:
    """Whether text matches a pattern from ``keyword_pattern``; NULL text is False."""
    folded = F.translate(_col(text), _TURKISH_I, _TURKISH_I_STANDINS)
    return F.coalesce(folded.rlike(pattern), F.lit(False))


def term_pattern(term: str | Column) -> Column:
    """The pattern of ``keyword_pattern`` for one trimmed term in a column."""
    folded = F.translate(_col(term), _TURKISH_I, _TURKISH_I_STANDINS)
    quoted = F.regexp_replace(folded, r"([\x00-\x7F&&[^A-Za-z0-9]])", r"\\$1")
    return F.concat(F.lit(f"(?iu)(?<![{_WORD_CHAR}])(?:"), quoted, F.lit(f")(?![{_WORD_CHAR}])"))


def pattern_match(text: str | Column, pattern: str | Column) -> Column:
    """Whether text matches the pattern that its own row holds; NULL text is False."""
    folded = F.translate(_col(text), _TURKISH_I, _TURKISH_I_STANDINS)
    return F.coalesce(F.regexp_like(folded, _col(pattern)), F.lit(False))


def word_runs(text: str | Column) -> Column:
    """The distinct runs of ASCII word characters, in lower case; NULL text has none.

    The long s and the Kelvin sign count as the letters that they match when case is ignored.
    """
    folded = F.translate(_col(text), _TURKISH_I + "\u017f\u212a", _TURKISH_I_STANDINS + "sk")
    runs = F.regexp_extract_all(F.lower(folded), F.lit("[a-z0-9_]+"), F.lit(0))
    return F.array_distinct(F.coalesce(runs, F.array().cast("array<string>")))


def is_retweet(text: str | Column) -> Column:
    """True when the raw text starts with the retweet marker 'RT @'; NULL is not."""
    return F.coalesce(_col(text).startswith("RT @"), F.lit(False))


# Characters of Windows-1252 for the bytes 0x80 to 0x9F, in byte order; a space marks the five bytes without one.
WINDOWS_1252 = "€ ‚ƒ„…†‡ˆ‰Š‹Œ Ž  ‘’“”•–—˜™š›œ žŸ"
_BYTE_CHARS = {c: chr(0x80 + i) for i, c in enumerate(WINDOWS_1252) if c != " "}


def repair_misread_utf8(text: str | Column) -> Column:
    """Undo one reading of UTF-8 as Windows-1252 or Latin-1, separately for each run of non-ASCII characters.

    A run is replaced if its characters stand for bytes that are valid UTF-8, and
    stays as it is otherwise.  NULL stays NULL.
    """
    c = _col(text)

    def repaired(run: Column) -> Column:
        as_bytes = F.translate(run, "".join(_BYTE_CHARS), "".join(_BYTE_CHARS.values()))
        decoded = F.try_validate_utf8(F.encode(as_bytes, "ISO-8859-1").cast("string"))
        return F.when(as_bytes.rlike(r"^[\x{80}-\x{FF}]+$"), F.coalesce(decoded, run)).otherwise(run)

    beyond_ascii = r"[^\x00-\x7F]+"
    between = F.split(c, beyond_ascii, -1)
    runs = F.regexp_extract_all(c, F.lit(beyond_ascii), 0)
    pieces = F.zip_with(between, runs, lambda gap, run: F.concat(gap, F.coalesce(repaired(run), F.lit(""))))
    return F.when(F.octet_length(c) == F.char_length(c), c).otherwise(F.array_join(pieces, ""))
