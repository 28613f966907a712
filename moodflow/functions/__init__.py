"""Native Spark column expressions shared by the operators."""

from moodflow.functions.text import (
    BLANK_LINE_PLACEHOLDER,
    NULL_TEXT,
    WHITESPACE,
    bayes_features,
    clean_text,
    contains_keyword,
    hashtags,
    is_blank,
    is_retweet,
    keyword_pattern,
    mentions,
    normalize_word,
    clean_token_word,
    strip_whitespace,
    tokens,
    with_null_as_none,
)
from moodflow.functions.time import parse_archive_time, utc_day, utc_hour, utc_midnight

__all__ = [
    "BLANK_LINE_PLACEHOLDER",
    "NULL_TEXT",
    "WHITESPACE",
    "bayes_features",
    "clean_text",
    "contains_keyword",
    "hashtags",
    "is_blank",
    "is_retweet",
    "keyword_pattern",
    "mentions",
    "normalize_word",
    "clean_token_word",
    "parse_archive_time",
    "strip_whitespace",
    "tokens",
    "utc_day",
    "utc_hour",
    "utc_midnight",
    "with_null_as_none",
]
