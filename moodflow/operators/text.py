"""Text operators: clean, tokenize and normalize post text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions import text as tx


def clean_text(df: DataFrame, text: str = "text", out: str = "clean") -> DataFrame:
    """Add the cleaned, lower-cased text (see ``functions.text.clean_text``)."""
    return df.withColumn(out, tx.clean_text(text))


def tokenize(df: DataFrame, keys: Sequence[str], clean: str = "clean") -> DataFrame:
    """One row per token: keys, position (from 0) and token.

    Tokens are maximal runs of non-white-space characters.  A text with no tokens
    keeps one row whose position and token are NULL, so it is still counted.
    """
    return df.select(
        *keys,
        F.posexplode_outer(tx.tokens(clean)).alias("position", "token"),
    )


def normalize_tokens(
    tokens: DataFrame, token: str = "token", out: str = "word", cleaned: bool = True
) -> DataFrame:
    """Add each token's normalized word: its leading '#?[a-zA-Z_]*', lower-cased.

    Tokens of cleaned text are lower-case already (``cleaned``); pass
    ``cleaned=False`` for tokens of any other text.
    """
    word = tx.clean_token_word(token) if cleaned else tx.normalize_word(token)
    return tokens.withColumn(out, word)
