"""Tokenizing and counting words."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: , ! . $ % & ~ ? ( ) # < > " = / - , any Unicode
# decimal digit, any Unicode white space, and the information separators U+001C to
# U+001F. A run of them becomes one space. Apostrophes, colons, semicolons and
# underscores stay inside tokens.
TOKEN_SEPARATORS = r'(?U)[,!.$\d%&~?()#<>"=/\s\x{1c}-\x{1f}-]+'


def tokens(text: Column) -> Column:
    """Array of lower-case tokens; NULL or empty text gives ``['']``."""
    cleaned = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), TOKEN_SEPARATORS, " "))
    return F.split(F.lower(cleaned), " ", -1)


def space_word_count(text: Column) -> Column:
    """Pieces after splitting on each single space, empty pieces included; 0 for NULL/''."""
    return (F.when(F.length(text) > 0, F.size(F.split(text, " ", -1)))
            .otherwise(F.lit(0)).cast("int"))


def english_stop_words() -> list[str]:
    """The standard 318-word English stop list used for description terms."""
    text = resources.files("fundcast.functions").joinpath("english_stop_words.txt").read_text()
    return [w for line in text.splitlines() if line and not line.startswith("#")
            for w in line.split()]
