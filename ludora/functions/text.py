"""Text cleaning and tokenization of the free-text feature channels.

The steps reproduce the feature job's semantics exactly, as native column
expressions that stay inside whole-stage code generation:

* ``strip_tags`` deletes each shortest ``<...>`` span that contains no line
  terminator and inserts nothing, so ``a<br>b`` becomes ``ab``;
* ``keep_letters`` / ``keep_alnum`` delete every character that is not an ASCII
  letter (or digit) or a space;
* ``tokenize`` lower-cases and splits at every space the way a Java
  ``String.split`` does: leading and doubled spaces give empty tokens, trailing
  empty tokens are dropped, ``""`` gives ``[""]`` and a text of spaces gives ``[]``;
* ``remove_stop_words`` drops the default English stop words, keeping order and
  repeats (unlike ``array_except``, which would deduplicate).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop-word list (StopWordsRemover, "english"), 181 words, in its own order.
STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off",
    "over", "under", "again", "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd",
    "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
]

# A tag: '<', then anything but '>' or a line terminator (LF, CR, NEL, LS, PS), then '>'.
TAG_PATTERN = r"<[^>\n\r\u0085\u2028\u2029]*>"
NOT_LETTER_OR_SPACE = r"[^A-Za-z ]"
NOT_ALNUM_OR_SPACE = r"[^A-Za-z0-9 ]"


def strip_tags(text: Column) -> Column:
    return F.regexp_replace(text, TAG_PATTERN, "")


def keep_letters(text: Column) -> Column:
    return F.regexp_replace(text, NOT_LETTER_OR_SPACE, "")


def keep_alnum(text: Column) -> Column:
    return F.regexp_replace(text, NOT_ALNUM_OR_SPACE, "")


def tokenize(text: Column) -> Column:
    """Lower-case and split at single spaces with Java ``split`` semantics."""
    lowered = F.lower(text)
    trimmed = F.rtrim(lowered)
    return (
        F.when(lowered.isNull(), F.lit(None).cast("array<string>"))
        .when(F.length(lowered) == 0, F.array(F.lit("")))
        .when(F.length(trimmed) == 0, F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def remove_stop_words(tokens: Column, stop_words: list[str] | None = None) -> Column:
    words = STOP_WORDS if stop_words is None else stop_words
    return F.filter(tokens, lambda t: ~t.isin(words))


def text_channel_tokens(text: Column, keep_digits: bool = False) -> Column:
    """Full preparation of one free-text channel: tags, characters, tokens, stop words."""
    kept = (keep_alnum if keep_digits else keep_letters)(strip_tags(text))
    return remove_stop_words(tokenize(kept))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode white space, not only ' ')."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def match_form(text: Column) -> Column:
    """Case- and surrounding-space-insensitive form of a typed name."""
    return F.lower(strip_space(text))
