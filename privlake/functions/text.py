"""Review-text cleaning and tokenising as native Spark column expressions.

The cleaning steps reproduce the feature job's text rules exactly:

1. ``strip_markup``   - on each line, delete from the first ``<`` that has a
   later ``/>`` through the last ``/>`` (greedy, one line at a time).
2. ``keep_letters``   - delete every character but ASCII letters and U+0020.
3. ``collapse_spaces``- turn each run of spaces into one space (no trimming).
4. ``lowercase``      - Unicode lower-case mapping.

All of them are regular-expression and ``lower`` expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from privlake.functions.columns import as_column

# Spark's default English stop-word list (StopWordsRemover.loadDefaultStopWords
# ("english")), 181 words in the order of Spark's own word file.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# Java regex: '.' never matches a line terminator (\n, \r, U+0085, U+2028,
# U+2029), so every match starts and ends on the same line; the greedy '.*'
# runs to the last '/>' of that line.
MARKUP_PATTERN = "<.*/>"
# Java finds runs of listed characters about ten times faster than runs of all others.
LETTERS_PATTERN = "[A-Za-z ]+"
# A single space stays as it is, so only longer runs need a match.
SPACE_RUN_PATTERN = " {2,}"


TAG_PATTERN = "<[^<>]*>"


def strip_markup(text: Column | str, per_tag: bool = False) -> Column:
    """Delete, per line, everything from the first '<' to the last '/>'.

    The default is greedy, so text between two tags on a line goes too;
    ``per_tag=True`` deletes each ``<...>`` tag alone and keeps that text.
    """
    return F.regexp_replace(as_column(text), TAG_PATTERN if per_tag else MARKUP_PATTERN, "")


def keep_letters(text: Column | str) -> Column:
    """Delete every character that is not A-Z, a-z or a space."""
    return F.array_join(F.regexp_extract_all(as_column(text), F.lit(LETTERS_PATTERN), F.lit(0)), "")


def collapse_spaces(text: Column | str) -> Column:
    """Replace each run of U+0020 spaces with a single space; no trimming."""
    return F.regexp_replace(as_column(text), SPACE_RUN_PATTERN, " ")


def lowercase(text: Column | str) -> Column:
    """Unicode lower-case mapping."""
    return F.lower(as_column(text))


def clean_text(text: Column | str) -> Column:
    """strip_markup, keep_letters, collapse_spaces and lowercase, in that order."""
    return lowercase(collapse_spaces(keep_letters(strip_markup(text))))


def tokenize(cleaned: Column | str) -> Column:
    """Split cleaned text (letters and single spaces only) into its words.

    Empty pieces, from leading or trailing spaces or an empty text, are
    dropped, so a text that cleans to blank gives an empty array.
    """
    return F.filter(F.split(as_column(cleaned), " "), lambda w: w != "")


def remove_stop_words(tokens: Column | str, stop_words=ENGLISH_STOP_WORDS,
                      case_sensitive: bool = False) -> Column:
    """Drop stop words from a token array, keeping order and repeats.

    ``isin`` over a literal list becomes a hashed ``InSet`` test, so the cost
    per token does not grow with the list.
    """
    if case_sensitive:
        words = list(dict.fromkeys(stop_words))
        return F.filter(as_column(tokens), lambda w: ~w.isin(words))
    words = list(dict.fromkeys(w.lower() for w in stop_words))
    return F.filter(as_column(tokens), lambda w: ~F.lower(w).isin(words))


def content_words(text: Column | str, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Clean, tokenise and drop stop words in one expression.

    Cleaned text is lower-case, so one test per piece finds stop words and
    empty pieces."""
    return remove_stop_words(F.split(clean_text(text), " "), ("", *(w.lower() for w in stop_words)), case_sensitive=True)
