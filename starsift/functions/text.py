"""Text columns: word counts, tokens, lexicon tone, aspect mentions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.business import WS_CHARS

# Tone lexicons: twelve positive and twelve negative words.
POSITIVE_WORDS = [
    "great", "good", "love", "amazing", "best", "delicious",
    "excellent", "perfect", "friendly", "awesome", "wonderful", "fantastic",
]
NEGATIVE_WORDS = [
    "bad", "worst", "terrible", "awful", "rude", "horrible",
    "disgusting", "slow", "dirty", "never", "overpriced", "disappointing",
]

# Aspect word lists: a review mentions an aspect when it holds one of its words.
ASPECTS = {
    "food": ["food", "dish", "meal", "taste", "flavor", "menu", "portion", "delicious", "pizza", "burger", "chicken"],
    "service": ["service", "staff", "waiter", "waitress", "server", "manager", "rude", "friendly", "attentive"],
    "price": ["price", "cheap", "expensive", "value", "worth", "overpriced", "affordable", "cost"],
    "ambience": ["ambience", "atmosphere", "decor", "music", "cozy", "noisy", "clean", "seating"],
}

# A word character: letter, digit or underscore, in the Unicode sense.
WORD_CHAR = r"[\p{L}\p{N}_]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text) -> Column:
    """Pieces separated by Unicode white space; null stays null, blank text is 0."""
    return F.regexp_count(_col(text), F.lit(f"[^{WS_CHARS}]+")).cast("bigint")


def tokens(text) -> Column:
    """Runs of a-z in the lower-cased text; null text gives []."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit("[a-z]+"), 0)


def count_in(tok: Column, words: list[str]) -> Column:
    """How many tokens belong to ``words``, repeats counted."""
    vocab = F.array(*[F.lit(w) for w in words])
    return F.size(F.filter(tok, lambda t: F.array_contains(vocab, t)))


def lexicon_tone(text, pos=POSITIVE_WORDS, neg=NEGATIVE_WORDS) -> tuple[Column, Column, Column]:
    """(n_pos, n_neg, lex) with lex = (p - n) / max(p + n, 1)."""
    tok = tokens(text)
    p = count_in(tok, pos)
    n = count_in(tok, neg)
    lex = (p - n).cast("double") / F.greatest(p + n, F.lit(1))
    return p, n, lex


def lex_score(text) -> Column:
    return lexicon_tone(text)[2]


def star_tone_gap(stars, lex) -> Column:
    """|(stars - 3)/2 - lex|: how far the text tone sits from the rating."""
    return F.abs((_col(stars) - 3) / 2 - _col(lex))


def mentions(text, words: list[str]) -> Column:
    """Whole-word, case-insensitive mention of any of ``words``; null text mentions nothing."""
    alt = "|".join(words)
    pattern = rf"(?iU)(?<![\p{{L}}\p{{N}}_])(?:{alt})(?![\p{{L}}\p{{N}}_])"
    return F.coalesce(_col(text).rlike(pattern), F.lit(False))


def terms(text) -> Column:
    """Lower-cased runs of two or more word characters; null text gives []."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(WORD_CHAR + "{2,}"), 0)


def has_letter(text) -> Column:
    return F.coalesce(_col(text).rlike(r"\p{L}"), F.lit(False))


def sentiment_label(stars) -> Column:
    """0 negative (<= 2 stars), 1 neutral (3), 2 positive (otherwise)."""
    s = _col(stars)
    return F.when(s.isNull(), None).when(s <= 2, 0).when(s == 3, 1).otherwise(2).cast("int")


def lexicon_class(lex) -> Column:
    """Rule-based sentiment: 2 if lex > 1/3, 0 if lex < -1/3, else 1."""
    c = _col(lex)
    return F.when(c > 1.0 / 3, 2).when(c < -1.0 / 3, 0).otherwise(1).cast("int")


def excerpt(text, n: int = 160) -> Column:
    return F.substring(_col(text), 1, n)


