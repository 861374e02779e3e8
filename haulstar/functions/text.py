"""Categorizing free-text incident and repair descriptions.

Drivers and technicians describe incidents and repairs in free text. The
dashboards group them by a short category: ``Weather-Related`` for
"Moderate incident involving weather", ``Brake`` for "Routine Brake". The
rules below are word rules written with Spark's regular-expression and
higher-order array functions, so they run inside the JVM on whole texts of
any length. Word lists are parameters, so a team can extend them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that introduce the thing an incident involved.
SAFETY_TRIGGER_WORDS = ("involving", "involve", "involves", "involved", "to", "with")
# Words that end the phrase after a trigger word.
SAFETY_PHRASE_STOP_WORDS = ("near", "at", "on", "in", "of", "for", "from", "by", "after",
                            "during", "while", "and", "but", "to", "with")
# Characters that end the phrase after a trigger word: comma, semicolon, colon,
# period and the dashes (hyphen-minus, en dash, em dash).
SAFETY_PHRASE_STOP_CHARS = ",;:.\\-–—"
# Word that never names the category of an incident.
SAFETY_GENERIC_WORD = "incident"
SAFETY_SUFFIX = "-Related"
SAFETY_NO_WORD = "Uncategorized Incident"

# Function words dropped from repair descriptions, together with "scheduled".
MAINTENANCE_DROPPED_WORDS = ("a", "an", "the", "and", "or", "of", "on", "for", "to", "in", "at",
                             "with", "after", "scheduled")
# Generic repair actions: used only when nothing more specific remains.
MAINTENANCE_GENERIC_WORDS = ("inspection", "repair", "replacement", "maintenance", "check")
MAINTENANCE_NO_WORD = "General Maintenance"

# Category of a missing text in either context.
MISSING_TEXT = "Uncategorized"

WORD = "[a-z]+"


def _alternation(words: Sequence[str]) -> str:
    # Longest first, so "involving" is tried before "involve".
    return "|".join(sorted(words, key=len, reverse=True))


def _whole_word(words: Sequence[str]) -> str:
    return f"(?<![a-z])(?:{_alternation(words)})(?![a-z])"


def capitalized(word: Column) -> Column:
    return F.concat(F.upper(F.substring(word, 1, 1)), F.substring(word, 2, 1 << 30))


def last_word(words: Column) -> Column:
    return F.when(F.size(words) > 0, F.element_at(words, -1))


def safety_category(text: Column,
                    triggers: Sequence[str] = SAFETY_TRIGGER_WORDS,
                    stop_words: Sequence[str] = SAFETY_PHRASE_STOP_WORDS,
                    stop_chars: str = SAFETY_PHRASE_STOP_CHARS,
                    generic_word: str = SAFETY_GENERIC_WORD) -> Column:
    """``<Thing>-Related`` category of an incident description.

    Words are runs of the letters a-z in the lower-cased text. The phrase
    after the first trigger word that has words after it runs to the first
    stop character or stop word; its last word names the category. Without
    such a phrase, the last word other than ``incident`` does. A text with
    no usable word is ``Uncategorized Incident``; a missing text is
    ``Uncategorized``.
    """
    lowered = F.lower(text)
    # Everything after the first trigger word that is followed by a letter.
    after_trigger = F.regexp_extract(
        lowered, f"(?s)^.*?{_whole_word(triggers)}(?=.*[a-z])(.*)$", 1)
    has_trigger = lowered.rlike(f"(?s){_whole_word(triggers)}.*[a-z]")
    up_to_char = F.regexp_extract(after_trigger, f"(?s)^([^{stop_chars}]*)", 1)
    phrase = F.regexp_replace(up_to_char, f"(?s){_whole_word(stop_words)}.*$", "")
    phrase_word = last_word(F.regexp_extract_all(phrase, F.lit(WORD), 0))
    fallback_word = last_word(F.filter(F.regexp_extract_all(lowered, F.lit(WORD), 0),
                                   lambda w: w != F.lit(generic_word)))
    word = F.coalesce(F.when(has_trigger, phrase_word), fallback_word)
    return (F.when(text.isNull(), F.lit(MISSING_TEXT))
            .when(word.isNull(), F.lit(SAFETY_NO_WORD))
            .otherwise(F.concat(capitalized(word), F.lit(SAFETY_SUFFIX))))


def maintenance_category(text: Column,
                         dropped_words: Sequence[str] = MAINTENANCE_DROPPED_WORDS,
                         generic_words: Sequence[str] = MAINTENANCE_GENERIC_WORDS) -> Column:
    """Category of a repair description, such as ``Brake`` or ``Emergency``.

    The last word that is neither a dropped function word nor a generic
    action names the category; if only generic actions remain, the last of
    them does; with no word at all the category is ``General Maintenance``.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
    dropped = F.array(*[F.lit(w) for w in dropped_words])
    generic = F.array(*[F.lit(w) for w in generic_words])
    kept = F.filter(words, lambda w: ~F.array_contains(dropped, w))
    specific = F.filter(kept, lambda w: ~F.array_contains(generic, w))
    word = F.coalesce(last_word(specific), last_word(kept))
    return (F.when(text.isNull(), F.lit(MISSING_TEXT))
            .when(word.isNull(), F.lit(MAINTENANCE_NO_WORD))
            .otherwise(capitalized(word)))


def categorize(text: Column, context: str) -> Column:
    """Category of ``text`` in ``context`` ``safety`` or ``maintenance``.

    An unknown context gives ``Uncategorized`` for every row.
    """
    if context == "safety":
        return safety_category(text)
    if context == "maintenance":
        return maintenance_category(text)
    return F.lit(MISSING_TEXT)
