"""Measures of a text that quality rules build on, as one expression of built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.documents import WORD_PATTERN, split_words

REPEAT_WINDOW = 8

_SYMBOL = r"[#*$%&|<>]"
_CAPITAL = r"\p{Lu}"
_NON_LETTER = r"[^a-z\s\p{L}\p{M}]"
_LETTER = r"\p{L}"
# The marks that end a sentence in Latin, Chinese and Japanese, Arabic and Indic scripts, unless within a word.
_SENTENCE_END = r"[.!?。！？؟।](?![.!?\w])"


def compute_text_signals(text: Column) -> Column:
    """A struct of counts for a text that isn't null. The time is linear in its length, but for one sort.

    - ``n_words``, ``n_distinct_words``, ``n_letter_words`` that hold a letter, and ``n_echo_words``, which equal
      the one before;
    - ``word_chars``: the code points in words, among them ``n_symbols``, ``n_capitals`` and ``n_non_letters``;
    - ``n_sentences``: the marks that end one;
    - ``n_lines`` that have a word, and ``n_dup_lines``, which equal an earlier one;
    - ``n_repeat_words``: the words in any window of ``REPEAT_WINDOW`` words that the text has twice or more.
    """

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _evaluate_once(
                _build_word_windows(words), _count_repeated_words
            ),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_letter_words": F.size(F.filter(words, lambda word: word.rlike(_LETTER))),
            "n_echo_words": F.size(
                F.filter(words, lambda word, no: word == F.get(words, no - 1))
            ),
            "n_capitals": F.regexp_count(text, F.lit(_CAPITAL)),
            "n_non_letters": F.regexp_count(text, F.lit(_NON_LETTER)),
            "n_sentences": F.regexp_count(text, F.lit(_SENTENCE_END)),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in named.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        split_words(text),
        lambda words: _evaluate_once(worded_lines, lambda lines: counts(words, lines)),
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, but with the value computed once, and not again for each element that a lambda visits."""
    return F.transform(F.array(value), use)[0]


def _build_word_windows(words: Column) -> Column:
    def window(_: Column, start: Column) -> Column:
        return F.concat_ws(" ", *(words[start + step] for step in range(REPEAT_WINDOW)))

    return F.transform(
        F.array_repeat(F.lit(0), F.size(words) - REPEAT_WINDOW + 1), window
    )


def _count_repeated_words(windows: Column) -> Column:
    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, no: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, no - 1)["window"], F.get(ordered, no + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, no: F.least(
                start - F.get(starts, no - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    entries = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    words = _evaluate_once(
        _evaluate_once(F.sort_array(entries), repeated_starts), covered
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), words).otherwise(
        0
    )
