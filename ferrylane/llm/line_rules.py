"""Line-level quality filtering: drop failing lines and reject documents that lose too much text.

Uses only built-in row-level expressions, so it needs no Python UDFs or shuffles.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ferrylane.llm.corpus import text_or_empty
from ferrylane.operators.frames import alias_columns

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
MENU_SEPARATORS = "|»›·•"
SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？؟।]"""
REPEATED_MARKS = r"[!?]{2,}"

# Common link and button labels, and site-wide boilerplate phrases.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "share",
    "about us",
    "contact us",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
RULES = ("boilerplate", "navigation", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Line quality rules and the maximum fraction of text that may be removed from a document.

    * boilerplate: the line has at most ``short_line`` characters and contains one of
      ``boilerplate_phrases``.
    * navigation: the line matches one of ``navigation_labels`` or is a delimited list of links.
    * punctuation: the line has no sentence terminator, or too many symbols or runs like ``!!``.

    Separators, symbols and runs trigger a rule when they occur at least twice in the line and at
    least ``marks_per_word`` times per word.
    """

    max_loss: float = 0.5
    marks_per_word: float = 0.25
    short_line: int = 200
    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES

    def failure(self, line: Column) -> Column:
        """Return the first rule the line fails, or null if it passes. Blank lines always pass."""
        word_count = _count_occurrences(line, " ") + 1
        mark_threshold = greatest(word_count * self.marks_per_word, lit(2))
        is_short = length(line) <= self.short_line
        label_pattern = (
            rf"(?iU)^\W*+(?:{_alternation_pattern(self.navigation_labels)})\W*+$"
        )
        has_excess_marks = (_count_occurrences(line, SYMBOLS) >= mark_threshold) | (
            regexp_count(line, lit(REPEATED_MARKS)) >= mark_threshold
        )
        return (
            when(~_has_word(line), None)
            .when(
                is_short
                & line.rlike(f"(?iu){_alternation_pattern(self.boilerplate_phrases)}"),
                "boilerplate",
            )
            .when(is_short & line.rlike(label_pattern), "navigation")
            .when(
                _count_occurrences(line, MENU_SEPARATORS) >= mark_threshold,
                "navigation",
            )
            .when(~line.rlike(SENTENCE_END) | has_excess_marks, "punctuation")
        )


def clean_lines(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id``, metrics of the original text, filter flags and ``clean_text`` per row.

    ``n_words`` counts words split on ASCII whitespace, ``word_chars`` their code points,
    ``n_symbols`` occurrences of `SYMBOLS`, ``n_dup_lines`` non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` words covered by a repeated trigram.

    ``base_failed`` flags texts below ``min_words`` or above ``max_repeat_percent``. Other texts are
    ``kept`` unless ``lost_share``, the fraction of characters in failed lines, exceeds
    ``rules.max_loss``. ``n_<rule>_lines`` counts the lines removed by each rule. All metrics,
    including ``lost_share``, are zero for null and empty texts.
    """
    text = text_or_empty()
    words = array_remove(split(_normalize_whitespace(text), " "), "")
    parsed_docs = _with_columns_no_inline(
        docs, text=text, lines=split(text, "\n"), words=words
    )
    line_results = transform(
        "lines",
        lambda line: struct(line.alias("line"), rules.failure(line).alias("failure")),
    )
    parsed_docs = _with_columns_no_inline(
        parsed_docs,
        "text",
        "lines",
        "words",
        judged=line_results,
        keys=_window_keys(col("words")),
    )
    candidates = _find_colliding_windows(col("words"), col("keys"))
    parsed_docs = _with_columns_no_inline(
        parsed_docs, "text", "lines", "words", "judged", windows=candidates
    )

    non_blank_lines = F.filter("lines", _has_word)
    failed = F.filter("judged", lambda entry: entry["failure"].isNotNull())
    passed = F.filter("judged", lambda entry: entry["failure"].isNull())
    counts = {
        "n_words": size("words"),
        "word_chars": _total_length(col("words")),
        "n_symbols": _count_occurrences(col("text"), SYMBOLS),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    doc_metrics = _with_columns_no_inline(
        parsed_docs,
        **{name: count.cast("bigint") for name, count in counts.items()},
        lost_share=_total_length(failed["line"])
        / greatest(_total_length(col("lines")), lit(1)),
        **{f"n_{rule}_lines": _count(failed["failure"], rule) for rule in RULES},
        clean_text=array_join(passed["line"], "\n"),
    )
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    return doc_metrics.select(
        "doc_id",
        *counts,
        base_failed.alias("base_failed"),
        (~base_failed & (col("lost_share") <= rules.max_loss)).alias("kept"),
        "lost_share",
        *(f"n_{rule}_lines" for rule in RULES),
        "clean_text",
    )


def _with_columns_no_inline(
    rows: DataFrame, *passthrough_cols: str, **columns: Column
) -> DataFrame:
    """Compute columns inside a generator to prevent the optimizer from inlining them.

    An array expression inlined into a lambda would be re-evaluated for each of its elements.
    """
    return rows.select(
        "doc_id", *passthrough_cols, inline(array(struct(*alias_columns(columns))))
    )


def _window_keys(words: Column) -> Column:
    """Return sorted trigram keys, with the hash in the high 32 bits and position in the low 32."""
    positions = F.slice(
        sequence(lit(0), size(words)), 1, greatest(size(words) - 2, lit(0))
    )

    def encode_key(position: Column) -> Column:
        return (
            shiftleft(F.hash(*_trigram_at(words, position)).cast("bigint"), 32)
            + position
        )

    return sort_array(transform(positions, encode_key))


def _find_colliding_windows(words: Column, keys: Column) -> Column:
    """Return the sorted (text, position) structs of trigrams that share a hash with another."""

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *_trigram_at(words, position)).alias("words"),
            position.alias("at"),
        )

    return sort_array(
        transform(
            _filter_adjacent_duplicates(keys, lambda key: shiftright(key, 32)),
            decode_key,
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    positions = _filter_adjacent_duplicates(windows, lambda window: window["words"])[
        "at"
    ]
    covered_positions = flatten(
        transform(positions, lambda pos: array(pos, pos + 1, pos + 2))
    )
    return size(array_distinct(covered_positions))


def _filter_adjacent_duplicates(
    sorted_array: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""
    return F.filter(
        sorted_array,
        lambda element, index: (
            key_func(element) == key_func(get(sorted_array, index - 1))
        )
        | (key_func(element) == key_func(get(sorted_array, index + 1))),
    )


def _trigram_at(words: Column, position: Column) -> list[Column]:
    return [get(words, position), get(words, position + 1), get(words, position + 2)]


def _normalize_whitespace(text: Column) -> Column:
    for character in "\t\n\v\f\r":
        text = replace(text, lit(character), lit(" "))
    return text


def _count_occurrences(text: Column, characters: str) -> Column:
    return regexp_count(text, lit(f"[{re.escape(characters)}]"))


def _total_length(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _count(values: Column, value: str) -> Column:
    return size(F.filter(values, lambda element: element == value))


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITE_SPACE}]")


def _alternation_pattern(phrases: Sequence[str]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"
