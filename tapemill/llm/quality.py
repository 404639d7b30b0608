"""Line-level quality filtering: remove lines that violate a rule and reject documents that lose too much text.

All logic uses row-level column expressions, so the job is a single scan without a shuffle.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.llm.expressions import (
    let,
    lines,
    or_empty,
    strip_whitespace,
    total,
    unnest_doc,
    words,
    nest_doc,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
MENU_SEPARATOR_PATTERN = r"[|»›•·]"
PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>~^=]{2,}"
SENTENCE_MARKS = ".!?…。！？؟।"
SENTENCE_END_PATTERN = rf"[{SENTENCE_MARKS}:][\"'”’»)\]]*\z"

# Phrases that indicate site boilerplate rather than page content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    clutter_spacing: int = 30
    """A line is flagged if it has multiple separators or punctuation runs, at least one per this many characters."""
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    """Longer lines are treated as prose even if they contain a boilerplate phrase."""
    max_lost_percent: int = 50
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule that a stripped line violates, or null. Blank lines always pass.

    * ``navigation``: short items between menu separators;
    * ``boilerplate``: a short line containing a boilerplate phrase (case-insensitive);
    * ``punctuation``: too many runs such as ``!!``, or an unterminated sentence longer than half the line.
    """
    length = F.length(line)

    def has_high_density(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern)) >= F.greatest(
            length / rules.clutter_spacing, F.lit(2)
        )

    boilerplate_pattern = "(?iu)" + (
        "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"
    )
    trailing_chars = F.length(
        F.regexp_extract(F.reverse(line), f"^[^{SENTENCE_MARKS}]*", 0)
    )
    is_unterminated = ~F.right(line, F.lit(4)).rlike(SENTENCE_END_PATTERN) & (
        trailing_chars > length / 2
    )
    return (
        F.when(has_high_density(MENU_SEPARATOR_PATTERN), "navigation")
        .when(
            (length <= rules.max_boilerplate_chars) & line.rlike(boilerplate_pattern),
            "boilerplate",
        )
        .when(
            is_unterminated | has_high_density(PUNCTUATION_RUN_PATTERN), "punctuation"
        )
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add cleaned text, quality metrics and a pass/fail flag to each document.

    Metrics on the full input text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words inside a window that occurs more than once).
    ``base_failed`` flags text that is too short or too repetitive.

    Line rule outputs: ``clean_text``, ``n_<rule>_lines`` and ``lost_share``, the fraction of line characters
    removed. ``kept`` is true unless ``base_failed`` is set or more than ``max_lost_percent`` was removed.

    A value exactly at a threshold passes. Null or empty text has all-zero metrics and is rejected. Rows are
    evaluated independently, so duplicate rows get the same result.
    """
    text = F.col("doc.text")
    metrics = F.struct(
        let(words(text), lambda all_words: _word_metrics(all_words, rules)).alias(
            "words"
        ),
        let(_classify_lines(text, rules), _line_metrics).alias("lines"),
    )
    # The generator blocks predicate pushdown, which would otherwise recompute the metrics in any filter on the result.
    docs_with_metrics = nest_doc(docs).select("doc", F.inline(F.array(metrics)))

    n_words = F.col("words.n_words")
    n_repeat_words = F.col("words.n_repeat_words")
    lost_chars = F.col("lines.lost_chars")
    all_chars = F.col("lines.all_chars")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return unnest_doc(
        docs_with_metrics,
        n_words=n_words,
        word_chars=F.col("words.word_chars"),
        n_symbols=F.regexp_count(or_empty(text), F.lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=F.col("lines.n_dup_lines"),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (100 * lost_chars <= rules.max_lost_percent * all_chars),
        **{f"n_{rule}_lines": F.col("lines")[rule] for rule in LINE_RULES},
        lost_share=lost_chars / F.greatest(all_chars, F.lit(1)),
        clean_text=F.col("lines.clean_text"),
    )


def keep_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with their original columns and cleaned ``text``."""
    assessed = assess_quality(nest_doc(docs, text=F.col("text")), rules)
    return unnest_doc(assessed.filter("kept"), text=F.col("clean_text"))


def _classify_lines(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column, content: Column) -> Column:
        return F.struct(
            line.alias("line"),
            F.length(content).alias("chars"),
            first_violated_rule(content, rules).alias("rule"),
        )

    return F.transform(
        lines(text),
        lambda line: let(
            strip_whitespace(line), lambda content: classify_line(line, content)
        ),
    )


def _line_metrics(judged: Column) -> Column:
    def count_violations(rule: str) -> Column:
        return F.size(F.filter(judged, lambda line: line["rule"] == rule)).cast("long")

    non_blank_lines = F.filter(judged, lambda line: line["chars"] > 0)["line"]
    return F.struct(
        (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        total(judged["chars"]).alias("all_chars"),
        total(F.filter(judged, lambda line: line["rule"].isNotNull())["chars"]).alias(
            "lost_chars"
        ),
        F.array_join(
            F.filter(judged, lambda line: line["rule"].isNull())["line"], "\n"
        ).alias("clean_text"),
        *(count_violations(rule).alias(rule) for rule in LINE_RULES),
    )


def _word_metrics(all_words: Column, rules: QualityRules) -> Column:
    width = rules.repeat_window
    windows = F.transform(
        F.sequence(F.lit(0), F.size(all_words) - width),
        lambda start: F.concat_ws(
            " ", *(all_words[start + offset] for offset in range(width))
        ),
    )
    n_repeat_words = F.when(
        F.size(all_words) > width,
        let(windows, lambda ngrams: _count_words_in_repeats(ngrams, width)),
    )
    return F.struct(
        F.size(all_words).cast("long").alias("n_words"),
        F.length(F.array_join(all_words, "")).cast("long").alias("word_chars"),
        F.coalesce(n_repeat_words, F.lit(0)).alias("n_repeat_words"),
    )


def _count_words_in_repeats(windows: Column, width: int) -> Column:
    """Count the words covered by duplicate windows. Return null if there are none, so most texts skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width)),
            )
        )

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        let(
            let(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        ),
    )
