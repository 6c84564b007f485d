"""Quality filtering: threshold rules compiled into a single projection of built-in functions.

The signals follow the heuristics of Rae et al., "Scaling Language Models" (2021), appendix A.
No shuffle is needed, and apart from one sort, the cost per text is linear in its length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from saverscope.llm.columns import (
    WORD_PATTERN,
    index_range,
    let,
    text_or_empty,
    with_struct_fields,
    split_words,
)

# The most common function words in each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it not of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a signal, enforced for texts with at least `from_words` words."""

    name: str
    signal: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, signals: Column) -> Column:
        value = signals[self.signal]
        out_of_range = (value < lit(self.least)) | (value > lit(self.most))
        return out_of_range & (signals["n_words"] >= self.from_words)


BASE_RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_phrases", "repeat_word_ratio", most=0.2),
)

DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", least=2, most=15),
    QualityRule("many_symbols", "symbol_ratio", most=0.1),
    QualityRule("many_exclamations", "exclamation_ratio", most=0.3),
    QualityRule("stuttering", "stutter_ratio", most=0.3),
    QualityRule("few_stop_words", "stop_word_ratio", least=0.02, from_words=50),
    QualityRule("repeated_lines", "dup_line_char_ratio", most=0.3),
    QualityRule("mostly_bullets", "bullet_line_ratio", most=0.9),
    QualityRule("many_cut_lines", "ellipsis_line_ratio", most=0.5, from_words=50),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add the quality signals, `failed_rules` (the names of violated rules) and a `kept` flag.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines
    that contain a word and duplicate an earlier line) and `n_repeat_words` (words in a 5-gram that
    occurs more than once in the text). Ratios are relative to the word, line or character count.

    Null or empty text yields zero counts and null ratios, and a null ratio never fails a rule. The
    stop-word ratio is also null unless the row's `lang` is in `stop_words`. Rows are evaluated
    independently, so duplicates get the same result. Existing columns with the same names are
    overwritten.
    """
    return with_struct_fields(docs, _build_quality_result(docs, rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with the input columns unchanged."""
    return docs.filter(_build_quality_result(docs, rules, stop_words)["kept"])


def _build_quality_result(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: Mapping[str, str]
) -> Column:
    text = text_or_empty()
    parts = struct(
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    has_stop_words = (
        col("lang").isin(*stop_words) if "lang" in docs.columns else lit(False)
    )
    counts = let(
        parts,
        lambda p: _compute_counts(
            text, p["words"], p["lines"], stop_words, has_stop_words
        ),
    )

    def apply_rules(signals: Column) -> Column:
        violations = [when(rule.is_broken(signals), rule.name) for rule in rules]
        failed = array_compact(array(*violations).cast("array<string>"))
        return signals.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return let(let(counts, _compute_signals), apply_rules)


def _compute_counts(
    text: Column,
    words: Column,
    lines: Column,
    stop_words: Mapping[str, str],
    has_stop_words: Column,
) -> Column:
    # Texts can mix languages, so match the stop words of every language. Adding capitalised
    # variants is much cheaper than lowercasing the text.
    all_stop_words = " ".join(stop_words.values()).split()
    variants = sorted({*all_stop_words, *map(str.capitalize, all_stop_words)})

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        return rtrim(line).endswith("...") | rtrim(line).endswith("…")

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
        "n_stop_words": when(
            has_stop_words, size(F.filter(words, lambda w: w.isin(variants)))
        ),
        "n_stutters": size(F.filter(words, lambda w, i: w == get(words, i - 1))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "line_chars": length(concat_ws("", lines)),
        "first_line_chars": length(concat_ws("", array_distinct(lines))),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _compute_signals(counts: Column) -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(counts[numerator], counts[denominator])

    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    dup_line_chars = counts["line_chars"] - counts["first_line_chars"]
    return struct(
        *(counts[name].alias(name) for name in count_fields),
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_symbols", "n_words").alias("symbol_ratio"),
        ratio("n_exclamations", "n_words").alias("exclamation_ratio"),
        ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_stutters", "n_words").alias("stutter_ratio"),
        ratio("n_repeat_words", "n_words").alias("repeat_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        try_divide(dup_line_chars, counts["line_chars"]).alias("dup_line_char_ratio"),
        ratio("n_bullet_lines", "n_lines").alias("bullet_line_ratio"),
        ratio("n_ellipsis_lines", "n_lines").alias("ellipsis_line_ratio"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. A hash check skips the sort when none repeats."""
    starts = index_range(size(words) - (_REPEAT_WINDOW - 1))

    def ngram_at(values: Column, start: Column) -> list[Column]:
        return [values[start + offset] for offset in range(_REPEAT_WINDOW)]

    ngram_hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda word_hashes: transform(
            starts, lambda start: xxhash64(*ngram_at(word_hashes, start))
        ),
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *ngram_at(words, start)).alias("phrase"),
            start.alias("start"),
        ),
    )
    n_covered = let(
        let(sort_array(ngrams), _find_repeated_window_starts), _count_covered_words
    )
    return when(size(array_distinct(ngram_hashes)) < size(starts), n_covered).otherwise(
        0
    )


def _find_repeated_window_starts(sorted_ngrams: Column) -> Column:
    def equals_neighbour(ngram: Column, i: Column) -> Column:
        prev_ngram = get(sorted_ngrams, i - 1)
        next_ngram = get(sorted_ngrams, i + 1)
        return (ngram["phrase"] == prev_ngram["phrase"]) | (
            ngram["phrase"] == next_ngram["phrase"]
        )

    return sort_array(F.filter(sorted_ngrams, equals_neighbour)["start"])


def _count_covered_words(starts: Column) -> Column:
    newly_covered = transform(
        starts,
        lambda start, i: F.least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
    )
    return aggregate(newly_covered, lit(0), lambda total, count: total + count)
