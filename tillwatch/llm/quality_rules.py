"""Filter out non-prose texts using threshold rules that are compiled into a single projection."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import WORD_PATTERN, let, text_or_empty, extract_words

# A word counts as repeated if it is part of an n-gram of this length that occurs more than once in the text.
REPEAT_WINDOW = 5

# The most common function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Signals available to rules, as a numerator and an optional denominator from `text_counts`.
SIGNALS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a signal. The rule is skipped for texts with fewer than `from_words` words."""

    signal: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.signal not in SIGNALS:
            raise ValueError(
                f"unknown signal {self.signal!r}: choose from {', '.join(SIGNALS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether the rule is violated. Compares decimal products, so 0/0 and ratios equal to a bound pass."""
        numerator_field, denominator_field = SIGNALS[self.signal]
        denominator = counts[denominator_field] if denominator_field else F.lit(1)
        is_violated = F.lit(False)
        if self.at_least is not None:
            is_violated |= counts[numerator_field] < denominator * Decimal(
                str(self.at_least)
            )
        if self.at_most is not None:
            is_violated |= counts[numerator_field] > denominator * Decimal(
                str(self.at_most)
            )
        return is_violated & (counts["n_words"] >= self.from_words)


# Minimum requirements for every text, regardless of type or language.
BASE_RULES = (
    QualityRule("words", at_least=10),
    QualityRule("repeated_word_share", at_most=0.2),
)

# Based on the heuristics of Rae et al. (2021). Ratios apply only to texts long enough for them to be stable.
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", at_least=3, at_most=10, from_words=50),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("stop_word_share", at_least=0.05, from_words=50),
    QualityRule("capital_share", at_most=0.3),
    QualityRule("duplicate_line_share", at_most=0.5),
    QualityRule("bullet_line_share", at_most=0.9, from_words=50),
    QualityRule("ellipsis_line_share", at_most=0.3, from_words=50),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return one row per input row: doc_id, the `text_counts` fields, failed_rules and kept.

    Each row is evaluated independently on its full text, so duplicate rows and null IDs get no special handling. A
    null text is treated as empty, with all counts 0. Extra columns are ignored.
    """
    evaluated = docs.select(
        "doc_id", F.inline(F.array(_evaluate_rules(rules, stop_words)))
    )
    return evaluated.withColumn("kept", F.size("failed_rules") == 0)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    return docs.filter(F.size(_evaluate_rules(rules, stop_words)["failed_rules"]) == 0)


def _evaluate_rules(rules: Sequence[QualityRule], stop_words: Sequence[str]) -> Column:
    def with_failed_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(rule.is_broken(counts), rule.signal) for rule in rules)
        )
        return counts.withField(
            "failed_rules", F.filter(violations.cast("array<string>"), F.isnotnull)
        )

    return let(text_counts(text_or_empty(), stop_words), with_failed_rules)


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts used by the signals. Lines split on line feeds; only those with a word count."""

    def filter_by_regex(strings: Column, pattern: str) -> Column:
        return F.filter(strings, lambda value: value.rlike(pattern))

    def build_counts(tokens: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stop_words": F.size(
                F.filter(tokens, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(filter_by_regex(lines, r"^\s*[-*•]\s")),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    lines_with_words = filter_by_regex(F.split(text, "\n"), WORD_PATTERN)
    return let(
        extract_words(text),
        lambda tokens: let(lines_with_words, lambda lines: build_counts(tokens, lines)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by any n-gram that occurs more than once, including its first occurrence."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_covered_words(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, i - 1)["window"],
                F.get(sorted_entries, i + 1)["window"],
            )

        starts = F.filter(sorted_entries, is_duplicate)["start"]
        positions = F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
            )
        )
        return F.size(F.array_distinct(positions))

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        # Most texts have no duplicate n-grams and can skip the sort.
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates, let(F.sort_array(entries), count_covered_words)
        ).otherwise(0)

    last_start = F.size(tokens) - REPEAT_WINDOW
    ngrams = F.transform(F.sequence(F.lit(0), last_start), build_ngram)
    return F.when(last_start > 0, let(ngrams, count_from_ngrams)).otherwise(0)
