"""Quality filters with cutoffs calibrated to bound the false rejection rate in every stratum.

Two base rules are fixed. Every combination of the other rules' cutoffs is a candidate, and is
tested on the labelled documents of each stratum: an exact binomial test must show that it rejects
at most a given fraction of good documents. The tests are Bonferroni-corrected over candidates and
strata, so the guarantee holds for whichever certified candidate is selected (Angelopoulos
et al., "Learn then Test", 2021). Only Spark's built-in functions are used.
"""

import functools
import math
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    min_by,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from epitide import files
from epitide.llm import binomial
from epitide.llm.columns import (
    WHITESPACE_CHARS,
    evaluate_once,
    text_or_empty,
    split_on_separators,
)
from epitide.llm.frames import MAX_BROADCAST_ROWS, row_key, staged_job

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """A threshold on the SQL expression ``signal``. ``cutoffs`` go from disabled to strictest."""

    name: str
    signal: str
    cutoffs: tuple[float, ...]

    def passes(self, cutoff: Column) -> Column:
        is_upper_bound = self.cutoffs[0] > self.cutoffs[-1]
        return (
            expr(self.signal) <= cutoff
            if is_upper_bound
            else expr(self.signal) >= cutoff
        )


QUALITY_RULES = (
    QualityRule(
        "max_symbols_per_word",
        "try_divide(n_symbols, n_words)",
        (math.inf, 1.0, 0.1, 0.02),
    ),
    QualityRule(
        "max_dup_line_share",
        "try_divide(n_dup_lines, n_lines)",
        (math.inf, 0.7, 0.5, 0.3),
    ),
    QualityRule(
        "max_repeat_share",
        "try_divide(n_repeat_words, n_words)",
        (math.inf, 0.4, 0.3, 0.2),
    ),
    QualityRule(
        "max_word_length",
        "try_divide(word_chars, n_words)",
        (math.inf, 15.0, 10.0, 8.0),
    ),
    QualityRule(
        "min_word_length", "try_divide(word_chars, n_words)", (0.0, 2.0, 3.0, 3.5)
    ),
)

_NUM_CANDIDATES = math.prod(len(rule.cutoffs) for rule in QUALITY_RULES)


@dataclass(frozen=True)
class RiskBudget:
    """The statistical guarantee that calibrated cutoffs must meet.

    Attributes:
        false_rejection: The maximum fraction of a stratum's good documents that may be rejected,
            among those that pass the base rules.
        confidence: The probability that the bound holds in all strata simultaneously, assuming
            the labelled documents are a random sample.
        min_labels: The minimum number of good labelled texts to calibrate a stratum separately.
            Smaller strata and the null stratum are pooled into one, which is reported as null.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    min_labels: int = 300

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie within (0, 1), confidence within (0.5, 1)"
            )


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute quality signals and ``base_failed``, keeping the input columns in ``row``."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    keyed_docs = docs.select(
        struct("*").alias("row"),
        row_key(),
        col(stratum).cast("string").alias("stratum"),
        text_or_empty().alias("text"),
    )
    tokenized_docs = keyed_docs.withColumns(
        {
            "words": split_on_separators(text),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    signals = tokenized_docs.select("row", "row_key", "stratum", *count_cols)
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""
    ngram_count = F.size(words) - (_REPEAT_WINDOW - 1)
    fields = [f"word{offset}" for offset in range(_REPEAT_WINDOW)]
    shifted = [
        F.slice(words, offset + 1, ngram_count).alias(name)
        for offset, name in enumerate(fields)
    ]
    ngrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), ngram_count).alias("start"))
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            return _all_of(
                sorted_ngrams[i][name] == sorted_ngrams[i - 1][name]
                for name in reversed(fields)
            )

        def get_word_positions(i: Column) -> Column:
            starts = sorted_ngrams[i - 1]["start"], sorted_ngrams[i]["start"]
            return array(
                *(
                    start + offset
                    for start in starts
                    for offset in range(_REPEAT_WINDOW)
                )
            )

        duplicate_indices = F.filter(
            sequence(lit(1), F.size(sorted_ngrams) - 1), equals_previous
        )
        return F.size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return when(ngram_count >= 2, evaluate_once(ngrams, count_covered_words)).otherwise(
        0
    )


def _all_of(conditions) -> Column:
    return functools.reduce(operator.and_, conditions)


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, budget: RiskBudget = RiskBudget()
) -> DataFrame:
    """Select each stratum's certified cutoffs that maximise bad minus good documents rejected.

    Ties go to the most lenient cutoffs. Disabling all rules rejects nothing, so that candidate
    needs no test. ``risk_bound`` is the corrected Clopper-Pearson bound on false rejection.
    """
    with staged_job(signals.sparkSession) as job:
        holdout_counts = _aggregate_holdout_counts(signals, labels, budget.min_labels)
        num_tests = _NUM_CANDIDATES * max(
            holdout_counts.select("stratum").distinct().count(), 1
        )
        alpha = (1 - budget.confidence) / num_tests

        cutoff_indices = _decode_cutoff_indices(col("candidate"))
        is_rejected = ~_all_of(
            index < col(rule.name) for rule, index in zip(QUALITY_RULES, cutoff_indices)
        )
        is_good = col("good")
        count_conditions = {
            "n_good": is_good,
            "good_rejected": is_good & is_rejected,
            "bad_rejected": ~is_good & is_rejected,
        }
        candidate_stats = (
            holdout_counts.withColumn(
                "candidate", explode(sequence(lit(0), lit(_NUM_CANDIDATES - 1)))
            )
            .groupBy("stratum", "candidate")
            .agg(
                *(
                    F.sum(col("count") * c.cast("long")).alias(n)
                    for n, c in count_conditions.items()
                )
            )
        )

        errors = col("good_rejected")
        trials = col("n_good")
        max_risk = lit(budget.false_rejection)
        p_value = when(
            errors < trials * max_risk,
            binomial.lower_tail_probability(errors, trials, max_risk),
        )
        all_rules_disabled = col("candidate") == 0
        sort_key = struct(
            errors - col("bad_rejected"), sum(cutoff_indices), "candidate"
        )
        best_candidates = (
            candidate_stats.filter(all_rules_disabled | (p_value <= alpha))
            .groupBy("stratum")
            .agg(min_by(struct("candidate", *count_conditions), sort_key).alias("best"))
            .select("stratum", "best.*")
        )
        cutoffs = (
            lit(list(r.cutoffs))[index].alias(r.name)
            for r, index in zip(QUALITY_RULES, cutoff_indices)
        )
        risk_bound = when(all_rules_disabled, 0.0).otherwise(
            binomial.clopper_pearson_upper_bound(errors, trials, alpha)
        )
        calibrated_cutoffs = best_candidates.select(
            "stratum",
            struct(*cutoffs).alias("cutoffs"),
            *count_conditions,
            risk_bound.alias("risk_bound"),
        )
        return job.keep(calibrated_cutoffs, "cutoffs")


def _decode_cutoff_indices(candidate: Column) -> list[Column]:
    """Decode a mixed-radix candidate number into one cutoff index per rule."""
    sizes = [len(rule.cutoffs) for rule in QUALITY_RULES]
    return [
        (candidate / math.prod(sizes[:i])).cast("int") % size
        for i, size in enumerate(sizes)
    ]


def _aggregate_holdout_counts(
    signals: DataFrame, labels: DataFrame, min_labels: int
) -> DataFrame:
    """Count distinct labelled texts by stratum, label and number of cutoffs passed per rule."""
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    pass_counts = [
        sum(rule.passes(lit(cutoff)).cast("int") for cutoff in rule.cutoffs).alias(
            rule.name
        )
        for rule in QUALITY_RULES
    ]
    group_cols = ["stratum", *(rule.name for rule in QUALITY_RULES)]
    grouped_counts = (
        signals.filter(~col("base_failed"))
        .select("row_key.*", "stratum", *pass_counts)
        .join(valid_labels, "doc_id")
        .groupBy(*group_cols, "text_hash")
        .agg((F.max("quality") == 1).alias("good"))
        .groupBy(*group_cols, "good")
        .count()
    )
    holdout_counts = files.materialize(grouped_counts, "holdout")
    good_counts = (
        holdout_counts.filter("good")
        .groupBy("stratum")
        .agg(F.sum("count").alias("n_good"))
    )
    effective_stratum = when(col("n_good") >= min_labels, col("stratum"))
    return (
        holdout_counts.join(good_counts, "stratum", "left")
        .withColumn("stratum", effective_stratum)
        .drop("n_good")
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    budget: RiskBudget = RiskBudget(),
) -> DataFrame:
    """Return each row's quality signals, the calibrated rules it fails, and a ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values and null ids
    are ignored. Duplicates are not independent samples, so each text counts once, as good if any
    of its labels is good. Without enough labels, only the base rules apply.

    Null and empty texts have no words and fail. Long texts are processed in full. Cutoffs are
    inclusive. There is one output row per input row, including duplicates and null ids, so empty
    input gives empty output. Other columns are ignored.
    """
    with staged_job(docs.sparkSession) as job:
        signals = files.materialize(measure(docs, stratum).drop("row"), "signals")
        evaluated = _apply(signals, calibrate_cutoffs(signals, labels, budget))
        return job.keep(evaluated.select("row_key.doc_id", "*"), "quality")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    budget: RiskBudget = RiskBudget(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns.

    The first pass calibrates the cutoffs. Rows are then evaluated as they are read, so no text is
    materialized or shuffled.
    """
    with staged_job(docs.sparkSession) as job:
        holdout = measure(_prefilter_labelled_docs(docs, labels), stratum).drop("row")
        signals = files.materialize(holdout, "signals")
        cutoffs = job.keep(calibrate_cutoffs(signals, labels, budget), "cutoffs")
    evaluated = _apply(measure(docs, stratum), cutoffs)
    # Avoid a filter: predicate pushdown would re-tokenize the text for each reference to its words.
    return evaluated.select(inline(when(col("kept"), array("row"))))


def _prefilter_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled rows, or all rows if the semi join would have to shuffle the texts."""
    if labels.count() > MAX_BROADCAST_ROWS:
        return docs
    return docs.join(broadcast(labels.select("doc_id")), "doc_id", "left_semi")


def _apply(signals: DataFrame, calibrated_cutoffs: DataFrame) -> DataFrame:
    stratum_cutoffs = calibrated_cutoffs.select("stratum", "cutoffs")
    pooled_cutoffs = (
        stratum_cutoffs.filter(col("stratum").isNull()).select("cutoffs").scalar()
    )
    with_cutoffs = signals.join(stratum_cutoffs, "stratum", "left")
    with_cutoffs = with_cutoffs.withColumn(
        "cutoffs", coalesce("cutoffs", pooled_cutoffs)
    )
    failures = (
        when(~rule.passes(col("cutoffs")[rule.name]), rule.name)
        for rule in QUALITY_RULES
    )
    failed_rules = array_compact(array(*failures)).alias("failed_rules")
    passes_all_rules = ~col("base_failed") & (F.size("failed_rules") == 0)
    return with_cutoffs.select(*signals.columns, failed_rules).withColumn(
        "kept", passes_all_rules
    )
