"""PII detection and redaction using weak supervision, with no hand-labelled spans.

Regex, gazetteer and context labeling functions vote on candidate spans. Spark counts how often
each combination of votes occurs in the corpus. A label model fitted to those counts by
expectation-maximisation estimates each function's reliability, and its posteriors train the span
classifier. All text processing uses only Spark's built-in functions, and no text is shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from epitide.files import materialize
from epitide.llm.columns import (
    evaluate_once,
    find_span_gaps,
    prefix_scan,
    text_or_empty,
)
from epitide.llm.pii_labelers import (
    HIGH_CONFIDENCE_PATTERNS,
    FORMAT_LF_INDEX,
    PII_TYPES,
    LABELING_FUNCTIONS,
    SPAN_FEATURES,
    PiiType,
    candidates,
    find_high_confidence_matches,
)
from epitide.llm.weak_supervision import fit_label_model, fit_logistic

_BLOCK_CHARS = 1024


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model with ``weights`` keyed by PII type, labeling function and feature name."""

    weights: Mapping[str, float]
    reliabilities: Mapping[str, float]

    def probability(self, span: Column) -> Column:
        log_odds = coalesce(
            *(when(span["kind"] == k.name, self.weights[k.name]) for k in PII_TYPES)
        )
        names_by_field = {
            "fired": [lf.name for lf in LABELING_FUNCTIONS],
            "traits": SPAN_FEATURES,
        }
        for field, names in names_by_field.items():
            for index, name in enumerate(names):
                log_odds += span[field][index].cast("int") * self.weights[name]
        return 1 / (1 + exp(-log_odds))


def train_span_classifier(
    docs: DataFrame, candidate_spans: Column | None = None
) -> SpanClassifier:
    """Fit the label model and the classifier on all candidate spans in a corpus.

    The collected counts have at most one row per combination of PII type, votes and features,
    under 50,000 regardless of corpus size. With no candidate spans, the classifier accepts nothing.
    Pass precomputed ``candidates`` as ``candidate_spans`` to avoid scanning the texts again.
    """
    spans = docs.select(
        inline(
            candidates(text_or_empty()) if candidate_spans is None else candidate_spans
        )
    )
    count_rows = sorted(spans.groupBy("kind", "fired", "traits").count().collect())

    def to_matrix(field: str, width: int) -> np.ndarray:
        return np.array([row[field] for row in count_rows], bool).reshape(
            len(count_rows), width
        )

    kind_names = [kind.name for kind in PII_TYPES]
    lf_names = [lf.name for lf in LABELING_FUNCTIONS]
    kind_one_hot = np.eye(len(PII_TYPES))[
        [kind_names.index(row["kind"]) for row in count_rows]
    ]
    fired = to_matrix("fired", len(LABELING_FUNCTIONS))
    counts = np.array([row["count"] for row in count_rows])
    label_model = fit_label_model(
        kind_one_hot, fired, np.array([lf.vote for lf in LABELING_FUNCTIONS]), counts
    )
    features = np.hstack([kind_one_hot, fired, to_matrix("traits", len(SPAN_FEATURES))])
    weights = fit_logistic(features, label_model.posteriors, counts)
    return SpanClassifier(
        dict(zip([*kind_names, *lf_names, *SPAN_FEATURES], weights.tolist())),
        dict(zip(lf_names, label_model.reliabilities.tolist())),
    )


def _build_span_struct(
    kind: Column, offsets: Column, probability: Column | None = None
) -> Column:
    return struct(
        offsets["start"].alias("start"),
        offsets["end"].alias("end"),
        kind.alias("kind"),
        lit(probability is None).alias("is_certain"),
        (lit(1.0) if probability is None else probability).alias("probability"),
    )


def find_pattern_spans(text: Column) -> Column:
    """Return spans for valid matches of the high-confidence email, IP, card and phone patterns."""

    def find_spans_of_type(kind: PiiType) -> Column:
        matches = find_high_confidence_matches(text, kind)
        return transform(
            matches, lambda match: _build_span_struct(lit(kind.name), match)
        )

    return concat(
        *(
            find_spans_of_type(kind)
            for kind in PII_TYPES
            if kind.name in HIGH_CONFIDENCE_PATTERNS
        )
    )


def find_pii_spans(
    pattern_spans: Column,
    candidate_spans: Column,
    classifier: SpanClassifier,
    threshold: float = 0.5,
) -> Column:
    """Return a text's PII spans, ordered by type and then start, with offsets in code points.

    Combines the output of ``find_pattern_spans`` with the ``candidates`` whose probability exceeds
    ``threshold``. Candidates of a type with a high-confidence pattern are only added if they are
    well formed and the pattern missed them, such as a card number right after a phone number.
    """

    def is_accepted(span: Column) -> Column:
        is_eligible = (
            ~span["kind"].isin(*HIGH_CONFIDENCE_PATTERNS)
            | span["fired"][FORMAT_LF_INDEX]
        )
        return is_eligible & (classifier.probability(span) > threshold)

    def select_spans_of_type(kind: PiiType, spans: Column) -> Column:
        type_spans = F.filter(spans, lambda span: span["kind"] == kind.name)
        if kind.name not in HIGH_CONFIDENCE_PATTERNS:
            return type_spans
        return evaluate_once(sort_array(type_spans), _drop_overlapping_predictions)

    accepted_spans = transform(
        F.filter(candidate_spans, is_accepted),
        lambda span: _build_span_struct(
            span["kind"], span, classifier.probability(span)
        ),
    )
    all_spans = concat(pattern_spans, accepted_spans)
    return evaluate_once(
        all_spans,
        lambda spans: concat(
            *(select_spans_of_type(kind, spans) for kind in PII_TYPES)
        ),
    )


def _drop_overlapping_predictions(ordered: Column) -> Column:
    """Keep high-confidence spans and spans that overlap no other. Input must be sorted by start."""

    def filter_spans(running_max_end: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            overlaps_earlier = get(running_max_end, i - 1) > span["start"]
            overlaps_next = get(ordered, i + 1)["start"] < span["end"]
            return span["is_certain"] | ~(overlaps_earlier | overlaps_next).eqNullSafe(
                True
            )

        return F.filter(ordered, should_keep)

    return evaluate_once(prefix_scan(ordered["end"], greatest), filter_spans)


def find_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, training on ``docs`` if given no classifier.

    Null and empty texts have no spans, and long texts are scanned in full. Spans of different types
    may overlap. There is one output row per input row, including duplicates and null ids, so empty
    input gives empty output. Other columns are ignored.

    Each text is scanned once. For training, span offsets and votes are materialized to a scratch
    table that contains no document text.
    """
    text = text_or_empty()
    pattern_spans = col("certain")
    candidate_spans = col("proposed")
    spans_df = docs.select(
        "doc_id",
        find_pattern_spans(text).alias("certain"),
        candidates(text).alias("proposed"),
    )
    if classifier is None:
        spans_df = materialize(spans_df, "spans")
        classifier = train_span_classifier(spans_df, candidate_spans)
    return spans_df.select(
        "doc_id",
        find_pii_spans(pattern_spans, candidate_spans, classifier).alias("spans"),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a type tag such as ``[EMAIL]``. Overlapping spans share one tag."""

    def extract_gap_text(blocks: Column, gap: Column) -> Column:
        """Read a gap from only the blocks it covers, because seeking in UTF-8 takes linear time."""
        first, last = (
            (gap[field] / _BLOCK_CHARS).cast("int") for field in ("start", "end")
        )
        block_text = array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return substring(
            block_text, gap["start"] % _BLOCK_CHARS + 1, gap["end"] - gap["start"]
        )

    def build_masked_text(ordered: Column, blocks: Column) -> Column:
        def build_segment(gap: Column, span: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                gap["start"] <= gap["end"],
                concat_ws("", extract_gap_text(blocks, gap), tag),
            )

        return array_join(
            zip_with(find_span_gaps(ordered, F.length(text)), ordered, build_segment),
            "",
        )

    def mask_if_needed(ordered: Column) -> Column:
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
        masked_text = evaluate_once(
            blocks, lambda text_blocks: build_masked_text(ordered, text_blocks)
        )
        return when(size(ordered) > 0, masked_text).otherwise(text)

    return evaluate_once(sort_array(spans), mask_if_needed)


def redact_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Mask the spans that ``find_pii`` detects in ``text``, preserving all rows and columns.

    Null text stays null. ``n_chars``, if present, is recomputed for rows whose text changes.
    """
    classifier = classifier or train_span_classifier(docs)
    text = text_or_empty()
    masked_text = mask_spans(
        col("text"),
        find_pii_spans(find_pattern_spans(text), candidates(text), classifier),
    )
    masked_df = docs.select(struct("*").alias("row"), masked_text.alias("masked"))
    row = col("row").withField("text", col("masked"))
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        is_changed = col("masked") != col("row.text")
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    return masked_df.select(row.alias("row")).select("row.*")
