"""High-confidence patterns, candidate span extraction and labeling functions for PII detection."""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from epitide.llm.columns import evaluate_once, prefix_scan

_CONTEXT_CHARS = 32

# Gazetteers: common given names, street types, and words that suggest a phrase is not PII.
_GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Hans James Jane Jean Jennifer Jessica John Jose Joseph Juan Julia
    Karen Klaus Laura Linda Luis Maria Marie Mary Michael Mohammed Olivia Patricia Paul Peter Pierre
    Priya Richard Robert Sarah Sofia Sophie Stefan Susan Thomas Wei William
"""
_STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
_COMMON_WORDS = """
    all and commons das der die el false for general la le les licence license los none null of
    placeholder public redacted rights that the this true with
"""

# Context words that suggest the following number or token is not PII.
_NON_PII_CUES = (
    "build checksum commit digest hash invoice isbn order release revision sku version"
)


def _build_keyword_pattern(words: str) -> str:
    return rf"\b(?:{'|'.join(words.split())})\b"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(16, 19), passes_luhn).otherwise(
        False
    )


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


def _regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Attributes:
        proposal: A permissive, linear-time regex that finds candidate spans.
        well_formed: An optional strict validator for the span's format.
        known_terms: An optional regex of gazetteer entries that suggest the span is PII.
        cues: Context words that often appear shortly before the span.
    """

    name: str
    proposal: str
    well_formed: Callable[[Column], Column] | None
    known_terms: str | None
    cues: str


_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,24}+"
_NAME_CUES = (
    "Author Contact Dear Dr Frau Herr Mme Mr Mrs Ms Name Patient Prof Signed Sr Sra"
)

# Secrets have no length limit, so a token must not be rescanned from each of its hyphens. A
# standalone key starts at the beginning of a token. An embedded key follows another span or a
# non-ASCII letter, or starts with uppercase letters; it consumes the rest of the word so that the
# match cannot fail after a long scan.
_SECRET_KEY_PATTERN = r"(?<![\w-])(?=[A-Za-z_-]*+\d|[A-Z]{16})[\w-]{16,}+"
_EMBEDDED_KEY_PATTERN = r"(?<=[_-])(?:(?<=\G.|[^\w-].)(?=[A-Za-z_-]*+\d)|(?=[A-Z]{16}))[\w-]{16,}+[\p{L}\d]*+"
_ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[=:]["' ]|=|[=:] ["'])(?=[A-Za-z]*+[\d!#$%&*@])[^\s"']{6,}+"""
)

# When candidates overlap, the leftmost match takes precedence, then the first type listed.
PII_TYPES = (
    PiiType(
        "email",
        r"[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}+",
        lambda value: lit(True),
        r"@(?:gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\.",
        "contact email mail mailto write",
    ),
    PiiType(
        "ip", r"\d{1,3}+(?:\.\d{1,3}+){3}", _is_ip, None, "address client host ip login"
    ),
    PiiType(
        "card",
        r"\d(?:[ -]?\d){15,18}+",
        _is_card,
        "^(?:4|5[1-5]|6011|62|65)",
        "card credit debit mastercard visa",
    ),
    PiiType(
        "phone",
        r"\+\d[ ().\d-]{5,24}\d",
        lambda value: length(_extract_digits(value)).between(8, 15),
        r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
        "call fax mobile phone tel telephone",
    ),
    PiiType(
        "spelled_email",
        r"[\w.]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}+){1,8}+",
        _regex_matcher(r"\W[a-z]{2,4}$"),
        _build_keyword_pattern("gmail gmx hotmail icloud outlook proton yahoo"),
        "contact email mail write",
    ),
    PiiType(
        "local_phone",
        r"\(?\d{3,4}+\)?[ .-]\d{3,4}+[ .-]\d{4}",
        _regex_matcher(r"^(?:\([2-9]\d\d\) |[2-9]\d\d-)[2-9]\d\d-"),
        None,
        "call fax mobile phone tel telephone",
    ),
    PiiType(
        "national_id",
        r"\d{3}-\d\d-\d{4}",
        _regex_matcher(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        None,
        "security ssn taxpayer",
    ),
    PiiType(
        "birth_date",
        r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}",
        None,
        None,
        "birth born dob",
    ),
    PiiType(
        "address",
        rf"\d{{1,5}}+(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        None,
        _build_keyword_pattern(_STREET_TYPES),
        "address deliver lives resides ship",
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
        _is_iban,
        "^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL|PL)",
        "account bank iban transfer",
    ),
    PiiType(
        "secret",
        f"{_SECRET_KEY_PATTERN}|{_EMBEDDED_KEY_PATTERN}|{_ASSIGNED_VALUE_PATTERN}",
        _regex_matcher(r"^(?:[A-Z\d]{20}|[a-f\d]{16,}|[a-z]{2,4}[_-][\w-]{20,})$"),
        "^(?:AIza|AKIA|ASIA|gh[opsu]_|sk[_-]|xox[abp]-)",
        "apikey bearer credential key passwd password pwd secret token",
    ),
    PiiType(
        "name",
        rf"(?=\p{{Lu}})(?!{_build_keyword_pattern(_NAME_CUES)}){_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}",
        None,
        f"^{_build_keyword_pattern(_GIVEN_NAMES)}",
        _NAME_CUES,
    ),
)

# Well-formed matches of these patterns count as PII without voting. The lookbehinds and possessive
# quantifiers do not affect the matches; they avoid quadratic time and stack overflow on long runs.
HIGH_CONFIDENCE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Every high-confidence match of these types contains this character, which makes a cheap prefilter.
_REQUIRED_CHARS = {"email": "@", "phone": "+"}

# Most prose words are lowercase letters followed by a comma, a non-ASCII letter or whitespace. No
# candidate starts that way unless "(at)" or "[at]" follows, so one lookahead skips such words
# without trying each type's pattern.
_PLAIN_WORD_PATTERN = r"[a-z]*+(?:\.?\s[^\[(]|[,\p{Ll}\p{Lo}])"
_CANDIDATE_PATTERN = "|".join(kind.proposal for kind in PII_TYPES)
_PROPOSALS = (
    rf"(?<![\p{{L}}\d])(?!{_PLAIN_WORD_PATTERN})(?:{_CANDIDATE_PATTERN})(?![\p{{L}}\d])"
)


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that labels a span with its ``vote`` (1 for PII, -1 for not PII) or abstains."""

    name: str
    vote: int
    fires: Callable[[PiiType, Column], Column | None]


def _is_preceded_by_cue(cues: str, span: Column) -> Column:
    return translate(span["before"], "_", " ").rlike(
        rf"(?i){_build_keyword_pattern(cues)}(?:\W+\w+)?\W*$"
    )


def _is_placeholder(span: Column) -> Column:
    """Check whether the span's value is masked or a placeholder, such as 000-000-0000."""
    return span["value"].rlike(r"(\w)(?:\W?\1){5}|\W{3}")


LABELING_FUNCTIONS = (
    LabelingFunction(
        "regex_format", 1, lambda k, s: k.well_formed and k.well_formed(s["value"])
    ),
    LabelingFunction("regex_filler", -1, lambda _, s: _is_placeholder(s)),
    LabelingFunction(
        "gazetteer_term",
        1,
        lambda k, s: k.known_terms and s["value"].rlike(k.known_terms),
    ),
    LabelingFunction(
        "gazetteer_common",
        -1,
        lambda _, s: s["value"].rlike(f"(?i){_build_keyword_pattern(_COMMON_WORDS)}"),
    ),
    LabelingFunction(
        "context_cue",
        1,
        lambda k, s: _is_preceded_by_cue(k.cues, s) & ~_is_placeholder(s),
    ),
    LabelingFunction(
        "context_decoy", -1, lambda _, s: _is_preceded_by_cue(_NON_PII_CUES, s)
    ),
)
FORMAT_LF_INDEX = [lf.name for lf in LABELING_FUNCTIONS].index("regex_format")

# Binary classifier features used alongside the votes, each a (span field, regex) pair.
SPAN_FEATURES = {
    "has_digit": ("value", r"\d"),
    "has_capital": ("value", r"\p{Lu}"),
    "has_space": ("value", " "),
    "is_long": ("value", ".{16}"),
    "is_assigned": ("before", r"""[=:] ?["']?$"""),
    "opens_sentence": ("before", r"(?:^|[.!?]\s|\n)\z"),
}


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start``, ``end`` and preceding context (``before``).

    Offsets are in code points, computed as cumulative sums of the match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, operator.add),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = evaluate_once(
            split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(array())

    return evaluate_once(
        regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty
    )


def find_high_confidence_matches(text: Column, kind: PiiType) -> Column:
    """Run ``find_regex_matches`` with a type's high-confidence pattern and keep valid matches."""
    if kind.name in _REQUIRED_CHARS:
        text = when(text.contains(_REQUIRED_CHARS[kind.name]), text).otherwise("")
    matches = find_regex_matches(text, HIGH_CONFIDENCE_PATTERNS[kind.name])
    return F.filter(matches, lambda match: kind.well_formed(match["value"]))


def candidates(text: Column) -> Column:
    """Return candidate spans with ``kind``, offsets, votes (``fired``) and features (``traits``)."""

    def apply_labeling_functions(kind: PiiType, span: Column) -> Column:
        fired = (lf.fires(kind, span) for lf in LABELING_FUNCTIONS)
        return struct(
            lit(kind.name).alias("kind"),
            array(*(lit(False) if flag is None else flag for flag in fired)).alias(
                "fired"
            ),
        )

    def build_candidate(span: Column) -> Column:
        votes_by_type = (
            when(_matches_pii_type(kind, span), apply_labeling_functions(kind, span))
            for kind in PII_TYPES
        )
        features = array(
            *(span[field].rlike(pattern) for field, pattern in SPAN_FEATURES.values())
        )
        fallback = apply_labeling_functions(
            next(kind for kind in PII_TYPES if kind.name == "secret"), span
        )
        return evaluate_once(
            coalesce(*votes_by_type, fallback),
            lambda votes: struct(
                votes["kind"].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                votes["fired"].alias("fired"),
                features.alias("traits"),
            ),
        )

    return transform(find_regex_matches(text, _PROPOSALS), build_candidate)


def _matches_pii_type(kind: PiiType, span: Column) -> Column:
    """Check whether the span's value fully matches the type's candidate pattern.

    Only secrets detected from their preceding context match no type in isolation.
    """
    return span["value"].rlike(rf"^(?:{kind.proposal})\z")
