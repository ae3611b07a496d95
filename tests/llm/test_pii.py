"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from epitide.llm import pii, pii_labelers, queries
from epitide.llm.pii_labelers import candidates
from epitide.llm.weak_supervision import fit_label_model, fit_logistic
from tests.llm.corpus import documents, sorted_rows, generate_text, read_texts


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


SAMPLE_PATTERNS = {
    "email": PII_RULES["email"][0],
    "ip": PII_RULES["ip"][0],
    "card": r"\b\d{16}\b",
    "phone": r"\+1 \(\d{3}\) 555-\d{4}",
    "secret": r'(?i)\bAKIA\w{16}|(?<=password=)\w+|(?<=token = ")\w+',
}

PII_TEMPLATES = [
    ("name", "Dear ", "Maria {surname}"),
    ("name", "signed by Dr. ", "James {surname}"),
    ("address", "please ship to ", "{three} {surname} Street"),
    ("local_phone", "call ", "(2{two}) 555-01{two}"),
    ("national_id", "ssn: ", "{three}-{two}-4{three}"),
    ("birth_date", "was born on ", "19{two}-04-17"),
    ("iban", "account ", "GB82 WEST 1234 5698 7654 32"),
    ("secret", "password=", "{hex}"),
    ("secret", 'api_token = "', "ghp_{hex}"),
    ("spelled_email", "write to ", "kim{two} [at] example [dot] org"),
]
NON_PII_TEMPLATES = [
    "under the General Public License",
    "see {surname} {surname} too",
    "released 20{two}-04-17",
    "in commit {hex}",
    "order {three}.{three}.4{three}",
    "password=xxxxxxxx1",
]


def generate_labeled_examples(seed, count):
    """Yield (text, expected spans) pairs with at most one PII span per text."""
    rng = random.Random(seed)
    for _ in range(count):
        values = {
            "surname": generate_text(rng.getrandbits(32), 1).title(),
            "two": rng.randint(10, 99),
            "three": rng.randint(100, 599),
            "hex": "7" + rng.randbytes(12).hex(),
        }
        prefix = generate_text(rng.getrandbits(32), 5) + " "
        if rng.random() < 0.5:
            yield f"{prefix}{rng.choice(NON_PII_TEMPLATES).format(**values)} etc", []
        else:
            kind, context, value = rng.choice(PII_TEMPLATES)
            text = prefix + context + value.format(**values)
            yield f"{text} etc", [(kind, len(prefix + context), len(text))]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [text for text, _ in generate_labeled_examples(0, 2000)]
    return pii.train_span_classifier(documents(spark, enumerate(texts)))


def collect_detected_spans(docs_df, classifier=None):
    rows = pii.find_pii(docs_df, classifier).collect()
    return [
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.spans])
        for row in rows
    ]


def test_detects_high_confidence_and_remaining_injected_spans_in_sample(
    spark, larger_dir
):
    summaries = {
        row.doc_id: row for row in queries.pii_summary(spark, larger_dir).collect()
    }
    for doc_id, text in read_texts(larger_dir):
        row, rule_spans = summaries[doc_id], brute_force_pii_spans(text)
        formatted_spans = ["{}:{}:{}".format(*span) for span in rule_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in rule_spans) for kind in PII_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        injected_spans = [
            "{}:{}:{}".format(kind, *match.span())
            for kind, pattern in SAMPLE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if kind not in PII_RULES or PII_RULES[kind][1](match[0])
        ]
        assert row.spans == ",".join(injected_spans) and set(formatted_spans) <= set(
            injected_spans
        )


def test_high_confidence_spans_match_reference_regexes_on_random_text(
    spark, classifier
):
    rng = random.Random(0)
    fragments = [
        *"a_@@..++-( )\n😀é",
        "0",
        "25",
        "256",
        "007",
        "1.2.",
        "4111 1111 ",
        "1111",
        "x.y",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(3000)]
    detected = pii.find_pii(documents(spark, enumerate(texts)), classifier).collect()
    for doc_id, spans in detected:
        high_confidence_spans = [
            (span.kind, span.start, span.end) for span in spans if span.is_certain
        ]
        assert high_confidence_spans == brute_force_pii_spans(texts[doc_id])
    assert {
        span.kind for _, spans in detected for span in spans if span.is_certain
    } == set(PII_RULES)


def test_detects_adjacent_numbers_and_ignores_invalid_ones(spark):
    phone = "+1 (202) 555-0100"
    card = "4556737586899855"
    texts = [
        f"{phone} {card}",
        "card 4556737586899856 at 300.1.2.3",
        *[phone, card] * 20,
    ]
    detected = dict(collect_detected_spans(documents(spark, enumerate(texts))))
    assert brute_force_pii_spans(texts[0]) == [] and detected[0] == [
        ("card", 18, 34),
        ("phone", 0, 17),
    ]
    assert detected[1] == [] and detected[2] == [("phone", 0, 17)]


def test_weakly_supervised_classifier_generalizes_to_unseen_texts(spark, classifier):
    texts, expected = zip(*generate_labeled_examples(1, 600))
    detected = collect_detected_spans(documents(spark, enumerate(texts)), classifier)
    mismatches = [
        (texts[doc_id], spans)
        for doc_id, spans in detected
        if spans != expected[doc_id]
    ]
    assert len(mismatches) <= 0.02 * len(texts), mismatches[:10]


def test_redacts_secrets_of_any_length(spark, classifier):
    # These tokens are synthetic test data.
    tokens = [
        "7f3a9c" * 50,
        "ghp_" + "x7Kq2Z" * 50,
        "x7Kq2Z" * 50,
        "fade" * 20 + "7f3a9c" * 9000,
    ]
    templates = ["token={} etc", 'api_token = "{}"', "Bearer {} etc"]
    cases = [
        (template.format(token), template.format("[SECRET]"))
        for template in templates
        for token in tokens
    ]
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    redacted = dict(
        pii.redact_pii(docs_df, classifier).select("doc_id", "text").collect()
    )
    assert redacted == dict(enumerate(text for _, text in cases))


def test_finds_embedded_key_candidates_without_rescanning_long_tokens(spark):
    # These keys are synthetic test data.
    keys_by_prefix = {
        "2020-04-17-": "7f3a9c" * 50,
        "clé_": "7f3a9c" * 50,
        "key_": "AKIA" + "QWER" * 75,
    }
    texts = [*map("".join, keys_by_prefix.items()), "a1-" * 300_000 + "é"]
    candidates_df = documents(spark, enumerate(texts)).select(
        "doc_id", candidates(col("text"))
    )
    actual = [
        [texts[i][span.start : span.end] for span in spans]
        for i, spans in sorted(candidates_df.collect())
    ]
    key_after_date, key_after_accent, uppercase_key = keys_by_prefix.values()
    assert actual == [
        ["2020-04-17", key_after_date],
        [key_after_accent],
        [uppercase_key],
        [],
    ]


def test_skipping_plain_words_does_not_change_candidates(spark, monkeypatch):
    # These address and key fragments are synthetic test data.
    fragments = [
        *"ab ,.\n\t_-=:@!'([éÉ字😀7",
        " ",
        ". ",
        "kim",
        "(at)",
        "[at]",
        " [dot] ",
        "x.org",
    ]
    fragments += [
        "Maria Quill",
        "Émile Zo",
        "AKIA" * 4,
        "7f3a9c" * 3,
        "a" * 70,
        "202-555-0100",
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        "kim. (at) x.org",
        *(text for text, _ in generate_labeled_examples(2, 300)),
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    docs_df = documents(spark, enumerate(texts))
    lookahead = f"(?!{pii_labelers._PLAIN_WORD_PATTERN})"
    assert lookahead in pii_labelers._PROPOSALS

    candidates_by_doc = dict(
        docs_df.select("doc_id", candidates(col("text"))).collect()
    )
    monkeypatch.setattr(
        pii_labelers, "_PROPOSALS", pii_labelers._PROPOSALS.replace(lookahead, "")
    )
    assert candidates_by_doc == dict(
        docs_df.select("doc_id", candidates(col("text"))).collect()
    )
    kinds = {span.kind for spans in candidates_by_doc.values() for span in spans}
    assert kinds >= {"email", "spelled_email", "secret", "name"}


def test_skips_email_regex_when_text_has_no_at_sign(spark, monkeypatch):
    monkeypatch.setitem(pii_labelers.HIGH_CONFIDENCE_PATTERNS, "email", "kim")
    email_type = next(kind for kind in pii_labelers.PII_TYPES if kind.name == "email")
    match_count = size(
        pii_labelers.find_high_confidence_matches(col("text"), email_type)
    )
    docs_df = documents(spark, enumerate([None, "", "kim", "kim@"]))
    assert dict(docs_df.select("doc_id", match_count).collect()) == {
        0: 0,
        1: 0,
        2: 0,
        3: 1,
    }


def test_expectation_maximization_identifies_unreliable_labeler():
    rng = np.random.default_rng(0)
    labels = rng.random(50_000) < 0.3
    firing_rates = np.array([[0.02, 0.05, 0.03, 0.5, 0.6], [0.9, 0.7, 0.8, 0.55, 0.02]])
    fired = rng.random((len(labels), 5)) < firing_rates[labels * 1]
    votes = np.array([1, 1, 1, 1, -1])
    patterns, pattern_indices, counts = np.unique(
        fired, axis=0, return_inverse=True, return_counts=True
    )
    model = fit_label_model(np.ones((len(patterns), 1)), patterns, votes, counts)

    precisions = [(labels[fired[:, i]] == (votes[i] > 0)).mean() for i in range(5)]
    assert model.reliabilities == pytest.approx(precisions, abs=0.02)
    features = np.c_[patterns, np.ones(len(patterns))]
    predictions = features @ fit_logistic(features, model.posteriors, counts) > 0
    assert (
        (predictions[pattern_indices] == labels).mean()
        > 0.97
        > ((fired @ votes > 0) == labels).mean()
    )


def test_redacts_pii_in_edge_case_rows(spark, classifier):
    adversarial_text = " ".join(
        ["1" * 200_000, "a" * 200_000, "a-" * 100_000, "1." * 3, "x@" + "-" * 100_000]
    )
    cases = [
        (0, None, None),
        (1, "", ""),
        (2, "😀 a@b.org_c@d.org\n", "😀 [EMAIL][EMAIL]\n"),
        (2, "😀 a@b.org_c@d.org\n", "😀 [EMAIL][EMAIL]\n"),
        (
            None,
            "to me@192.0.2.1.example.org, not 192.0.2.256",
            "to [EMAIL], not 192.0.2.256",
        ),
        (3, "Dear Maria Quill, +1 (202) 555-0100", "Dear [NAME], [PHONE]"),
        (4, adversarial_text + " 4111 1111 1111 1111", adversarial_text + " [CARD]"),
        (5, "é 192.0.2.1 " * 20_000, "é [IP] " * 20_000),
    ]
    docs_df = documents(spark, [(i, text, None, None, -1) for i, text, _ in cases])
    redacted_df = pii.redact_pii(docs_df, classifier)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (i, redacted, -1 if redacted == original else len(redacted))
        for i, original, redacted in cases
    ]
    assert sorted_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect()
    ) == sorted_rows(expected)


def test_training_and_detection_share_single_input_scan(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "a@b.org"),
        (2, "a@b.org"),
        (2, "192.0.2.1"),
        (None, "c@d.org"),
    ]
    rows += enumerate((text for text, _ in generate_labeled_examples(3, 200)), 3)
    docs_df = documents(spark, rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    detected = collect_detected_spans(docs_df.mapInArrow(count_rows, docs_df.schema))
    assert rows_read.value == len(rows)
    assert sorted_rows(detected) == sorted_rows(
        collect_detected_spans(docs_df, pii.train_span_classifier(docs_df))
    )
    email, ip = [("email", 0, 7)], [("ip", 0, 9)]
    expected_edge_cases = [
        (0, []),
        (1, []),
        (2, email),
        (2, email),
        (2, ip),
        (None, email),
    ]
    assert (
        sorted_rows(row for row in detected if row[0] in (0, 1, 2, None))
        == expected_edge_cases
    )


def test_detects_no_spans_in_corpus_without_pii(spark):
    texts = [
        None,
        "",
        *(
            f"{generate_text(seed, 2).title()} and The {generate_text(seed, 1).title()}"
            for seed in range(99)
        ),
    ]
    assert not any(
        spans for _, spans in collect_detected_spans(documents(spark, enumerate(texts)))
    )
    assert collect_detected_spans(documents(spark, [])) == []
