"""The email address in these tests is synthetic."""

import pytest

import corpus_pipeline
from epitide.files import materialize
from tests.llm.corpus import documents, sorted_rows, generate_text, table
from tests.llm.test_packing import expected_pieces

QUESTION = generate_text(100, 30)
PRIVATE, MASKED = (
    f"{generate_text(4)} {contact} {generate_text(5)}"
    for contact in ("kim@example.org", "[EMAIL]")
)
ROWS = [
    (0, None),
    (1, ""),
    (2, generate_text(1, 49)),
    (3, generate_text(1, 50)),
    (4, generate_text(2, 200)),
    (4, generate_text(2, 200)),
    (5, generate_text(2, 190)),
    (6, f"{generate_text(3)} {QUESTION}"),
    (7, PRIVATE),
    (8, f"{generate_text(6, 60_000)} {QUESTION}"),
    (None, generate_text(7)),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, ROWS),
        "labels": table(spark, "doc_id long, quality int", [(4, 1), (2, 0)]),
        "benchmark": table(spark, "item_id long, text string", [(0, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, new_scratch):
    """Document 3 is kept because its lower-ID near-duplicate is dropped as too short before dedup."""
    packed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    expected_docs = [ROWS[3], ROWS[4], (7, MASKED), *ROWS[-2:]]
    assert sorted_rows(
        (*row[:4], bytes(row.ids)) for row in packed_rows
    ) == sorted_rows(expected_pieces(expected_docs, 2048))
    assert len(new_scratch()) == 1


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [0, 1, 2]),
        ("near_dedup", [3, 5, 6]),
        ("decontamination", [7]),
        ("pii", []),
    ],
)
def test_stage_preserves_schema_and_handles_edge_cases_and_empty_input(
    spark, corpus_dir, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = documents(spark, ROWS)
    result_df = materialize(stage(spark, docs_df, corpus_dir), "stage")
    expected = [row for i, row in enumerate(ROWS) if i not in dropped]
    if name == "pii":
        expected[8] = 7, MASKED, None, None, len(MASKED)
    assert result_df.dtypes == docs_df.dtypes
    assert sorted_rows(result_df.collect()) == sorted_rows(
        documents(spark, expected).collect()
    )
    assert stage(spark, documents(spark, []), corpus_dir).isEmpty()


def test_packing_stage_handles_edge_cases_and_empty_input(spark, corpus_dir):
    packed_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, ROWS), corpus_dir
    )
    assert packed_df.count() == len(list(expected_pieces(ROWS, 2048)))
    assert corpus_pipeline.pack_sequences(
        spark, documents(spark, []), corpus_dir
    ).isEmpty()
