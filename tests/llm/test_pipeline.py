"""Test that each corpus pipeline stage affects exactly the rows designed to trigger it."""

import pytest

import corpus_pipeline
from tests.llm.corpora import junk, make_paragraph
from tests.support import make_df

DOCUMENTS_WITH_METADATA_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = ("score", "kept", "found", "before", "size", "row")
# Fake API key, used only for testing.
LEAKED_SECRET = 'api_key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"'


def write_input_tables(data_dir, docs, labels, benchmark_items):
    rows = [
        (
            doc_id,
            text,
            None,
            (None, "a", "b")[i % 3],
            text and len(text) or None,
            *CONFLICTING_COLUMNS,
        )
        for i, (doc_id, text) in enumerate(docs)
    ]
    schema = ", ".join(
        [
            DOCUMENTS_WITH_METADATA_SCHEMA,
            *(f"{name} string" for name in CONFLICTING_COLUMNS),
        ]
    )
    make_df(rows, schema).write.parquet(str(data_dir / "documents.parquet"))
    make_df(labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    make_df(benchmark_items, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_schema(spark, tmp_path):
    benchmark_text = make_paragraph("item", 30)
    docs = [
        (doc_id, make_paragraph(doc_id) if doc_id < 200 else junk(doc_id))
        for doc_id in range(280)
    ]
    docs += [
        (300, make_paragraph(1)),
        (301, make_paragraph(2) + " More."),
        docs[3],
        (302, f"{make_paragraph(302)} {benchmark_text}"),
    ]
    docs += [
        (303, f"{make_paragraph(303, 400)} {LEAKED_SECRET}"),
        (None, make_paragraph(304)),
        (305, make_paragraph(305, 50_000)),
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(20, 260)] + [
        (306, 0),
        (307, 0),
        (None, None),
    ]
    data_dir = write_input_tables(
        tmp_path,
        [*docs, (306, None), (307, "")],
        labels,
        [(1, benchmark_text), (2, None)],
    )

    mixed_rows = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    stage_dfs = [
        spark.read.parquet(str(path)) for path in sorted((tmp_path / "out").iterdir())
    ]
    filtered_ids, deduplicated_ids, decontaminated_ids, masked_ids = (
        [row.doc_id for row in df.collect()] for df in stage_dfs[:4]
    )
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs[:4]
    )
    assert set(filtered_ids) == {*range(200), 300, 301, 302, 303, None, 305}
    assert set(filtered_ids) - set(deduplicated_ids) == {300, 301} and len(
        deduplicated_ids
    ) == len(set(deduplicated_ids))
    assert set(deduplicated_ids) - set(decontaminated_ids) == {302} and set(
        masked_ids
    ) == set(decontaminated_ids)

    (masked_row,) = stage_dfs[3].exceptAll(stage_dfs[2]).collect()
    assert (
        masked_row.text == f'{make_paragraph(303, 400)} api_key = "[SECRET]"'
        and masked_row.n_chars == len(masked_row.text)
    )
    assert {row.doc_id for row in mixed_rows} <= set(masked_ids) and max(
        row.epoch for row in mixed_rows
    ) == 2


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_empty_mix(spark, tmp_path, texts):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(tmp_path, texts, [], [])
        ).collect()
        == []
    )
