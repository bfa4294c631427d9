"""Test the table-level jobs on realistic data, against reference SQL where possible and labels otherwise."""

import hashlib
import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
import tokenizers

from paysieve import cli
from paysieve.llm import queries
from paysieve.llm.definitions import definition
from paysieve.llm.sketches import SimilarityConfig
from paysieve.llm.token_counts import resolve_tokenizer_path
from tests.llm.test_secret_scan import find_rule_matches
from tests.support import assert_same_rows, collect_by_key, make_df, roc_auc


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.repeated_passage_removal, "repeated_passage_removal"),
        (queries.benchmark_contamination, "benchmark_contamination"),
        (queries.quality_verdicts, "quality_measures"),
    ],
)
def test_job_matches_reference_sql(spark, realistic, job, name):
    with duckdb.connect() as conn:
        for view in ("documents", "benchmark"):
            conn.read_parquet(f"{realistic}/{view}.parquet").create_view(view)
        result = conn.sql(definition(name))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(job(spark, realistic).select(*expected[0]), expected)


def test_quality_filter_keeps_good_documents_and_rejects_most_bad_ones_that_pass_base_rules(
    spark, realistic
):
    results_by_id = collect_by_key(queries.quality_verdicts(spark, realistic), "doc_id")
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(realistic, "labels")
    }

    def compute_pass_rate(label):
        pass_flags = [
            row["kept"]
            for doc_id, row in results_by_id.items()
            if labels.get(doc_id) == label and not row["base_failed"]
        ]
        return sum(pass_flags) / len(pass_flags)

    assert (
        compute_pass_rate(1) >= 0.99
        and compute_pass_rate(None) >= 0.88
        and compute_pass_rate(0) <= 0.3
    )


def test_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, realistic, tmp_path
):
    scores = collect_by_key(queries.quality_scores(spark, realistic), "doc_id")
    labels = read_parquet_rows(realistic, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    holdout = [
        (row["quality"], scores[row["doc_id"]])
        for row in labels
        if scores[row["doc_id"]]["held_out"]
    ]
    assert (
        roc_auc([label for label, _ in holdout], [row["score"] for _, row in holdout])
        >= 0.85
    )
    assert sum(label == row["predicted"] for label, row in holdout) >= 0.93 * len(
        holdout
    )

    flipped_labels = [
        (row["doc_id"], row["quality"] ^ scores[row["doc_id"]]["held_out"])
        for row in labels
    ]
    make_df(flipped_labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{realistic}/documents.parquet")
    assert (
        collect_by_key(queries.quality_scores(spark, str(tmp_path)), "doc_id") == scores
    )


def test_secret_digests_match_reference_rules_and_clean_documents_have_no_spans(
    spark, realistic
):
    findings = collect_by_key(queries.secret_findings(spark, realistic), "doc_id")
    for doc in read_parquet_rows(realistic, "documents"):
        row = findings[doc["doc_id"]]
        expected_spans = [
            ":".join(map(str, span))
            for span in find_rule_matches(doc["text"], whole=True)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected_spans)
        assert set(expected_spans) <= set(row["spans"].split(",")) and bool(
            expected_spans
        ) == bool(row["spans"])


def test_assignment_spans_start_at_variable_name_and_sort_by_offset(spark, tmp_path):
    # Fake credentials, used only for testing.
    rows = [
        (1, f'é😀 Token = "{"0f" * 16}"'),
        (2, f"SECRET={'0f' * 16}AKIAQ7Q7Q7Q7Q7Q7 token=short"),
        (3, None),
    ]
    make_df(rows, "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = collect_by_key(queries.secret_findings(spark, str(tmp_path)), "doc_id")
    for doc_id, expected_spans in {
        1: "assign:3:44,hex:12:44",
        2: "assign:0:55,hex:7:39,access:39:55",
        3: "",
    }.items():
        assert findings[doc_id]["spans"] == expected_spans
        assert (
            findings[doc_id]["base_sha256"]
            == hashlib.sha256(expected_spans.encode()).hexdigest()
        )


def test_page_texts_match_article_content(spark, realistic):
    actual = collect_by_key(queries.page_texts(spark, realistic), "page_id")
    for page in read_parquet_rows(realistic, "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected_text = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        assert list(actual[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            expected_text,
            len(expected_text),
        ]


def test_token_counts_match_reference_tokenizer(spark, realistic):
    docs = read_parquet_rows(realistic, "documents")
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    token_counts = map(
        len,
        tokenizer.encode_batch([doc["text"] for doc in docs], add_special_tokens=False),
    )
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(doc["text"].encode()),
            "n_tokens": count,
            "over_limit": count > 2048,
        }
        for doc, count in zip(docs, token_counts)
    ]
    assert_same_rows(queries.document_token_counts(spark, realistic), expected)


def test_cli_exposes_all_ten_jobs_and_parses_config():
    argv = ["near_duplicate_groups", "data", "--similarity", '{"percent": 90}']
    assert cli.build_parser([queries]).parse_args(argv).similarity == SimilarityConfig(
        shingle_words=4, percent=90
    )
    assert len(cli.find_jobs([queries])) == 10
