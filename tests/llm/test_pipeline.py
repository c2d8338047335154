"""End-to-end tests for the corpus pipeline stages."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shiftledger.llm import queries
from shiftledger.llm.tables import stored
from tests.building import row_multiset, table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    perturb_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_is_applied_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 100) for seed in range(30)]
    duplicate_texts = [
        clean_texts[0],
        clean_texts[1].replace(" ", "  "),
        perturb_text(clean_texts[2], 1, 1),
    ]
    low_quality_texts = [
        generate_text(seed, 60).replace(" ", " | ") for seed in range(40, 49)
    ]
    docs = make_documents(
        spark, [*clean_texts, *duplicate_texts, *low_quality_texts, *EDGE_CASE_TEXTS]
    )
    edge_case_rows = [
        (0, clean_texts[0], "en", "source0", len(clean_texts[0])),
        (None, generate_text(99, 100), None, None, None),
    ]
    docs = add_conflicting_columns(
        docs.union(table(spark, edge_case_rows, DOCUMENTS_SCHEMA)),
        "kept",
        "row",
        "size",
        "ids",
        "n_tokens",
    )
    labels = [(doc_id, int(doc_id < 33)) for doc_id in range(10, 40)]
    table(spark, labels, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], str(tmp_path)), name))
    _, filtered, deduplicated, mixed, encoded = results

    assert filtered.dtypes == deduplicated.dtypes == mixed.dtypes == docs.dtypes
    assert {row.doc_id for row in filtered.collect()} == {None, *range(33)}
    assert row_multiset(deduplicated, "doc_id") == {
        (doc_id,): 1 for doc_id in (None, *range(30))
    }
    assert row_multiset(mixed, "source") == {
        ("source0",): 20,
        ("source1",): 16,
        ("source2",): 8,
        (None,): 2,
    }
    assert row_multiset(encoded, "doc_id") == row_multiset(mixed, "doc_id")
    reference = SentencePieceProcessor(
        model_file=str(queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE))
    )
    first_doc = encoded.filter("doc_id = 0").first()
    assert (
        first_doc.ids == reference.encode(clean_texts[0], add_eos=True)
        and first_doc.lossless
    )


def test_empty_tables_return_empty_result(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
