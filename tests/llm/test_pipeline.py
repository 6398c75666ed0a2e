"""End-to-end tests of the corpus pipeline on synthetic documents."""

import corpus_pipeline
from tests.llm import support
from tests.llm.support import EDGE_CASE_ROWS, replace_words, generate_text
from tests.support import collect_rows
from tillwatch.llm.corpus import read_corpus, materialize


def test_each_stage_produces_expected_documents(spark, tmp_path):
    benchmark_item = generate_text(1, 20)
    footer = generate_text(2, 12)
    near_duplicate = replace_words(generate_text(3, 200), 100).replace(
        " other100 ", " other\n"
    )
    texts_by_id = {
        1: f"{generate_text(3, 200)}\n{footer}",
        2: generate_text(4, 80).replace(" ", "### "),
        3: f"{generate_text(5, 80)}\n{replace_words(footer, 0)}",
        4: near_duplicate,
        5: f"{generate_text(6, 80)} {replace_words(benchmark_item, 9)}",
        6: generate_text(5, 80),
    }
    data_dir = support.write_documents(
        tmp_path, [*texts_by_id.items(), *EDGE_CASE_ROWS], [benchmark_item, None]
    )
    original_docs = docs = read_corpus(spark, data_dir)
    expected_ids_by_stage = [[1, 3, 4, 5, 6, 906], [1, 3, 4, 5, 906], [1, 3, 5], [1, 3]]
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, apply_stage), expected in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        docs = materialize(apply_stage(spark, docs, data_dir))
        ids = [doc_id for (doc_id,) in collect_rows(docs, "doc_id")]
        assert ids == [None, *sorted([*expected, 904, 906, 906])]
        support.assert_extra_columns_preserved(docs, original_docs)

    encoded = {row.doc_id: row for row in encode(spark, docs, data_dir).collect()}
    assert all(row.round_trip for row in encoded.values())
    assert support.load_reference_tokenizer().decode(
        [encoded[1].ids, encoded[3].ids]
    ) == [
        texts_by_id[1],
        generate_text(5, 80),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, support.write_documents(tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "round_trip"]
        and result_df.isEmpty()
    )
