"""Tests for the quality metrics table. The low-quality and abusive text here is synthetic."""

from dataclasses import replace

from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from tests.support import sort_rows, collect_rows, get_sample_dir
from tillwatch.llm import jobs, quality

CLEAN_TEXT = generate_text(1, 60)
EXPECTED_FAILURES = {
    generate_text(2, 49): ["too_short"],
    generate_text(2, 50): [],
    f"{generate_text(3, 30)} {generate_text(4, 15)} {generate_text(4, 15)}": [],
    f"{generate_text(3, 29)} {generate_text(4, 15)} {generate_text(4, 15)}": [
        "repetitive"
    ],
    CLEAN_TEXT + "######": [],
    CLEAN_TEXT + "#######": ["symbol_heavy"],
    CLEAN_TEXT.replace(" ", " | "): ["symbol_heavy", "odd_word_length", "few_letters"],
    CLEAN_TEXT.upper(): ["shouting"],
    CLEAN_TEXT + " idiot": [],
    CLEAN_TEXT + " You STUPID idiot!": ["abusive"],
    CLEAN_TEXT.replace("o", "o" * 12): ["odd_word_length"],
    "\n".join(f"{word}\nagain" for word in CLEAN_TEXT.split()): ["repeated_lines"],
    "\n".join(f"{word * 6}\nagain" for word in CLEAN_TEXT.split()): [
        "repeated_lines",
        "odd_word_length",
    ],
}


def test_metrics_match_sql(spark, tmp_path):
    data_dir = support.write_sample_with_edge_cases(
        tmp_path, "a a a a", "a a a", "a\n\n\na\r\na\n \n "
    )
    verdicts_df = jobs.quality_verdicts(spark, data_dir)
    support.assert_leading_columns_match_sql(
        verdicts_df, "quality_measurements", data_dir
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()


def test_rules_set_failure_bits_and_policies_read_only_metrics_table(
    spark, make_docs, tmp_path
):
    quality.build_metrics_table(
        make_docs(enumerate(EXPECTED_FAILURES)), f"{tmp_path}/ledger"
    )
    metrics_df = spark.read.parquet(f"{tmp_path}/ledger")
    failed_bits = F.col("failed_bits")
    expected = enumerate(map(quality.mask_of, EXPECTED_FAILURES.values()))
    assert collect_rows(metrics_df, "doc_id", "failed_bits") == list(expected)

    def get_passing_ids(policy: quality.QualityPolicy) -> list[int]:
        return [
            doc_id
            for (doc_id,) in collect_rows(
                metrics_df.where(policy.keeps(failed_bits)), "doc_id"
            )
        ]

    current_policy = quality.POLICIES[2]
    assert get_passing_ids(quality.POLICIES[1]) == [1, 2, *range(4, 13)]
    assert get_passing_ids(current_policy) == [1, 2, 4, 8, 10, 11]
    ablations = {
        row.rule: row for row in quality.compute_ablations(metrics_df).collect()
    }
    assert ablations.keys() == quality.RULES.keys()
    for rule, row in ablations.items():
        fatal, minor = (
            tuple(set(rules) - {rule})
            for rules in (current_policy.fatal, current_policy.minor)
        )
        assert (
            row.n_regained
            == len(get_passing_ids(replace(current_policy, fatal=fatal, minor=minor)))
            - 6
        )
        assert row.n_failed == sum(
            rule in failed_rules for failed_rules in EXPECTED_FAILURES.values()
        )
    assert ablations["symbol_heavy"].always_with == quality.mask_of(["symbol_heavy"])
    assert ablations["symbol_heavy"].ever_with == ablations["few_letters"].always_with


def test_handles_edge_case_rows_and_empty_input(make_docs):
    docs = make_docs(EDGE_CASE_ROWS)
    assert quality.build_metrics_table(docs).count() == len(EDGE_CASE_ROWS)
    filtered_df = quality.filter_by_quality(docs)
    assert collect_rows(filtered_df, "doc_id") == sort_rows(
        [(None,), (904,), (906,), (906,), (906,)]
    )
    support.assert_extra_columns_preserved(filtered_df, docs)
    assert quality.compute_ablations(
        quality.build_metrics_table(make_docs([]))
    ).isEmpty()


def test_verdicts_match_labels(spark):
    data_dir = get_sample_dir("sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labeled_pdf = (
        jobs.quality_verdicts(spark, data_dir).join(labels_df, "doc_id").toPandas()
    )
    assert labeled_pdf.query(
        "quality == 1 and toxic == 0 and not base_failed"
    ).kept.all()
    assert not labeled_pdf.query("quality == 0").kept.any()
