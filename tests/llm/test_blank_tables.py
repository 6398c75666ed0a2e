"""Test jobs on tables where every partition has only null or empty texts."""

import pytest

from tests.llm.support import generate_text, write_documents
from tillwatch.llm import jobs

PER_DOCUMENT_JOBS = [
    jobs.quality_verdicts,
    jobs.license_labels,
    jobs.benchmark_overlaps,
    jobs.document_scores,
    jobs.secret_spans,
    jobs.piece_ids,
    jobs.near_duplicates,
    jobs.deduplicated_lines,
]


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS)
def test_preserves_rows_with_null_or_empty_text(spark, tmp_path, job):
    data_dir = write_documents(tmp_path, [(1, None), (2, "")], [generate_text(1, 20)])
    assert sorted(row.doc_id for row in job(spark, data_dir).collect()) == [1, 2]
