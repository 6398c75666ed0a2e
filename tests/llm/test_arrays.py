"""Test vectorized word splitting and hashing against a pure Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_on_whitespace
from tillwatch.llm.arrays import Words, iter_text_slices

TEXT_LISTS = st.lists(
    st.none() | st.text("ab\0é😀 \n\t\u00a0", max_size=40), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXT_LISTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    batches = [
        Words.of(text_slice)
        for text_slice in iter_text_slices(pa.array(texts, pa.string()), n_bytes=700)
    ]
    expected = [split_on_whitespace(text) for text in texts]
    assert [n for batch in batches for n in batch.counts] == list(map(len, expected))
    hashes = [h for batch in batches for h in batch.hashes()]
    words = sum(expected, [])
    assert len(set(zip(hashes, words))) == len(set(hashes)) == len(set(words))
