import pyarrow as pa

from leadlens.llm.words import iter_chunks


def test_chunks_are_independent_of_batch_boundaries():
    full_batch = pa.record_batch({"text": ["x" * (i % 13) for i in range(200)]})
    small_batches = [
        full_batch.slice(start, 7) for start in range(0, len(full_batch), 7)
    ]
    assert list(iter_chunks(small_batches, 100)) == list(iter_chunks([full_batch], 100))
    assert pa.concat_batches(iter_chunks(small_batches, 100)) == full_batch
