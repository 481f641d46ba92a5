"""End-to-end corpus pipeline tests. The corpus, toxic terms and benchmark are synthetic."""

import pytest

import corpus_pipeline
from leadlens.llm.queries import LANGUAGE_WEIGHTS
from tests.llm.support import BLANK_TEXTS, documents, generate_words, replace_words
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LANGUAGES = ["en"] * 4 + ["de", "fr", "es"]
BENCHMARK_ITEM = generate_words("item", 20, stem="q")


def make_document_words(doc_id):
    words = generate_words(doc_id, 120, 2000, LANGUAGES[doc_id % 7])
    return [
        f"{word} blarg" if doc_id % 10 == 0 and position % 30 == 0 else word
        for position, word in enumerate(words)
    ]


def write_tables(spark, folder, rows, labels, items):
    documents(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", items).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: " ".join(make_document_words(doc_id)) for doc_id in range(700)}
    duplicates = {
        701: texts[1].upper(),
        702: " ".join(replace_words(make_document_words(2), [50])),
    }
    contaminated = {
        703: " ".join(make_document_words(703) + replace_words(BENCHMARK_ITEM, [7]))
    }
    texts |= duplicates | contaminated
    rows = [
        (doc_id, text, LANGUAGES[doc_id % 7], f"s{doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ]
    blank_rows = [
        (800 + i, text, None, None, None) for i, text in enumerate(BLANK_TEXTS)
    ]
    labels = [(doc_id, 1, int(doc_id % 10 == 0)) for doc_id in range(400)]
    write_tables(
        spark,
        tmp_path,
        [*rows, *blank_rows, rows[3], (None, "a", "en", "s0", 1)],
        labels,
        [(1, " ".join(BENCHMARK_ITEM))],
    )

    shards_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == spark.read.parquet(f"{tmp_path}/documents.parquet").columns
        for df in stage_outputs
    )
    non_toxic_ids, deduped_ids, decontaminated_ids, sampled_ids = (
        [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for df in stage_outputs
    )
    assert non_toxic_ids == sorted(
        [3, *(doc_id for doc_id in range(704) if doc_id % 10), 800, 801, 802]
    )
    assert deduped_ids == sorted(
        set(non_toxic_ids) - set(duplicates)
    ) and decontaminated_ids == sorted(set(deduped_ids) - set(contaminated))
    assert set(sampled_ids) < set(decontaminated_ids) and len(set(sampled_ids)) == len(
        sampled_ids
    ) == pytest.approx(0.6 * len(decontaminated_ids), rel=0.1)
    language_counts = dict(shards_df.groupBy("lang").count().collect())
    shares = {
        name: language_counts[name] / len(sampled_ids) for name in LANGUAGE_WEIGHTS
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.06)
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(shards_df, "doc_id")
    ] == sampled_ids and len(set(collect_sorted_tuples(shards_df, "shard"))) == 16


def test_empty_input_returns_no_shards(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
