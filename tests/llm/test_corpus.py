from leadlens.llm.corpus import deduplicate_by_id
from tests.llm.support import documents
from tests.support import physical_plan, collect_sorted_tuples

SCHEMA = "lang string, doc_id long, `meta.tags` map<string, int>, text string"
ROWS = [
    ("fr", 1, {"a": 1}, "lesser"),
    ("de", 1, {"a": 2}, "the greatest"),
    ("en", 2, {"a": 1}, "equal"),
    ("en", 2, {"a": 2}, "equal"),
    ("en", 3, None, None),
    ("en", 3, None, ""),
    ("es", 4, None, "single"),
    ("es", None, None, "no id"),
]


def test_deduplication_keeps_same_text_regardless_of_other_columns(spark, lookup_path):
    docs = documents(spark, ROWS, SCHEMA)
    deduped_df = deduplicate_by_id(docs)
    assert deduped_df.columns == docs.columns
    rows = [row[:4] for row in deduped_df.orderBy("doc_id").collect()]
    assert rows == [ROWS[1], ROWS[3], ROWS[5], ROWS[6]]
    assert collect_sorted_tuples(
        deduplicate_by_id(docs.select("doc_id", "text"))
    ) == collect_sorted_tuples(deduped_df, "doc_id", "text")


def test_deduplication_skips_shuffle_when_ids_are_unique(spark, tiny_dir):
    assert "Exchange" not in physical_plan(
        deduplicate_by_id(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
