import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    build_edge_case_documents,
)
from touchline.crosscheck import build_sql_statement
from touchline.llm import queries
from touchline.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from touchline.llm.skew import salted_lookup_join


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex(spark, str(tmp_path / "it's an index"), buckets=4)


def test_query_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    expected = connection.sql(build_sql_statement("exact_duplicates")).fetchall()
    assert sort_rows(queries.exact_duplicates(spark, sample)) == sort_rows(expected)


def test_keeps_exactly_one_row_per_text(spark, odd, index, tmp_path):
    documents = build_edge_case_documents()
    group_sizes = Counter(text or "" for _, text in documents)
    keep_id_by_text = {
        text: max(
            (
                doc_id
                for doc_id, doc_text in documents
                if (doc_text or "") == text and doc_id is not None
            ),
            default=None,
        )
        for text in group_sizes
    }
    marked_df = mark_exact_duplicates(odd, index)
    expected = [
        (doc_id, keep_id_by_text[text or ""], group_sizes[text or ""])
        for doc_id, text in documents
    ]
    assert sort_rows(marked_df.select("doc_id", "keep_id", "group_size")) == sort_rows(
        expected
    )
    assert Counter(row.doc_id for row in marked_df.where("kept").collect()) == Counter(
        keep_id_by_text.values()
    )

    deduped_df = drop_exact_duplicates(odd, DigestIndex(spark, str(tmp_path / "other")))
    assert sort_rows(
        (row.text or "", row.doc_id) for row in deduped_df.collect()
    ) == sort_rows(keep_id_by_text.items())
    assert_extra_columns_preserved(deduped_df)


def test_incremental_batch_uses_persisted_index_and_is_idempotent(
    spark, index, tmp_path
):
    mark_exact_duplicates(
        create_documents_df(spark, [(1, "a"), (2, "a"), (3, "b")]), index, batch=1
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    reopened_index = DigestIndex(spark, str(tmp_path / "it's an index"))
    batch_df = create_documents_df(spark, [(7, "a"), (8, "A"), (9, "a "), (10, "A")])
    expected = [(7, 2, 1, False), (8, 10, 2, False), (9, 9, 1, True), (10, 10, 2, True)]
    for _ in range(2):
        assert sort_rows(
            mark_exact_duplicates(batch_df, reopened_index, batch=2).drop("digest")
        ) == sort_rows(expected)
        assert sort_rows(reopened_index.entries().drop("digest")) == sort_rows(
            [(2, 1), (3, 1), (9, 2), (10, 2)]
        )
    assert drop_exact_duplicates(batch_df, reopened_index, batch=3).isEmpty()
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex(spark, str(tmp_path / "it's an index"), buckets=5)


def test_index_has_sorted_buckets_and_is_not_shuffled_in_joins(spark, index, tmp_path):
    marked_df = mark_exact_duplicates(
        create_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(200)]),
        index,
    )
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("part-*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    incoming_df = marked_df.select("digest").checkpoint().repartition(4, "digest")
    plan = (
        incoming_df.join(index.entries(), "digest", "left_anti")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        re.search(r"SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_handles_empty_input(no_documents, index):
    assert mark_exact_duplicates(no_documents, index).collect() == []
    assert_extra_columns_preserved(drop_exact_duplicates(no_documents, index))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    joined_df = salted_lookup_join(
        skewed_df,
        session.range(10).selectExpr("id AS key", "-id AS value"),
        "key",
        spread_by="id",
    )
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() AS task", "value")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 1.5 * 30_000 / len(
        partition_counts
    )
    assert joined_df.selectExpr("count(*)", "count(value)", "sum(value)").first() == (
        30_000,
        15_005,
        -25,
    )
