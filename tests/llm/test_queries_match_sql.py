import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playledger.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, write_documents
from tests.llm.test_embeddings import make_clustered_embeddings
from tests.support import assert_same_rows, collect_sorted


def assert_matches_sql(result_df, sql, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_sorted(result_df), expected.fetchall())


def test_exact_duplicates_matches_sql(spark, tmp_path):
    data_dir = write_documents(tmp_path, EDGE_CASE_TEXTS * 3)
    result_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATES, data_dir, "documents")


def test_similar_vectors_matches_sql(spark, tmp_path):
    ids, vectors, labels = zip(
        *make_clustered_embeddings(64, 150), (900, None, 1), (901, [0.0] * 64, 1)
    )
    columns = {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    pq.write_table(
        pa.table({**columns, "label": labels}), tmp_path / "embeddings.parquet"
    )
    result_df = queries.similar_vectors(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.SIMILAR_VECTORS, tmp_path, "embeddings")
