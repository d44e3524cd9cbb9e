import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import run_reference_sql
from tests.support import rows, shared_tables_path
from tillbook.llm import queries

REFERENCE_SQL = {
    queries.embedding_groups: queries.EMBEDDING_GROUPS_SQL,
    queries.shingle_groups: queries.SHINGLE_GROUPS_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.documents_without_boilerplate,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.document_shards,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_results_match_reference_sql(spark, query):
    source_dir = shared_tables_path("sf0.01")
    actual = query(spark, source_dir).toArrow()
    expected = run_reference_sql(source_dir, REFERENCE_SQL[query])
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert rows(actual) == rows(expected)


@pytest.mark.parametrize("query", [*REFERENCE_SQL, *QUERIES_WITHOUT_SQL])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{shared_tables_path('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
