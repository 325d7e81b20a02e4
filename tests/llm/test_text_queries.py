"""Tests that compare the text queries with SQL or Python references on the smallest sample tables plus edge-case rows."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from rollforward.llm import queries, sql
from rollforward.llm.__main__ import main
from tests.comparing import assert_same_rows
from tests.llm.by_loop import sha256
from tests.llm.samples import EDGE_CASE_TEXTS

SQL_BY_QUERY = {
    queries.exact_duplicate_groups: sql.EXACT_DUPLICATE_GROUPS,
    queries.frequent_line_removals: sql.FREQUENT_LINE_REMOVALS,
    queries.near_duplicate_components: sql.NEAR_DUPLICATE_COMPONENTS,
    queries.url_verdicts: sql.URL_VERDICTS,
    queries.repeated_passage_removals: sql.REPEATED_PASSAGE_REMOVALS,
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": -1 - n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "pages": [
            {"page_id": -1 - n, "url": url}
            for n, url in enumerate([None, "", "x://A.NET", "x://A.NET/#"])
        ],
    }
    for name, rows in edge_case_rows.items():
        sample_table = pq.read_table(
            os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        edge_case_table = pa.Table.from_pylist(rows, sample_table.schema)
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        cursor = connection.execute(SQL_BY_QUERY[query])
        result_df = query(spark, corpus_dir)
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(result_df, cursor.fetchall())


def test_cli_writes_piece_digests_matching_sentencepiece(spark, corpus_dir, tmp_path):
    tokenizer = SentencePieceProcessor(model_file=queries.get_piece_model_path())
    expected = []
    for doc in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        ids = tokenizer.encode(doc["text"] or "", add_eos=True)
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(tokenizer.decode(ids)),
            )
        )
    main(["piece_round_trips", "--data", corpus_dir, "--output", f"{tmp_path}/result"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)
