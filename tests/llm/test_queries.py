"""Test every query and pipeline stage on sample, synthetic edge-case and empty tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import queries, queries_sql
from shelfcast.sources import scratch
from tests.compare import assert_same_rows
from tests.frames import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, generate_text

PER_ROW_QUERIES = (
    "html_extraction",
    "language_id",
    "quality_rules",
    "toxicity",
    "sentencepiece_round_trip",
)
PER_DOCUMENT_QUERIES = (
    "jaccard_join",
    "minhash_dedup",
    "line_dedup",
    "exact_dedup",
    "substring_dedup",
    "best_fit_packing",
)
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "size count name row label score salt start position lines tokens block kept offset a.b".split()
BASE_TEXT = generate_text(1, 200)
INJECTED_DOCUMENTS = {
    100: BASE_TEXT,
    101: BASE_TEXT.replace(" ", "\n\n"),
    102: replace_random_words(BASE_TEXT, 0, 2),
    103: f"{generate_text(2, 100)}\n{generate_text(1, 60)}",
    104: generate_text(1, 30),
    105: generate_text(3, 150_000),
    106: f"{generate_text(4, 50)} grawlix",
}


def write_tables(data_dir: Path, rows: list[tuple[int | None, str | None]]) -> str:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    lang = pa.array(
        [("xx", None, "yy")[index % 3] for index in range(len(rows))], pa.string()
    )
    toxic = pa.array(
        [int("grawlix" in text) if text else None for _, text in rows], pa.int32()
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": lang,
            "source": lang,
            "n_chars": pa.nulls(len(rows), pa.int64()),
        },
        "labels": {"doc_id": ids, "quality": toxic, "toxic": toxic},
        "pages": {"page_id": ids, "url": lang, "html": texts},
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, lang)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def folders(tmp_path_factory, medium_tables) -> dict[str, str]:
    toxicity_rows = [
        (200 + n, f"{generate_text(n + 10, 9)} {'grawlix' * (n % 3 == 0)}")
        for n in range(150)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *INJECTED_DOCUMENTS.items(),
        *toxicity_rows,
        (100, BASE_TEXT),
        (103, "less"),
        (None, "no id"),
        (None, None),
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), rows)
        for name, rows in (("odd", edge_case_rows), ("empty", []))
    }
    return data_dirs | {"sample": medium_tables}


@pytest.fixture(scope="module")
def result(spark, folders):
    """Run all queries and the pipeline concurrently, and yield a getter for query or per-stage results."""

    def run_stages(data_dir: str) -> list[pa.Table]:
        stage_dfs = [queries.read_table(spark, data_dir, "documents")]
        for _, stage in corpus_pipeline.STAGES:
            stage_dfs.append(scratch.materialize(stage(spark, stage_dfs[-1], data_dir)))
        return [df.toArrow() for df in stage_dfs]

    def run_case(name: str, data_dir: str):
        return (
            run_stages(data_dir)
            if name == "stages"
            else getattr(queries, name)(spark, data_dir).toArrow()
        )

    pool = ThreadPoolExecutor(6)
    cases = [
        (name, tables)
        for name in ("stages", *PER_DOCUMENT_QUERIES, *PER_ROW_QUERIES)
        for tables in folders
    ]
    futures = {
        (name, tables): pool.submit(run_case, name, folders[tables])
        for name, tables in cases
    }
    yield lambda name, tables="sample": futures[name, tables].result()
    pool.shutdown(cancel_futures=True)


def sample(folders: dict[str, str], table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folders['sample']}/{table_name}.parquet")


def run_sql(documents: pa.Table, statement: str) -> pa.Table:
    connection = duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ).register("given", documents)
    connection.sql(
        "CREATE VIEW documents AS SELECT doc_id, max(text) AS text FROM given WHERE doc_id NOT NULL GROUP BY ALL"
    )
    return pa.table(connection.sql(statement))


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    "name", ["substring_dedup", "jaccard_join", "minhash_dedup", "exact_dedup"]
)
def test_query_matches_reference_sql(result, folders, name, tables):
    documents = pq.read_table(f"{folders[tables]}/documents.parquet")
    assert_same_rows(
        result(name, tables), run_sql(documents, getattr(queries_sql, name.upper()))
    )


@pytest.mark.parametrize("name", [*PER_ROW_QUERIES, *PER_DOCUMENT_QUERIES])
def test_query_handles_edge_case_and_empty_tables(result, folders, name):
    input_ids = pq.read_table(f"{folders['odd']}/documents.parquet")[
        "doc_id"
    ].to_pylist()
    rows = result(name, "odd").to_pylist()
    output_ids = [next(iter(row.values())) for row in rows if not row.get("piece")]
    assert sorted(output_ids, key=str) == sorted(
        input_ids if name in PER_ROW_QUERIES else set(input_ids) - {None}, key=str
    )
    assert {
        column for row in rows for column, value in row.items() if value is None
    } <= {"doc_id", "page_id", "url", "rejected_by"}
    assert result(name, "empty").num_rows == 0
    assert (
        result(name, "empty").column_names
        == result(name, "odd").column_names
        == result(name).column_names
    )


def test_quality_counts_match_reference_sql_and_predictions_match_labels(
    result, folders
):
    expected = run_sql(
        pa.table(sample(folders, "documents")), queries_sql.QUALITY_COUNTS
    )
    assert_same_rows(result("quality_rules").select(expected.column_names), expected)
    predictions = (
        result("quality_rules")
        .to_pandas()
        .query("not base_failed")
        .merge(sample(folders, "labels"))
    )
    assert (
        (predictions.kept == predictions.quality).mean()
        > 0.94
        > predictions.quality.mean()
    )


def test_language_id_accuracy_on_held_out_split(result, folders):
    predictions = result("language_id").to_pandas().merge(sample(folders, "documents"))
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.95


def test_toxicity_accuracy_on_held_out_split(result, folders):
    predictions = result("toxicity").to_pandas().merge(sample(folders, "labels"))
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.predicted == (predictions.score >= 0.7)).all()
    held_out_pdf = predictions[predictions.held_out]
    assert (
        (held_out_pdf.predicted == held_out_pdf.toxic).mean()
        > 0.93
        > 1 - held_out_pdf.toxic.mean()
    )


def test_html_extraction_returns_article_text(result, folders):
    for page in (
        result("html_extraction")
        .to_pandas()
        .merge(sample(folders, "pages"))
        .itertuples()
    ):
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        assert page.text == " ".join(
            html.unescape(re.sub(r"<[^>]*(>|$)", " ", article)).split()
        )
        assert page.n_chars == len(page.text)


def test_digests_match_reference_tokenizers(
    result, folders, piece_model, word_tokenizer
):
    texts = sample(folders, "documents").set_index("doc_id").text
    processor = SentencePieceProcessor(model_file=piece_model)
    tokenizer = Tokenizer.from_file(word_tokenizer)
    for row in result("sentencepiece_round_trip").to_pandas().itertuples():
        ids = processor.encode(texts[row.doc_id])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), processor.decode(ids))
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]
    packed_pdf = result("best_fit_packing").to_pandas()
    for row in packed_pdf[::10].itertuples():
        ids = np.array(
            [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 0],
            "<u4",
        )
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + 2048])
    sequence_lengths = packed_pdf.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.99 * 2048


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_each_stage_processes_full_output_of_previous_stage(result, tables):
    def query_doc_ids(table: pa.Table, statement: str = "FROM documents") -> list[int]:
        return sorted(run_sql(table, statement)["doc_id"].to_pylist())

    source, non_toxic, exact_deduped, near_deduped, substring_deduped, packed = result(
        "stages", tables
    )
    assert all(
        table.schema.types == source.schema.types
        for table in (non_toxic, exact_deduped, near_deduped, substring_deduped)
    )
    assert all(
        table.column_names == source.column_names
        for table in (non_toxic, exact_deduped, near_deduped, substring_deduped)
    )
    assert (
        non_toxic["doc_id"].sort()
        == result("toxicity", tables)
        .filter(pa.compute.field("predicted") == 0)["doc_id"]
        .sort()
    )
    assert sorted(exact_deduped["doc_id"].to_pylist()) == query_doc_ids(
        non_toxic, f"FROM ({queries_sql.EXACT_DEDUP}) WHERE kept"
    )
    assert query_doc_ids(near_deduped) == query_doc_ids(
        exact_deduped, f"FROM ({queries_sql.JACCARD_JOIN}) WHERE doc_id = component_id"
    )
    keep_predicate = "n_removed < n_words OR n_words = 0"
    digest_sql = f"SELECT doc_id, kept_sha256 FROM ({queries_sql.SUBSTRING_DEDUP}) WHERE {keep_predicate}"
    assert dict(zip(*run_sql(near_deduped, digest_sql).to_pydict().values())) == {
        row["doc_id"]: hashlib.sha256(
            b" ".join(row["text"].encode().split())
        ).hexdigest()
        for row in substring_deduped.to_pylist()
    }
    assert all(
        row["n_chars"] == len(row["text"]) for row in substring_deduped.to_pylist()
    )
    assert sorted(set(packed["doc_id"].to_pylist())) == query_doc_ids(substring_deduped)


def test_pipeline_removes_injected_duplicates_and_toxic_documents(result):
    retained = {
        row["doc_id"]: row["text"]
        for row in result("stages", "odd")[-2].to_pylist()
        if row["doc_id"] in INJECTED_DOCUMENTS
    }
    assert retained == {
        101: INJECTED_DOCUMENTS[101],
        103: f"{generate_text(2, 100)}\n",
        105: INJECTED_DOCUMENTS[105],
    }


def test_pipeline_cleans_up_workspaces(spark, result, folders, tmp_path, monkeypatch):
    expected = [
        result(name, tables)
        for name in ("stages", *PER_DOCUMENT_QUERIES, *PER_ROW_QUERIES)
        for tables in ("empty", "odd", "sample")
    ]
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    assert (
        corpus_pipeline.run(spark, folders["empty"]).columns
        == expected[0][-1].column_names
    )
    assert list(tmp_path.glob("*/stage-*")) and not list(tmp_path.glob("*/work-*"))


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.line_dedup])
def test_native_operator_plans_have_no_python_nodes(spark, folders, monkeypatch, query):
    plans, original_write = [], scratch._written
    monkeypatch.setattr(
        scratch,
        "_written",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    plans.append(get_physical_plan(query(spark, folders["empty"])))
    assert len(plans) > 5 and not [
        plan
        for plan in plans
        if re.search(r"\) \w*(Python|Arrow|Pandas|RDD|Cartesian)", plan)
    ]
