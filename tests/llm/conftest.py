import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory, sample_dir):
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "benchmark", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
