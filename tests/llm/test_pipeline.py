"""Corpus pipeline tests using synthetic documents that each stage should remove."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import CLASHING_COLUMNS


def test_each_stage_removes_only_its_target_documents(spark, sample_docs, tmp_path):
    words = " ".join(
        row["text"] for row in sample_docs.values() if row["lang"] == "en"
    ).split()
    clean_texts = [" ".join(words[offset::101][:300]) for offset in range(40)]
    benchmark_text = " ".join(words[50::101][:30])
    rejects_by_stage = {
        "language_id": [None, "", "12345 !!!"],
        "exact_dedup": [clean_texts[0], clean_texts[1].replace(" ", "", 5)],
        "near_dedup": [clean_texts[2] + " the end", clean_texts[3].upper()],
        "decontamination": [" ".join([*words[60::101][:200], benchmark_text])],
    }
    texts = [
        *clean_texts,
        *(text for cases in rejects_by_stage.values() for text in cases),
    ]
    rows = [{"doc_id": n, "text": text, "lang": "en"} for n, text in enumerate(texts)]
    rows[5]["lang"] = None
    rows = [row | dict.fromkeys(CLASHING_COLUMNS, "theirs") for row in [*rows, rows[9]]]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    docs, next_reject_id = spark.read.parquet(str(tmp_path / "documents.parquet")), len(
        clean_texts
    )
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *rejects_by_stage,
        "packing",
    ]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs, next_reject_id = spark.read.parquet(
            str(tmp_path / name)
        ), next_reject_id + len(rejects_by_stage[name])
        assert docs.columns == list(rows[0])
        assert {row.doc_id for row in docs.collect()} == {
            *range(40),
            *range(next_reject_id, len(texts)),
        }

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(row.doc_id for row in packed_df.collect()) == list(range(40))


def test_empty_corpus_produces_no_sequences(spark, empty_corpus_dir):
    packed_df = corpus_pipeline.run(spark, empty_corpus_dir)
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
