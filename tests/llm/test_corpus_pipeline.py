"""Per-stage and end-to-end tests for the corpus pipeline. The documents, benchmark item and password are synthetic."""

import os
import random
import subprocess
import sys
from pathlib import Path

import sentencepiece

import corpus_pipeline
from ratingshift.llm.pieces import read_model
from ratingshift.sources import files
from ratingshift.sources.scratch import get_scratch_dir
from tests.llm.tables import collect_column, random_words, with_clashing_columns

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_corpus(spark, corpus_dir: Path, rows: list[tuple], items: list[tuple]):
    with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(items, "item_id BIGINT, text STRING").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    clean, duplicated, contaminated, sensitive, item = (
        " ".join(random_words(rng, 200, "aeiklmnp")) for _ in range(5)
    )
    long_text = " ".join(random_words(rng, 100_000, "aeiklmnp"))
    passage = " ".join(item.split()[20:40])
    texts = [
        clean,
        duplicated,
        f"{duplicated} more",
        f"{contaminated} {passage}",
        item,
        f"{sensitive} password=made.up.1",
        long_text,
    ]
    texts += [None, "", "12 34", "совсем другой язык"]
    rows = [
        (i, text, "xa" if i in (1, 6) else None, None, text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    docs = write_corpus(spark, tmp_path, rows + rows[:1], [(0, item)])

    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        doc_ids_by_stage.append(collect_column(docs, "doc_id"))
    assert doc_ids_by_stage == [
        [0, 0, 1, 2, 3, 4, 5, 6],
        [0, 1, 3, 4, 5, 6],
        [0, 1, 3, 5, 6],
        [0, 1, 3, 5, 6],
    ]
    expected_texts = [
        clean,
        duplicated,
        f"{contaminated} …",
        f"{sensitive} password=[REDACTED]",
        long_text,
    ]
    assert collect_column(docs, "text") == expected_texts

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    processor = sentencepiece.SentencePieceProcessor(model_proto=read_model(spark))
    assert collect_column(encoded_df, "ids") == processor.encode(
        expected_texts, add_bos=True, add_eos=True
    )
    assert all(collect_column(encoded_df, "lossless"))
    assert not [
        name
        for name in files.list_names(spark, get_scratch_dir(spark))
        if name.startswith("staged")
    ]


def test_row_level_stages_compose_into_single_plan(spark, tmp_path):
    docs = write_corpus(
        spark,
        tmp_path,
        [(1, "a long leak with token=made.up", "xa", None, 30)],
        [(0, "leak")],
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = docs if name == "near_dedup" else stage(spark, docs, str(tmp_path))
    processor = sentencepiece.SentencePieceProcessor(model_proto=read_model(spark))
    assert processor.decode(collect_column(docs, "ids")) == [
        "a long … with token=[REDACTED]"
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_tasks_do_not_need_the_package_installed(small_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from ratingshift.llm.queries import archived_pages, quality_verdicts, unigram_token_counts
from ratingshift.session import build_session
spark = build_session({{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
for query in (corpus_pipeline.run, archived_pages, quality_verdicts, unigram_token_counts):
    assert query(spark, {small_dir!r}).collect()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=600,
    )
