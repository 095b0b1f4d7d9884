"""End-to-end tests for the corpus pipeline, plus query plan and task serialization checks."""

from __future__ import annotations

import re
import subprocess
import sys
from collections import Counter
from random import Random

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from cabstand.llm import (
    decontamination,
    language,
    near_duplicates,
    quality_classifier,
    queries,
    sharding,
    toxicity,
)
from cabstand.schemas import BIGINT, INT, build_schema
from cabstand.sources.tables import small_table
from tests.builders import values
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_random_text,
    with_extra_columns,
)


def write_tables(spark, output_dir, docs, quality_labels, benchmark_items):
    docs_df = with_extra_columns(
        create_documents_df(spark, docs), "score", "kept", "position", "matches"
    )
    tables = {
        "documents": docs_df,
        "labels": small_table(
            spark, quality_labels, build_schema(doc_id=BIGINT, quality=INT)
        ),
        "benchmark": create_documents_df(spark, benchmark_items).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(output_dir / f"{name}.parquet"))
    return docs_df.columns


def test_each_stage_receives_full_output_of_previous_stage(
    spark, tmp_path, monkeypatch
):
    rng = Random(17)
    good_texts = [generate_random_text(rng, 100) + "." for _ in range(100)]
    low_quality_texts = [
        generate_random_text(rng, 100).replace(" ", "### ") for _ in range(40)
    ]
    benchmark_item = generate_random_text(rng, 20)
    texts = [
        *good_texts,
        *low_quality_texts,
        good_texts[0],
        f"{good_texts[1]} The end.",
        f"{generate_random_text(rng, 80)} {benchmark_item}.",
    ]
    docs = [{"text": text, "source": "abb"[n % 3]} for n, text in enumerate(texts)]
    quality_labels = [(n, int(n < 100)) for n in range(0, 140, 2)]
    columns = write_tables(
        spark,
        tmp_path,
        docs + make_edge_case_documents()[:6],
        quality_labels,
        [benchmark_item],
    )

    stage_inputs = []

    def spy_on_stage(stage):
        def run_stage(spark, df, data_dir):
            assert df.columns == columns
            stage_inputs.append(values(df.filter("doc_id >= 0"), "doc_id"))
            return stage(spark, df, data_dir)

        return run_stage

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))

    clean_ids = list(range(100))
    assert stage_inputs[1:4] == [
        [*clean_ids, 140, 141, 142],
        [*clean_ids, 142],
        clean_ids,
    ]
    copy_counts = Counter(stage_inputs[4])
    assert {copy_counts[n] for n in clean_ids if n % 3 == 0} <= {2, 3}
    assert {copy_counts[n] for n in clean_ids if n % 3} == {0, 1}
    assert values(sharded_df.filter("doc_id >= 0"), "doc_id") == stage_inputs[4]
    shard_sizes = Counter(values(sharded_df, "shard"))
    expected_slots = [
        (shard, slot)
        for shard in range(queries.NUM_SHARDS)
        for slot in range(shard_sizes[shard])
    ]
    assert values(sharded_df, "shard", "slot") == expected_slots


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    columns = write_tables(spark, tmp_path, [], [], [])
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (sharded_df.count(), sharded_df.columns) == (0, [*columns, "shard", "slot"])


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [(queries.personal_data, 0), (queries.benchmark_overlap, 1)],
)
def test_detection_query_uses_single_column_pruned_scan_without_shuffle(
    spark, sample_dir, capsys, query, python_steps
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and len(re.findall("EvalPython|InArrow", plan)) == python_steps
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<doc_id:bigint,text:string>"
    ]


def test_task_code_unpickles_without_package_installed():
    task_code = [
        decontamination.BenchmarkBlock,
        language.LanguageModel,
        near_duplicates.Similarity,
        quality_classifier.QualityModel,
        sharding.pack,
        toxicity.ToxicityModel,
    ]
    unpickle_script = "import pickle, sys; sys.modules['cabstand'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(task_code),
        check=True,
    )
