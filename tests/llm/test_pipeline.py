import pickletools

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from flatlens.llm import decontamination, language, quality, substring_dedup, toxicity
from flatlens.sources.scratch import staged
from tests.comparing import column
from tests.llm.corpora import collect_by_doc_id, stored, write_documents, write_table
from tests.llm.test_simhash import (
    find_close_pairs,
    find_connected_components,
    reference_simhash,
)


@pytest.fixture(scope="module")
def after(spark, medium_dir):
    """Run the pipeline once and return each stage's output, keyed by document ID."""
    stage_outputs = []

    def stage_and_capture(df):
        stage_outputs.append(staged(df))
        return stage_outputs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "staged", stage_and_capture)
        assert corpus_pipeline.run(spark, medium_dir) is stage_outputs[-1]
    assert all(
        df.dtypes == spark.read.parquet(f"{medium_dir}/documents.parquet").dtypes
        for df in stage_outputs[:-1]
    )
    return dict(
        zip(
            ["quality", "lines", "simhash", "benchmark", "tokens"],
            map(collect_by_doc_id, stage_outputs),
            strict=True,
        )
    )


def test_quality_filter_matches_labels(after, medium_dir):
    misclassified = [
        row
        for row in stored(medium_dir, "labels")
        if (row["doc_id"] in after["quality"]) != row["quality"]
    ]
    assert len(misclassified) <= 4


def test_line_dedup_removes_shared_lines_and_updates_n_chars(after):
    assert after["lines"].keys() == after["quality"].keys()
    assert all(row.n_chars == len(row.text) for row in after["lines"].values())
    assert (
        sum(
            row.n_chars < after["quality"][doc_id].n_chars
            for doc_id, row in after["lines"].items()
        )
        > 100
    )


def test_simhash_keeps_lowest_id_per_group_after_line_dedup(after):
    min_id_by_hash = {
        reference_simhash(row.text): doc_id
        for doc_id, row in sorted(after["lines"].items(), reverse=True)
    }
    expected = {
        min(min_id_by_hash[value] for value in group)
        for group in find_connected_components(
            min_id_by_hash, find_close_pairs(min_id_by_hash, 3)
        ).values()
    }
    assert after["simhash"] == {doc_id: after["lines"][doc_id] for doc_id in expected}
    assert len(expected) < len(after["lines"])


def test_decontamination_drops_documents_with_benchmark_overlap(after, medium_dir):
    def extract_ngrams(text):
        return set(zip(*(text.split()[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(row["text"]) for row in stored(medium_dir, "benchmark"))
    )
    contaminated_ids = {
        doc_id
        for doc_id, row in after["simhash"].items()
        if extract_ngrams(row.text) & benchmark_ngrams
    }
    dropped_ids = after["simhash"].keys() - after["benchmark"].keys()
    assert (
        contaminated_ids
        and contaminated_ids <= dropped_ids
        and len(dropped_ids - contaminated_ids) <= 2
    )


def test_remaining_documents_are_tokenized_losslessly(after):
    assert after["tokens"].keys() == after["benchmark"].keys()
    assert all(
        row.lossless and row.n_tokens == len(row.ids)
        for row in after["tokens"].values()
    )


def test_cli_output_matches_run_result(spark, after, medium_dir, tmp_path, capsys):
    corpus_pipeline.main(["--input", medium_dir, "--output", str(tmp_path)])
    assert (
        collect_by_doc_id(
            spark.read.parquet(str(tmp_path / "sentencepiece_encoding.parquet"))
        )
        == after["tokens"]
    )
    assert f"|{len(after['tokens'])}" in capsys.readouterr().out


def test_interrupted_build_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    def drop_first(spark, docs, data_dir):
        return docs.filter("doc_id > 0")

    def fail(spark, docs, data_dir):
        raise InterruptedError

    def build(second_stage):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("first", drop_first), ("second", second_stage)]
        )
        return corpus_pipeline.build(spark, str(tmp_path), str(tmp_path / "output"))

    write_documents(tmp_path, ["a", "b"])
    write_table(tmp_path, "labels", doc_id=[0], quality=[1])
    write_table(tmp_path, "benchmark", item_id=[0], text=["c"])
    with pytest.raises(InterruptedError):
        build(fail)
    assert build(drop_first).collect() == [("first", 1, True), ("second", 1, False)]
    assert column(build(fail), "reused") == [True, True]
    write_documents(tmp_path, ["a", "b", "c"])
    assert build(drop_first).collect() == [("first", 2, False), ("second", 2, False)]


def test_pickled_tasks_do_not_import_flatlens():
    tasks = [
        decontamination._search,
        language._identify_block,
        quality._score_block,
        substring_dedup._remove_windows,
        toxicity._score,
    ]
    operations = [
        (opcode.name, argument)
        for opcode, argument, _ in pickletools.genops(cloudpickle.dumps(tasks, 2))
    ]
    assert not [
        name
        for opcode, name in operations
        if opcode == "GLOBAL" and name.startswith("flatlens")
    ]
