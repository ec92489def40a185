"""Check that each corpus pipeline stage removes exactly the test data it targets."""

import random
import string
from functools import partial

import pytest

import corpus_pipeline
from packflow.llm.corpus import read_corpus
from packflow.llm.language import fit_language_model
from packflow.session import run_concurrently
from tests.llm.support import (
    collect_by_id,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = {n: f"the {random_text(n, 60, 400)}" for n in range(100)}
# The insults are made up for the test.
TOXIC = {n: f"grumbox {random_text(n, 60, 400)} snarfle" for n in range(100, 112)}
UNREADABLE = {200: None, 201: "", 202: "1234 !!!"}
DUPLICATES = {300: CLEAN[0], 301: apply_random_edits(CLEAN[1], 5, 1).upper()}
QUOTING = {
    400: f"{random_text(400, 70, 400)}\n{CLEAN[2]}",
    401: " ".join(CLEAN[3].split()[:30]),
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | TOXIC | UNREADABLE | DUPLICATES | QUOTING
    rows = [
        (n, text, "en" if n % 9 else None, None, text and len(text) or 0)
        for n, text in texts.items()
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    with_conflicting_columns(docs, "score", "row", "n_words").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, int(n in TOXIC)) for n in range(110)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, monkeypatch):
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(session, docs, data_dir):
            stage_inputs.append((docs.columns, collect_by_id(docs)))
            return stage(session, docs, data_dir)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = collect_by_id(corpus_pipeline.run(spark, corpus_dir))

    columns, rows = zip(*stage_inputs)
    assert all(names == columns[0] for names in columns)
    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(rows, rows[1:])
    ]
    assert dropped_ids == [set(UNREADABLE), set(TOXIC), set(DUPLICATES), {401}]
    assert all(rows[-1][n] == rows[0][n] for n in CLEAN)
    unique_text = f"{random_text(400, 70, 400)}\n"
    assert (rows[-1][400].text, rows[-1][400].n_chars) == (
        unique_text,
        len(unique_text),
    )
    assert pieces.keys() == rows[-1].keys()
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces.values())


def test_stages_handle_empty_input(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus_dir).collect() == []


def test_stages_handle_nulls_duplicates_and_long_text(spark, corpus_dir):
    texts = [(1, CLEAN[1]), (1, CLEAN[1]), (2, None), (3, ""), (None, CLEAN[4])]
    rows = [
        (n, text, "en", None, None)
        for n, text in [*texts, (5, random_text(5, 200_000))]
    ]
    docs = spark.createDataFrame(rows, SCHEMA)

    def collect_output_ids(stage) -> list:
        result = stage(spark, docs, corpus_dir)
        output_docs = (
            result.filter("piece = 0") if "piece" in result.columns else result
        )
        return sorted(row.doc_id or 0 for row in output_docs.select("doc_id").collect())

    assert run_concurrently(
        spark,
        *(partial(collect_output_ids, stage) for _, stage in corpus_pipeline.STAGES),
    ) == [
        [0, 1, 1, 5],
        [0, 1, 1, 2, 3, 5],
        [1, 2, 3, 5],
        [1, 2, 3, 5],
        [0, 1, 1, 2, 3, 5],
    ]


def test_language_filter_drops_unknown_scripts_and_gibberish_only_when_trained(
    spark, small_dir
):
    rng = random.Random(0)
    corpus = read_corpus(spark, small_dir)
    gibberish = "".join(rng.choices(f"{string.ascii_lowercase}     ", k=900))
    long_docs = corpus.filter("n_chars > 500")
    known_texts = [
        long_docs.filter(long_docs.lang == lang).first().text for lang in ("en", "de")
    ]
    texts = [
        *known_texts,
        "погода хорошая и дети играют " * 30,
        "中文没有空格。" * 40,
        gibberish,
        "123",
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in enumerate(texts)], SCHEMA
    )
    stage = partial(corpus_pipeline.keep_identified_languages, spark, docs, small_dir)
    model = fit_language_model(corpus)
    assert sorted(collect_by_id(stage())) == [0, 1, 2, 3, 4]
    assert sorted(collect_by_id(stage(model))) == [0, 1]
    assert sorted(collect_by_id(stage(model, ["de"]))) == [1]
    with pytest.raises(ValueError, match="has not learned"):
        stage(wanted=["de"])
