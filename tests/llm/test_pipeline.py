import pytest

import corpus_pipeline
from tableaudit.llm.__main__ import main
from tableaudit.sources.workspace import materialize
from tests.llm.corpus import make_random_text, with_conflicting_columns, write_table
from tests.support.comparing import collect_by_key, collect_row_multiset

PASSAGE = make_random_text("passage", 60)
ITEM = make_random_text("item", 30)
LONG = make_random_text("long", 30_000)
CLEAN_DOCS = {doc_id: make_random_text(doc_id, 100) for doc_id in range(60)}
# The low-quality documents are synthetic test data.
LOW_QUALITY_DOCS = {
    doc_id: make_random_text(doc_id, 100).upper().replace(" ", "!! ")
    for doc_id in range(60, 80)
}
INJECTED_DOCS = {
    100: f"{make_random_text(100, 40)}\n{PASSAGE}",
    101: f"{PASSAGE}\n{make_random_text(101, 40)}",
    102: CLEAN_DOCS[7],
    103: LONG,
    104: f"{LONG} more",
    105: f"{make_random_text(105, 40)} {ITEM} {make_random_text('after', 40)}",
    106: None,
    107: "",
    None: make_random_text("anonymous", 100),
}


@pytest.fixture(scope="module")
def corpus_dir(frame, documents, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (i, text, None, "web" if i in CLEAN_DOCS else None)
        for i, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ]
    write_table(
        frame(
            "doc_id long, quality int",
            [(i, int(i in CLEAN_DOCS)) for i in CLEAN_DOCS | LOW_QUALITY_DOCS],
        ),
        data_dir,
        "labels",
    )
    write_table(frame("item_id long, text string", [(1, ITEM)]), data_dir, "benchmark")
    conflicting_columns = (
        "score",
        "removed_lines",
        "document",
        "fingerprint",
        "item_id",
        "quality",
        "rate",
    )
    return write_table(
        with_conflicting_columns(documents([*rows, rows[3]]), *conflicting_columns),
        data_dir,
        "documents",
    )


def test_each_stage_removes_only_its_injected_defects(spark, corpus_dir):
    current_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, current_df, corpus_dir), name)
        assert output_df.schema == input_df.schema
        removed_ids[name] = {
            doc_id
            for (doc_id,) in collect_row_multiset(current_df, "doc_id")
            - collect_row_multiset(output_df, "doc_id")
        }
        current_df = output_df

    assert removed_ids == {
        "quality": {*LOW_QUALITY_DOCS, 106, 107},
        "line_dedup": {102},
        "simhash_near_dedup": {3, 104},
        "decontamination": {105},
    }
    assert collect_by_key(
        current_df.exceptAll(input_df), "doc_id", "text", "n_chars"
    ) == {101: (make_random_text(101, 40), len(make_random_text(101, 40)))}
    mixed_df = corpus_pipeline.run(spark, corpus_dir)
    assert (
        collect_row_multiset(mixed_df)
        == collect_row_multiset(corpus_pipeline.mix(spark, current_df, corpus_dir))
        != {}
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, documents, corpus_dir, stage):
    assert stage(spark, materialize(documents([]), "empty"), corpus_dir).isEmpty()


def test_job_runs_from_cli(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tableaudit.cli.build_session", lambda master: spark)
    main(["benchmark_leaks", corpus_dir, "--save", str(tmp_path / "leaks")])
    assert collect_row_multiset(
        spark.read.parquet(str(tmp_path / "leaks")), "doc_id", "item_id"
    ) == {(105, 1): 1}
