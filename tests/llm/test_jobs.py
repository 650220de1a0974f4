"""Test the jobs and the corpus pipeline on the sample tables."""

import math
import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from tests.comparing import assert_rows, run_sql
from tests.llm.test_quality_rules import COUNT_COLUMNS, reference_text_counts
from tests.llm.texts import collect_by_id, generate_text, add_conflicting_columns
from topicsieve.llm import jobs, jobs_sql, mixing
from topicsieve.llm.__main__ import main
from topicsieve.llm.frames import store
from topicsieve.llm.trigrams import train_language_model
from topicsieve.sources.folders import list_names, shared_folder
from topicsieve.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES),
        (jobs.archive_pages, jobs_sql.ARCHIVED_PAGES),
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES),
    ],
    ids=["near_duplicates", "archive_pages", "repeated_passages"],
)
def test_jobs_match_sql_despite_lost_executors(
    spark, news_dir, losing_executors, job, statement
):
    actual_df = job(spark, news_dir)
    expected = run_sql(statement, news_dir)
    assert actual_df.dtypes == expected.columns
    assert_rows(actual_df, expected.rows)


def test_cli_writes_output_and_archives(spark, news_dir, tmp_path):
    path_args = [
        f"--data={news_dir}",
        f"--output={tmp_path}/out",
        f"--archives={tmp_path}/warc",
    ]
    main(["archive_pages", *path_args])
    assert spark.read.parquet(f"{tmp_path}/out").count() and list(
        tmp_path.glob("warc/*.warc.zst")
    )


def test_quality_verdicts(spark, news_dir, texts):
    verdicts_df = jobs.quality_verdicts(spark, news_dir)
    expected = [
        (doc_id, *reference_text_counts(text)) for doc_id, text in texts.items()
    ]
    assert_rows(verdicts_df.select("doc_id", *COUNT_COLUMNS), expected)
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    labeled_df = verdicts_df.where("NOT base_failed").join(
        jobs.read(spark, news_dir, "labels"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.95


def test_benchmark_leaks_include_all_exact_matches(spark, news_dir, texts):
    items = jobs.read(spark, news_dir, "benchmark").collect()
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items
        if item in text
    }
    leaks = {row[:2] for row in jobs.benchmark_leaks(spark, news_dir).collect()}
    assert (
        exact_matches
        and exact_matches <= leaks
        and len(leaks) < 1.3 * len(exact_matches)
    )


def test_license_matches_include_every_rights_reserved_notice(spark, news_dir, texts):
    matches = jobs.license_matches(spark, news_dir).collect()
    spans = [texts[row.doc_id][row.span_start : row.span_end] for row in matches]
    notice = "All rights reserved"
    assert spans.count(notice) == sum(text.count(notice) for text in texts.values()) > 0


@pytest.mark.parametrize(
    ("job", "label", "cut_off"),
    [(jobs.toxicity_scores, "toxic", 0.3), (jobs.quality_scores, "quality", 0.7)],
)
def test_classifiers_are_accurate_on_holdout_without_label_leakage(
    spark, news_dir, texts, tmp_path, job, label, cut_off
):
    predictions = collect_by_id(job(spark, news_dir))
    labels_df = jobs.read(spark, news_dir, "labels")
    assert {
        doc_id: (row.held_out, row.predicted) for doc_id, row in predictions.items()
    } == {
        doc_id: (
            zlib.crc32(str(doc_id).encode()) % 4 == 2,
            predictions[doc_id].score >= cut_off,
        )
        for doc_id in texts
    }
    held_out = [row for row in labels_df.collect() if predictions[row.doc_id].held_out]
    assert sum(
        predictions[row.doc_id].predicted == row[label] for row in held_out
    ) > 0.93 * len(held_out)

    flipped_label_expr = (
        f"if(crc32(string(doc_id)) % 4 = 2, 1 - {label}, {label}) AS {label}"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    text_only_df = jobs.read(spark, news_dir, "documents").select("doc_id", "text")
    text_only_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(job(spark, str(tmp_path)), predictions.values())


def test_page_jobs_return_one_row_per_page(spark, news_dir):
    # In the smaller samples no site repeats a line often enough to make it boilerplate.
    data_dir = str(Path(news_dir).with_name("sf0.1"))
    n_pages = jobs.read(spark, data_dir, "pages").count()
    languages_df = jobs.page_languages(spark, data_dir)
    assert languages_df.count() == n_pages
    assert languages_df.where("language = declared").count() > 0.97 * n_pages
    cleaned_rows = jobs.pages_without_boilerplate(spark, data_dir).collect()
    assert len(cleaned_rows) == n_pages and any(row.n_dropped for row in cleaned_rows)
    assert all(
        len(row.text.splitlines()) == row.n_lines - row.n_dropped
        for row in cleaned_rows
    )


def test_source_mix_samples_half_of_tokens_in_expectation(spark, news_dir, texts):
    totals_df = jobs.source_mix(spark, news_dir).selectExpr(
        "count(*)", "sum(n_tokens * probability) / sum(n_tokens)"
    )
    assert_rows(totals_df, [(len(texts), 0.5)])


def test_pipeline_outputs_deduplicated_decontaminated_documents(
    spark, news_dir, texts, losing_executors
):
    session = spark.newSession()
    existing_names = set(list_names(spark, shared_folder(spark)))
    original_conf = session.conf.getAll
    result_df = corpus_pipeline.run(session, news_dir)
    new_names = set(list_names(spark, shared_folder(spark))) - existing_names
    assert {name.partition("-")[0] for name in new_names} == dict(
        corpus_pipeline.STAGES
    ).keys()
    assert session.conf.getAll == original_conf
    assert result_df.dtypes == jobs.read(spark, news_dir, "documents").dtypes
    output_texts = [row.text for row in result_df.collect()]
    assert (
        0.3 * len(texts)
        < len(output_texts)
        == len(set(output_texts))
        < 0.6 * len(texts)
    )
    items = jobs.read(spark, news_dir, "benchmark").collect()
    assert not any(item.text in text for item in items for text in output_texts)


def test_each_stage_handles_edge_case_rows(spark, news_dir):
    benchmark_text = jobs.read(spark, news_dir, "benchmark").first().text
    rows = [
        (i, f"Our menu\n{generate_text(60, i)}", "en", "a", None)
        for i in range(100, 160)
    ]
    rows += [(i, generate_text(60, i, "de"), "de", "b", 0) for i in range(160, 220)]
    rows += [
        (None, generate_text(60, 1), "en", "a", 0),
        (1, None, "en", "a", 0),
        (2, "", None, None, None),
        (3, "Our menu", "en", "a", 0),
        (4, generate_text(60, 4, "de"), "en", None, 0),
        (5, generate_text(100_000, 5), None, "a", 0),
        (6, f"{generate_text(900, 6)} {benchmark_text}", "en", "a", 0),
        (300, f"{generate_text(60, 100)} edited", "en", "b", 0),
        rows[1],
    ]
    docs_df = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    docs_df = add_conflicting_columns(
        docs_df, "doc accepted language site topic sampled"
    )
    results = [collect_by_id(docs_df)]
    dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, news_dir))
        assert docs_df.dtypes == dtypes
        results.append(collect_by_id(docs_df))
    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(results, results[1:])
    ]
    assert dropped_ids[:4] == [{None, 1, 2}, {3}, {300}, {6}] and dropped_ids[4]
    assert (results[1][4].lang, results[1][5].lang) == ("de", "en")
    assert (results[2][100].text, results[2][100].n_chars) == (
        generate_text(60, 100),
        len(generate_text(60, 100)),
    )
    assert docs_df.count() == len(results[-1]) > 0


def test_removes_low_frequency_boilerplate_from_large_source(spark, news_dir):
    headers = (
        ["Our menu\n"] * 180 + ["Our footer\n"] * 12 + ["A saying\n"] * 5 + [""] * 5803
    )
    rows = [
        (doc_id, f"{header}Story {doc_id}", "en", "a", 0)
        for doc_id, header in enumerate(headers)
    ]
    docs_df = corpus_pipeline.strip_boilerplate(
        spark, create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA), news_dir
    )
    expected = [
        (doc_id, f"Story {doc_id}" if doc_id < 192 else text)
        for doc_id, text, *_ in rows
    ]
    assert_rows(docs_df.select("doc_id", "text"), expected)


def test_keeps_one_intact_copy_of_duplicate_articles_and_removes_boilerplate(
    spark, news_dir
):
    texts = [generate_text(60, seed) for seed in range(989)] + [
        generate_text(300, 2000)
    ] * 5
    texts += [f"{generate_text(300, 2001)}\nposted by user{i}" for i in range(6)]
    rows = [
        (doc_id, f"Our menu\n{text}", "en", "a", 0) for doc_id, text in enumerate(texts)
    ]
    docs_df = create_local_dataframe(spark, rows + rows[:1] * 9, DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = store(stage(spark, docs_df, news_dir))
    assert_rows(
        docs_df.select("doc_id", "text"),
        [(doc_id, texts[doc_id]) for doc_id in (*range(990), 994)],
    )


def test_untagged_corpus_is_retained_or_tagged_by_provided_language_model(
    spark, news_dir, caplog
):
    rows = [
        (i, generate_text(60, i, lang), lang, "a", 0)
        for i, lang in enumerate(["en", "de"] * 20)
    ]
    tagged_df = create_local_dataframe(
        spark, [*rows, (-1, "123", None, "a", 0)], DOCUMENTS_SCHEMA
    )
    untagged_df = tagged_df.selectExpr(
        "doc_id", "text", "string(NULL) AS lang", "source", "n_chars"
    )
    result_df = corpus_pipeline.keep_identified(spark, untagged_df, news_dir)
    assert_rows(result_df, untagged_df.where("doc_id >= 0").collect())
    assert "no language is known" in caplog.text
    model = train_language_model(tagged_df)
    assert_rows(
        corpus_pipeline.keep_identified(spark, untagged_df, news_dir, model), rows
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_nulls_and_empty_input(spark, news_dir, stage):
    nulls_df = create_local_dataframe(
        spark, [(1, None, None, None, None), (None,) * 5], DOCUMENTS_SCHEMA
    )
    stages_keeping_null_text = (
        corpus_pipeline.keep_one_of_each_group,
        corpus_pipeline.drop_contaminated,
    )
    assert list(collect_by_id(stage(spark, nulls_df, news_dir))) == (
        [1] if stage in stages_keeping_null_text else []
    )
    assert stage(spark, nulls_df.limit(0), news_dir).count() == 0


def test_sampling_stage_computes_idf_over_all_documents(spark, monkeypatch):
    models, original_fit = [], mixing.fit_topics
    monkeypatch.setattr(
        mixing, "fit_topics", lambda df: models.append(original_fit(df)) or models[-1]
    )
    # Synthetic texts whose rarest terms have a document frequency of two.
    rows = [(i, f"pair{i // 2} kind{i // 2 % 8}", "en", "web", 12) for i in range(5000)]
    sampled_df = corpus_pipeline.sample_to_targets(
        spark, create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA), ""
    )
    assert abs(models[0].weights).max() == pytest.approx(math.log(5001 / 3))
    assert sampled_df.count() == pytest.approx(2500, rel=0.05)
