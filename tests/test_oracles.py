"""Jobs against their reference SQL at scale 0.01."""

import pytest

from gramweave.plans import family, family_sql, landing, language, language_sql
from tests.oracle import assert_same

CASES = [
    (language.predict_lang, language_sql.PREDICT_LANG_SQL, ["doc_id"], 1e-9),
    (language.predict_lang_bigram, language_sql.PREDICT_LANG_BIGRAM_SQL, ["doc_id"], 1e-9),
    (language.predict_log_prior, language_sql.PREDICT_LOG_PRIOR_SQL, ["doc_id"], 1e-9),
    (language.fit_summary, language_sql.FIT_SUMMARY_SQL, ["label"], 1e-9),
    (language.accuracy, language_sql.ACCURACY_SQL, ["matches"], 1e-12),
    (language.count_matches, language_sql.COUNT_MATCHES_SQL, ["matches"], 1e-12),
    (language.idf_by_class, language_sql.IDF_BY_CLASS_SQL, ["gram"], 1e-12),
    (language.idf_by_document, language_sql.IDF_BY_DOCUMENT_SQL, ["gram"], 1e-12),
    (language.term_frequencies, language_sql.TERM_FREQUENCIES_SQL, ["doc_id", "gram"], 0),
    (language.training_size, language_sql.TRAINING_SIZE_SQL, ["n"], 0),
    (language.tokenize, language_sql.TOKENIZE_SQL, ["doc_id", "pos"], 0),
    (landing.current_corpus, family_sql.CURRENT_CORPUS_SQL, ["path"], 0),
    (landing.document_id, family_sql.DOCUMENT_ID_SQL, ["path"], 0),
    (landing.relanded_objects, family_sql.RELANDED_OBJECTS_SQL, ["path"], 0),
    (family.pair_labels, family_sql.PAIR_LABELS_SQL, ["list_name", "name"], 0),
    (family.list_alignment, family_sql.LIST_ALIGNMENT_SQL, ["list_name"], 0),
    (family.class_priors, family_sql.CLASS_PRIORS_SQL, ["label"], 1e-12),
    (family.label_coverage, family_sql.LABEL_COVERAGE_SQL, ["name"], 0),
    (family.evaluate_saved_runs, family_sql.EVALUATE_SAVED_RUNS_SQL, ["run_id"], 1e-12),
    (family.short_documents, family_sql.SHORT_DOCUMENTS_SQL, ["name"], 0),
    (family.top_confusions, family_sql.TOP_CONFUSIONS_SQL, ["run_id", "rank"], 1e-12),
]


@pytest.mark.parametrize("job,sql,key,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql, key, rel):
    assert_same(job(spark, sf001), sf001, sql, key, rel)


@pytest.mark.parametrize("job,sql,key,rel", CASES[:4] + CASES[11:], ids=[c[0].__name__ for c in CASES[:4] + CASES[11:]])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql, key, rel):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql, key, rel)
