import pytest

from corpusmill.plans import profile as P
from tests.compare import assert_same

CASES = [
    ("normalize_nbsp", P.normalize_nbsp, P.NORMALIZE_NBSP_SQL),
    ("dedup_text", P.dedup_text, P.DEDUP_TEXT_SQL),
    ("dedup_counts", P.dedup_counts, P.DEDUP_COUNTS_SQL),
    ("corpus_summary", P.corpus_summary, P.CORPUS_SUMMARY_SQL),
    ("document_lengths", P.document_lengths, P.DOCUMENT_LENGTHS_SQL),
    ("corpus_totals", P.corpus_totals, P.CORPUS_TOTALS_SQL),
    ("source_totals", P.source_totals, P.SOURCE_TOTALS_SQL),
    ("word_count_histogram", P.word_count_histogram, P.WORD_COUNT_HISTOGRAM_SQL),
    ("char_count_histogram", P.char_count_histogram, P.CHAR_COUNT_HISTOGRAM_SQL),
    ("word_length_histogram", P.word_length_histogram, P.WORD_LENGTH_HISTOGRAM_SQL),
    ("iqr_fences", P.iqr_fences, P.IQR_FENCES_SQL),
    ("iqr_outliers", P.iqr_outliers, P.IQR_OUTLIERS_SQL),
    ("outlier_union", P.outlier_union, P.OUTLIER_UNION_SQL),
    ("extreme_documents", P.extreme_documents, P.EXTREME_DOCUMENTS_SQL),
    ("corpus_preview", P.corpus_preview, P.CORPUS_PREVIEW_SQL),
    ("tokenize_words", P.tokenize_words, P.TOKENIZE_WORDS_SQL),
    ("longest_words", P.longest_words, P.LONGEST_WORDS_SQL),
    ("ngram_counts", P.ngram_counts, P.NGRAM_COUNTS_SQL),
    ("token_frequencies", P.token_frequencies, P.TOKEN_FREQUENCIES_SQL),
    ("words_count", P.words_count, P.WORDS_COUNT_SQL),
    ("chars_count", P.chars_count, P.CHARS_COUNT_SQL),
    ("ngram_counts_cross_documents", P.ngram_counts_cross_documents, P.NGRAM_COUNTS_CROSS_DOCUMENTS_SQL),
    ("top_ngrams", P.top_ngrams, P.TOP_NGRAMS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_sql(spark, tables, name, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in (
    "source_totals", "iqr_outliers", "ngram_counts_cross_documents", "top_ngrams", "longest_words")],
    ids=lambda x: x if isinstance(x, str) else "")
def test_profile_matches_sql_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/../odd" if False else None
    import os
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the scale folders")
    assert_same(job(spark, odd), odd, sql)
