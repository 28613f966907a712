"""Each job against its DuckDB restatement over the stored tables."""

from __future__ import annotations

import re

import pytest

from compare import assert_same_rows
from moodflow.plans import reports, sentiment

CASES = [
    (sentiment.lexicon_sentiment, sentiment.FEED_LABEL_COUNTS_SQL),
    (sentiment.archive_sentiment, sentiment.ARCHIVE_LABEL_COUNTS_SQL),
    (sentiment.load_lexicon, sentiment.PARSED_LEXICON_SQL),
    (sentiment.flip_negators, sentiment.FLIPPED_LEXICON_SQL),
    (sentiment.fill_missing_text, sentiment.FILLED_TEXT_SQL),
    (sentiment.clean_text, sentiment.CLEANED_TEXT_SQL),
    (sentiment.tokenize, sentiment.FEED_TOKENS_SQL),
    (sentiment.normalize_tokens, sentiment.FEED_WORDS_SQL),
    (sentiment.lookup_scores, sentiment.FEED_WORD_SCORES_SQL),
    (sentiment.score_documents, sentiment.FEED_ROW_SCORES_SQL),
    (sentiment.label_by_ratio, sentiment.FEED_ROW_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, medium_tables, job, sql):
    assert_same_rows(job(spark, medium_tables), sql, medium_tables)


REPORT_CASES = [
    (reports.daily_sentiment, reports.DAILY_SENTIMENT_SQL),
    (reports.sentiment_by_language, reports.SENTIMENT_BY_LANGUAGE_SQL),
    (reports.sentiment_by_account, reports.SENTIMENT_BY_ACCOUNT_SQL),
    (reports.account_daily_sentiment, reports.ACCOUNT_DAILY_SENTIMENT_SQL),
    (reports.top_accounts, reports.TOP_ACCOUNTS_SQL),
    (reports.engagement_by_sentiment, reports.ENGAGEMENT_BY_SENTIMENT_SQL),
    (reports.top_words, reports.TOP_WORDS_SQL),
    (reports.top_hashtags, reports.TOP_HASHTAGS_SQL),
    (reports.top_mentions, reports.TOP_MENTIONS_SQL),
    (reports.word_contributions, reports.WORD_CONTRIBUTIONS_SQL),
    (reports.unmatched_words, reports.UNMATCHED_WORDS_SQL),
    (reports.lexicon_coverage_daily, reports.LEXICON_COVERAGE_DAILY_SQL),
    (reports.most_negative_posts, reports.MOST_NEGATIVE_POSTS_SQL),
    (reports.retweet_share_daily, reports.RETWEET_SHARE_DAILY_SQL),
    (reports.rolling_sentiment_7d, reports.ROLLING_SENTIMENT_7D_SQL),
    (reports.hourly_activity, reports.HOURLY_ACTIVITY_SQL),
    (reports.repeated_texts, reports.REPEATED_TEXTS_SQL),
    (reports.engagement_growth, reports.ENGAGEMENT_GROWTH_SQL),
    (reports.arrival_lag_report, reports.ARRIVAL_LAG_REPORT_SQL),
    (reports.sentiment_by_hashtag, reports.SENTIMENT_BY_HASHTAG_SQL),
]


@pytest.mark.parametrize("job,sql", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
def test_report_matches_its_sql(spark, medium_tables, job, sql):
    assert_same_rows(job(spark, medium_tables), sql, medium_tables)


@pytest.mark.parametrize("report", [reports.top_words, reports.word_contributions, reports.unmatched_words])
def test_word_reports_hold_no_sum_for_each_post_and_word(spark, small_tables, report):
    plan = report(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "keys=[word#" in plan and not re.search(r"keys=\[id#\d+L?, word#", plan)
