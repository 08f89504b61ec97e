"""Compare each query that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

import pytest

from tallyplane.plans import (
    catalogue,
    catalogue_sql,
    prices,
    prices_sql,
    regression,
    regression_sql,
    reviews,
    reviews_sql,
    vectors,
    vectors_sql,
)
from tests.helpers import assert_matches_sql, get_physical_plan

SQL_BY_QUERY = {
    prices.raw_listing_fields: prices_sql.RAW_LISTING_FIELDS,
    prices.valid_prices: prices_sql.VALID_PRICES,
    prices.file_previews: prices_sql.FILE_PREVIEWS,
    prices.mean_price: prices_sql.MEAN_PRICE,
    prices.price_variance: prices_sql.PRICE_VARIANCE,
    prices.file_summaries: prices_sql.FILE_SUMMARIES,
    prices.pooled_summaries: prices_sql.POOLED_SUMMARIES,
    prices.price_rollup: prices_sql.PRICE_ROLLUP,
    prices.price_outliers: prices_sql.PRICE_OUTLIERS,
    catalogue.export_records: catalogue_sql.PARSED_ARTIST_RECORDS,
    catalogue.updated_catalogue: catalogue_sql.UPSERTED_CATALOGUE,
    catalogue.play_chart: catalogue_sql.ARTISTS_RANKED_BY_PLAYS,
    catalogue.most_played_artist: catalogue_sql.MOST_PLAYED_ARTIST,
    catalogue.most_heard_artists: catalogue_sql.TOP_ARTISTS_BY_LISTENERS,
    catalogue.tagged_home_artists: catalogue_sql.TAGGED_UK_ARTISTS,
    catalogue.listeners_per_country: catalogue_sql.LISTENERS_PER_COUNTRY,
    catalogue.top_countries_by_listeners: catalogue_sql.TOP_COUNTRIES_BY_LISTENERS,
    catalogue.top_countries_by_plays: catalogue_sql.TOP_COUNTRIES_BY_PLAYS,
    catalogue.plays_on_listeners_per_country: catalogue_sql.PLAYS_REGRESSION_PER_COUNTRY,
    catalogue.artist_tags: catalogue_sql.ARTIST_TAGS,
    catalogue.tag_counts: catalogue_sql.TAG_COUNTS,
    catalogue.tag_count_lines: catalogue_sql.TAG_COUNT_LINES,
    catalogue.country_tag_counts: catalogue_sql.COUNTRY_TAG_COUNTS,
    catalogue.tag_play_records: catalogue_sql.MAX_PLAYS_PER_TAG,
    catalogue.tag_totals: catalogue_sql.TAG_TOTALS,
    catalogue.tag_play_moments: catalogue_sql.TAG_PLAY_MOMENTS,
    catalogue.top_tags_as_written: catalogue_sql.TOP_TAGS_UNTRIMMED,
    catalogue.top_tags_trimmed: catalogue_sql.TOP_TAGS_TRIMMED,
    catalogue.top_home_tag: catalogue_sql.TOP_UK_TAG,
    catalogue.top_tag_per_country: catalogue_sql.TOP_TAG_PER_COUNTRY,
    catalogue.distinctive_country_tags: catalogue_sql.DISTINCTIVE_COUNTRY_TAGS,
    catalogue.top_tag_uses: catalogue_sql.TOP_TAG_OCCURRENCES,
    catalogue.top_tag_leaders: catalogue_sql.MOST_PLAYED_PER_TOP_TAG,
    catalogue.all_tag_leaders: catalogue_sql.MOST_PLAYED_PER_TAG,
    reviews.review_texts: reviews_sql.REVIEW_TEXTS,
    reviews.corpus_size: reviews_sql.CORPUS_SIZE,
    reviews.clean_texts: reviews_sql.CLEAN_TEXTS,
    reviews.review_words: reviews_sql.REVIEW_WORDS,
    reviews.review_tokens: reviews_sql.REVIEW_TOKENS,
    reviews.term_frequency: reviews_sql.TERM_FREQUENCY,
    reviews.document_frequency: reviews_sql.DOCUMENT_FREQUENCY,
    reviews.inverse_document_frequency: reviews_sql.INVERSE_DOCUMENT_FREQUENCY,
    reviews.top_vocabulary: reviews_sql.TOP_VOCABULARY,
    reviews.long_weights: reviews_sql.TFIDF_WEIGHTS_LONG,
    reviews.new_review_weights: reviews_sql.NEW_REVIEW_WEIGHTS,
    reviews.token_weights_by_rating: reviews_sql.TOKEN_WEIGHTS_BY_RATING,
    regression.measurement_columns: regression_sql.MEASUREMENT_COLUMNS,
    regression.design_rows: regression_sql.DESIGN_ROWS,
    regression.given_model_predictions: regression_sql.FIXED_MODEL_PREDICTIONS,
    regression.given_model_error: regression_sql.FIXED_MODEL_ERROR,
    regression.given_model_gradient: regression_sql.FIXED_MODEL_GRADIENT,
    regression.holdout_subsets: regression_sql.HOLDOUT_SUBSETS,
    vectors.basic_signatures: vectors_sql.BASIC_SIGNATURES,
    vectors.saved_model_signatures: vectors_sql.BANDED_SIGNATURES,
    vectors.pair_distances: vectors_sql.PAIR_DISTANCES,
    vectors.pair_agreements: vectors_sql.PAIR_AGREEMENTS,
    vectors.first_probe_neighbors: vectors_sql.FIRST_PROBE_NEIGHBORS,
    vectors.probe_neighbors: vectors_sql.PROBE_NEIGHBORS,
    vectors.probe_matches: vectors_sql.PROBE_MATCHES,
    vectors.banded_near_copies: vectors_sql.BANDED_NEAR_DUPLICATES,
    vectors.labelled_matches: vectors_sql.LABELED_MATCHES,
    vectors.bucket_report: vectors_sql.BUCKET_REPORT,
    vectors.recall_report: vectors_sql.RECALL_REPORT,
    vectors.indexed_neighbors: vectors_sql.INDEXED_NEIGHBORS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, SQL_BY_QUERY[query])
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result_df)
