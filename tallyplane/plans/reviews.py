"""Tokenization, vocabulary and TF-IDF queries over hotel reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode, posexplode_outer

from tallyplane.functions.text import normalize_text, tokens, split_words
from tallyplane.jobs import reviews as jobs
from tallyplane.operators import tfidf
from tallyplane.operators.heavy_hitters import approx_top_values
from tallyplane.operators.tfidf import VOCABULARY_SIZE, Vocabulary
from tallyplane.plans.inputs import load_corpus, load_new_reviews
from tallyplane.sources.tables import load_table
from tallyplane.workspace import new_temp_path

NUM_KEYWORDS = 5
ESTIMATE_TOLERANCE = 0.05
SIMILARITY_RADIUS = 0.4
NEAR_DUPLICATE_RADIUS = 0.5


def review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus: all reviews with non-null text, including empty strings."""
    reviews = load_table(spark, data_dir, "reviews")
    return reviews.filter(col("review").isNotNull()).select("review_id", "review")


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews in the corpus."""
    return tfidf.count_documents(review_texts(spark, data_dir), "review")


def clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each review to lowercase letters, digits and single spaces."""
    clean_text = normalize_text("review").alias("clean_text")
    return load_corpus(spark, data_dir).select("review_id", clean_text)


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each normalized review into space-separated words with their zero-based positions."""
    exploded_words = posexplode_outer(split_words("review")).alias("word_no", "word")
    return load_corpus(spark, data_dir).select("review_id", exploded_words)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each review into tokens, excluding empty strings and single letters."""
    token = explode(tokens("review")).alias("token")
    return load_corpus(spark, data_dir).select("review_id", token)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in each review."""
    return tfidf.term_frequency(load_corpus(spark, data_dir), "review")


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that contain each token."""
    return tfidf.document_frequency(load_corpus(spark, data_dir), "review")


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's document frequency and smoothed inverse document frequency."""
    return tfidf.inverse_document_frequency(load_corpus(spark, data_dir), "review")


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 tokens, ranked by document frequency."""
    return tfidf.select_top_vocabulary(load_corpus(spark, data_dir), "review")


def estimated_top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 100 tokens to within 5%, using a sketch to avoid enumerating all tokens."""
    distinct_tokens = explode(array_distinct(tokens("review"))).alias("token")
    postings = load_corpus(spark, data_dir).select(distinct_tokens)
    top_tokens = approx_top_values(
        postings, "token", VOCABULARY_SIZE, ESTIMATE_TOLERANCE
    )
    return top_tokens.withColumnRenamed("estimate", "df_estimate")


def long_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TF-IDF weights of the top 100 tokens, one row per review and token it contains."""
    corpus = load_corpus(spark, data_dir)
    return Vocabulary.fit(corpus, "review").weights(corpus, "review")


def wide_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the TF-IDF weights to a row per review and a column per token, to three decimal places."""
    corpus = load_corpus(spark, data_dir)
    vocabulary = Vocabulary.fit(corpus, "review")
    return vocabulary.pivot(vocabulary.weights(corpus, "review"), "review_id")


def new_review_weights(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Compute TF-IDF for raw review lines with the saved corpus vocabulary, so weights are comparable."""
    vocabulary_path = path or new_temp_path(spark, "vocabulary")
    Vocabulary.fit(load_corpus(spark, data_dir), "review").save(spark, vocabulary_path)
    return Vocabulary.load(spark, vocabulary_path).weights(
        load_new_reviews(spark, data_dir), "review"
    )


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's top five tokens by TF-IDF, with no minimum document frequency."""
    return tfidf.extract_keywords(
        load_corpus(spark, data_dir), "review_id", "review", NUM_KEYWORDS
    )


def token_weights_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean TF-IDF weight of each of the top 100 tokens by star rating."""
    return jobs.token_weights_by_rating(load_corpus(spark, data_dir, "rating"))


def predicted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from text for the last 30% of rated reviews, training on the rest."""
    return jobs.predict_ratings(load_corpus(spark, data_dir, "rating"))


def similar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each review's nearest neighbor within distance 0.4 to detect exact and near duplicates."""
    return jobs.similar_reviews(load_corpus(spark, data_dir), SIMILARITY_RADIUS)


def near_duplicate_reviews(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Find non-identical review pairs within distance 0.5, using sparse vectors over all tokens."""
    vectors_path = path or new_temp_path(spark, "sparse-vectors")
    return jobs.edited_copies(
        load_corpus(spark, data_dir), NEAR_DUPLICATE_RADIUS, vectors_path
    )
