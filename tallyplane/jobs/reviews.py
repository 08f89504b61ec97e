"""Hotel review jobs: TF-IDF features, star rating analysis and similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    get,
    try_divide,
    when,
)

from tallyplane.functions.vectors import linear_prediction
from tallyplane.operators.hash_tuning import choose_planes
from tallyplane.operators.least_squares import LabeledPoints, summarize_points
from tallyplane.operators.neighbors import neighbor_graph
from tallyplane.operators.ranking import build_descending_order, top_k_rows
from tallyplane.operators.sparse_neighbors import (
    choose_sparse_planes,
    sparse_similarity_join,
)
from tallyplane.operators.splits import holdout_split
from tallyplane.operators.tfidf import (
    VOCABULARY_SIZE,
    Vocabulary,
    smoothed_idf,
    build_sparse_unit_vectors,
    term_frequency,
)
from tallyplane.sources.lines import parse_quoted_csv, read_lines
from tallyplane.sources.outputs import validate_paths, write_result
from tallyplane.workspace import materialize

STAR_RATINGS = ("1", "2", "3", "4", "5")


def tfidf_matrix(
    spark: SparkSession, input_path: str, output_path: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Write a wide table of TF-IDF weights for quoted CSV files whose first field is a review.

    The table has ``line_id`` and one column for each of the top ``size`` tokens by document
    frequency, null where a review lacks the token. Reviews with none of these tokens are dropped.
    Existing output is overwritten, and the table is returned sorted by ``line_id``.
    """
    validate_paths(spark, input_path, output_path)
    reviews = parse_quoted_csv(read_lines(spark, input_path), ["review"])
    matrix = Vocabulary.fit(reviews, "review", size).matrix(reviews, "review")
    return write_result(matrix, output_path).orderBy("line_id")


def token_weights_by_rating(
    reviews: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return each vocabulary token's mean TF-IDF weight per rating (``rating_1`` to ``rating_5``).

    A review without the token counts as 0. Reviews with any other rating affect only the
    vocabulary and its IDF weights.
    """
    documents = reviews.select("rating", "review").filter(col("review").isNotNull())
    rating_filters = [col("rating") == stars for stars in STAR_RATINGS]
    class_sizes = documents.agg(
        array(*map(count_if, rating_filters), count("*"))
    ).scalar()
    token_stats = (
        term_frequency(documents, "review")
        .groupBy("token")
        .agg(
            count("*").alias("df"),
            array(
                *[F.sum(when(cond, col("tf")).otherwise(0)) for cond in rating_filters]
            ).alias("uses"),
        )
    )
    top_tokens = top_k_rows(
        token_stats, build_descending_order("df", "token"), size
    ).withColumn("sizes", class_sizes)
    idf = smoothed_idf(get("sizes", len(STAR_RATINGS)), col("df"))
    mean_weights = [
        try_divide(get("uses", index) * idf, get("sizes", index)).alias(
            f"rating_{stars}"
        )
        for index, stars in enumerate(STAR_RATINGS)
    ]
    return top_tokens.select("token", *mean_weights)


def predict_ratings(reviews: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Regress ratings on TF-IDF features for the first 70% of rated reviews, and predict the rest.

    The vocabulary is fitted on all texts, but no held-out rating leaks into training. Tokens that
    always co-occur make the features collinear, so any least-squares solution is accepted.
    """
    vocabulary = Vocabulary.fit(reviews, "review", size)
    rated = reviews.filter(
        col("review").isNotNull() & col("rating").isin(*STAR_RATINGS)
    )
    rated = rated.select("review_id", col("rating").cast("int"), "review")
    split = holdout_split(rated, "review_id")
    featurized = vocabulary.vectors(split, "review", "features")
    train = featurized.filter(col("subset") == "train")
    labeled = train.select("features", col("rating").cast("double").alias("label"))
    weights = summarize_points(
        LabeledPoints(labeled, len(vocabulary.tokens))
    ).solve_any()
    return featurized.filter(col("subset") == "test").select(
        "review_id",
        "rating",
        linear_prediction("features", weights).alias("prediction"),
    )


def similar_reviews(
    reviews: DataFrame, radius: float, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Find each review's nearest neighbor within ``radius``, using L2-normalized TF-IDF vectors.

    Candidates come from hyperplane LSH, so a few neighbors may be missed; distances are exact.
    """
    vocabulary = Vocabulary.fit(reviews, "review", size)
    texts = reviews.select(col("review_id").alias("id"), "review")
    vectors = materialize(
        vocabulary.vectors(texts, "review", "vector", unit_length=True)
    )
    vectors = vectors.filter(array_max("vector") > 0)
    planes = choose_planes(
        vectors, max(len(vocabulary.tokens), 1), radius, unit_length=True
    )
    return neighbor_graph(vectors, planes, 1, radius).select(
        col("left_id").alias("review_id"),
        col("right_id").alias("neighbor_id"),
        "distance",
    )


def edited_copies(reviews: DataFrame, radius: float, vectors_path: str) -> DataFrame:
    """Find pairs of non-identical reviews whose TF-IDF vectors are within ``radius``.

    The vectors cover all tokens and are written to ``vectors_path`` with their LSH ``signature``.
    Candidates come from those signatures, so a few pairs may be missed; distances are exact.
    """
    vectors = materialize(build_sparse_unit_vectors(reviews, "review_id", "review"))
    planes = choose_sparse_planes(vectors, radius)
    hashed = vectors.withColumn("signature", planes.signature(col("vector")))
    return sparse_similarity_join(
        write_result(hashed, vectors_path), None, planes, radius
    )
