"""Term counts, document frequencies and TF-IDF weights.

A document is a row whose text is not null, even if it has no tokens. A weight is the token's raw
count times ``ln((N + 1) / (df + 1))``. Terms are counted within each row, so documents are never
shuffled: only per-token totals are, after a partial aggregation that avoids skew on common tokens.
Operators that take ``text_col`` replace that column and keep all others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    get,
    lit,
    log,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyplane.functions.fields import evaluate_once, quote_name
from tallyplane.functions.text import tokens
from tallyplane.functions.vectors import vector_literal
from tallyplane.operators.joins import lookup_join
from tallyplane.operators.ranking import (
    build_descending_order,
    top_k_per_group,
    top_k_rows,
)
from tallyplane.sources.outputs import write_result
from tallyplane.workspace import materialize, create_local_df

# Default vocabulary size, and the rounding precision of wide-format output.
VOCABULARY_SIZE = 100
DECIMAL_PLACES = 3
# The vocabulary is sent to every task, so its size is capped.
MAX_VOCABULARY_SIZE = 10_000

# Sentinel (real tokens are never empty). Added once per document to get N in the same pass as df.
_ALL_DOCUMENTS_TOKEN = ""
_VOCABULARY_SCHEMA = "token string, idf double"


def smoothed_idf(n_docs: Column, doc_freq: Column) -> Column:
    """Compute the smoothed IDF, which is non-negative and 0 for a term found in every document."""
    return log((n_docs + 1) / (doc_freq + 1))


def count_documents(documents: DataFrame, text_col: str) -> DataFrame:
    """Return a single row with ``n_docs``, the number of documents."""
    return documents.agg(F.count(text_col).alias("n_docs"))


def term_frequency(
    documents: DataFrame, text_col: str, among: Sequence[str] | None = None
) -> DataFrame:
    """Count each ``token`` per document as ``tf``, restricted to those in ``among`` if given."""
    doc_tokens = tokens(text_col)
    if among is not None:
        doc_tokens = F.filter(doc_tokens, lambda token: token.isin(list(among)))
    # Run-length encode the sorted tokens: each count is the gap between consecutive run boundaries.
    boundaries_sql = "filter(sequence(0, size(_sorted)), i -> NOT get(_sorted, i) <=> get(_sorted, i - 1))"
    runs = (
        documents.withColumn("_sorted", sort_array(doc_tokens))
        .withColumn("_edges", expr(boundaries_sql))
        .select("*", posexplode_outer("_edges").alias("_run", "_start"))
        .filter(col("_start") < F.size("_sorted"))
    )
    return runs.select(
        *_non_text_columns(documents, text_col),
        get("_sorted", "_start").alias("token"),
        (get("_edges", col("_run") + 1) - col("_start")).cast("bigint").alias("tf"),
    )


def document_frequency(documents: DataFrame, text_col: str, *keys: str) -> DataFrame:
    """Count the documents containing each ``token`` as ``df``, per group if keys are given."""
    doc_tokens = documents.select(
        *keys, explode(array_distinct(tokens(text_col))).alias("token")
    )
    return doc_tokens.groupBy(*keys, "token").agg(F.count("*").alias("df"))


def build_sparse_unit_vectors(
    documents: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return each document's ``id`` and L2-normalized sparse TF-IDF ``vector`` over all tokens.

    A token's index is its 64-bit hash, so no vocabulary is collected. Documents with identical
    token counts are deduplicated, keeping the smallest id. Zero vectors are dropped.
    """
    texts = documents.select(col(id_col).alias("id"), text_col)
    n_docs = count_documents(texts, text_col).first().n_docs
    terms = term_frequency(texts, text_col).select(
        "id", xxhash64("token").alias("index"), "tf"
    )
    terms = materialize(terms)
    doc_freqs = materialize(terms.groupBy("index").agg(F.count("*").alias("df")))
    weight = (col("tf") * smoothed_idf(lit(n_docs), col("df"))).alias("weight")
    deduplicated = (
        lookup_join(terms, doc_freqs, ["index"], usage=doc_freqs)
        .groupBy("id")
        .agg(sort_array(collect_list(struct("index", "tf", weight))).alias("terms"))
        .groupBy("terms")
        .agg(F.min("id").alias("id"))
        .withColumn(
            "length",
            evaluate_once(
                expr("sqrt(aggregate(terms.weight, 0D, (s, w) -> s + w * w))")
            ),
        )
    )
    values = transform("terms.weight", lambda value: value / col("length")).alias(
        "values"
    )
    vector = struct(col("terms.index").alias("indices"), values).alias("vector")
    return deduplicated.filter(col("length") > 0).select("id", vector)


def inverse_document_frequency(documents: DataFrame, text_col: str) -> DataFrame:
    """Return ``token``, ``df``, ``n_docs`` and ``idf`` for every token in the corpus."""
    return (
        document_frequency(documents, text_col)
        .withColumn("n_docs", count_documents(documents, text_col).scalar())
        .withColumn("idf", smoothed_idf(col("n_docs"), col("df")))
    )


def select_top_vocabulary(
    documents: DataFrame, text_col: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the top tokens by document frequency: ``token``, ``df`` and the rank ``token_no``."""
    doc_freqs = document_frequency(documents, text_col)
    return top_k_rows(
        doc_freqs, build_descending_order("df", "token"), size, "token_no"
    )


def extract_keywords(
    documents: DataFrame, id_col: str, text_col: str, k: int
) -> DataFrame:
    """Return each document's top ``k`` tokens by ``tf_idf``, with no vocabulary size limit."""
    idf = materialize(inverse_document_frequency(documents, text_col).drop("n_docs"))
    counts = term_frequency(documents.select(id_col, text_col), text_col)
    weights = lookup_join(counts, idf, ["token"], usage=idf.drop("idf")).select(
        id_col, "token", (col("tf") * col("idf")).alias("tf_idf")
    )
    return top_k_per_group(
        weights, [id_col], build_descending_order("tf_idf", "token"), k, "keyword_no"
    )


@dataclass(frozen=True)
class Vocabulary:
    """A bounded list of tokens in ascending order, each with its inverse document frequency."""

    tokens: tuple[str, ...]
    idfs: tuple[float, ...]

    @classmethod
    def fit(
        cls, documents: DataFrame, text_col: str, size: int = VOCABULARY_SIZE
    ) -> Vocabulary:
        """Learn the top ``size`` tokens by document frequency, breaking ties by ascending token."""
        if not 0 < size <= MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"A vocabulary holds from 1 to {MAX_VOCABULARY_SIZE} tokens"
            )
        doc_tokens = array_prepend(
            array_distinct(tokens(text_col)), _ALL_DOCUMENTS_TOKEN
        )
        counts = (
            documents.select(explode(doc_tokens).alias("token"))
            .groupBy("token")
            .count()
        )
        top_counts = dict(
            top_k_rows(
                counts, build_descending_order("count", "token"), size + 1
            ).collect()
        )
        idf = smoothed_idf(
            lit(top_counts.pop(_ALL_DOCUMENTS_TOKEN, 0)).cast("bigint"), col("df")
        )
        doc_freqs = create_local_df(
            documents.sparkSession, top_counts.items(), "token string, df bigint"
        )
        return cls._from_table(doc_freqs.withColumn("idf", idf))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a vocabulary written by ``save``."""
        return cls._from_table(spark.read.schema(_VOCABULARY_SCHEMA).parquet(path))

    @classmethod
    def _from_table(cls, table: DataFrame) -> Vocabulary:
        rows = sorted(table.take(MAX_VOCABULARY_SIZE + 1))
        if len(rows) > MAX_VOCABULARY_SIZE:
            raise ValueError(f"A vocabulary holds at most {MAX_VOCABULARY_SIZE} tokens")
        return cls(tuple(row.token for row in rows), tuple(row.idf for row in rows))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``token`` and ``idf`` as a Parquet table, overwriting any existing one."""
        write_result(self._table(spark).coalesce(1), path)

    def weights(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Return ``token`` and ``tf_idf`` in long format for each document's vocabulary tokens."""
        counts = term_frequency(documents, text_col, among=self.tokens)
        weight = (col("tf") * col("idf")).alias("tf_idf")
        return counts.join(
            broadcast(self._table(documents.sparkSession)), "token"
        ).select(*_non_text_columns(documents, text_col), "token", weight)

    def pivot(self, weights: DataFrame, id_col: str) -> DataFrame:
        """Pivot long-format ``weights`` into the wide format described in ``matrix``."""
        self._check_column_names([id_col])
        if not self.tokens:
            return weights.select(id_col).limit(0)
        # Without the repartition, the pivot would shuffle twice: by id and token, and then by id.
        return (
            weights.withColumn("tf_idf", F.round("tf_idf", DECIMAL_PLACES))
            .repartition(id_col)
            .groupBy(id_col)
            .pivot("token", list(self.tokens))
            .agg(first("tf_idf"))
        )

    def matrix(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Return the weights in wide format, with one column per token, without a shuffle.

        Weights are rounded to three decimal places and are null for absent tokens. Documents that
        contain no vocabulary token are dropped.
        """
        self._check_column_names(documents.drop(text_col).columns)
        if not self.tokens:
            return documents.drop(text_col).limit(0)

        def compute_weight(count: Column, idf: Column) -> Column:
            return when(count > 0, F.round(count * idf, DECIMAL_PLACES))

        token_exprs = [
            f"_cells[{i}] AS {quote_name(token)}" for i, token in enumerate(self.tokens)
        ]
        return (
            self._with_counts(documents, text_col)
            .withColumn("_counts", evaluate_once(vector_to_array("_counts")))
            .filter(array_max("_counts") > 0)
            .withColumn(
                "_cells", zip_with("_counts", vector_literal(self.idfs), compute_weight)
            )
            .selectExpr(*_non_text_columns(documents, text_col), *token_exprs)
        )

    def vectors(
        self,
        documents: DataFrame,
        text_col: str,
        output_col: str,
        *,
        unit_length: bool = False,
    ) -> DataFrame:
        """Dense form: one ``array<double>`` of weights for every row, with 0 for absent tokens."""
        if not self.tokens:
            return documents.drop(text_col).withColumn(
                output_col, array().cast("array<double>")
            )
        idf_scaler = ElementwiseProduct(
            scalingVec=self.idfs, inputCol="_counts", outputCol="_weights"
        )
        weighted = idf_scaler.transform(self._with_counts(documents, text_col))
        vector_col = "_weights"
        if unit_length:
            weighted = Normalizer(inputCol="_weights", outputCol="_unit").transform(
                weighted
            )
            vector_col = "_unit"
        return weighted.select(
            *_non_text_columns(documents, text_col),
            vector_to_array(vector_col).alias(output_col),
        )

    def _table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, zip(self.tokens, self.idfs), _VOCABULARY_SCHEMA)

    def _with_counts(self, documents: DataFrame, text_col: str) -> DataFrame:
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(self.tokens), "_tokens", "_counts"
        )
        doc_tokens = coalesce(tokens(text_col), array())
        return vectorizer.transform(documents.withColumn("_tokens", doc_tokens))

    def _check_column_names(self, names: Sequence[str]) -> None:
        for name in names:
            if name.lower() in self.tokens:
                raise ValueError(
                    f"Column {name} has the name of a token; add an underscore to it"
                )


def _non_text_columns(documents: DataFrame, text_col: str) -> list[str]:
    return [quote_name(name) for name in documents.drop(text_col).columns]
