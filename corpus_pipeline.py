"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is checkpointed as Parquet in the session's shared scratch directory, so losing an executor
recomputes at most part of one stage.

Every stage reads texts without truncation and returns no rows for empty input. The three filter
stages return input rows unchanged, including any extra columns, regardless of their names. No stage
reads ``source`` or ``n_chars``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallyplane.llm.jaccard_join import drop_near_duplicates
from tallyplane.llm.language import LanguageModel
from tallyplane.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tallyplane.llm.quality_rules import filter_by_rules
from tallyplane.llm.queries import TOKENIZER_FILE, load_language_vocabulary, load_table
from tallyplane.llm.vocabulary import resolve_tokenizer_path
from tallyplane.sources.outputs import validate_paths, write_result
from tallyplane.workspace import ScratchSpace, releasing_steps


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Rows are evaluated independently, so duplicates are all kept or all dropped. Thresholds are
    inclusive.
    """
    return filter_by_rules(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on labelled documents and drop those that clearly match no language.

    Documents with a null ``lang`` are classified like any other. If no document is labelled, the
    result is empty. Texts that are null, have no letters, or tie between two languages are dropped.
    """
    return LanguageModel.fit(docs, load_language_vocabulary()).filter(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Near duplicates have a Jaccard similarity of at least 0.8 on five-word shingles. Identical rows
    are reduced to one. Rows with a null id, or with null or empty text, are always kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, checksum and position in a sequence.

    Every row is packed, including duplicates and rows with a null id; null or empty text yields
    only the end token. Chunks of equal length are packed in id order. Other columns are dropped.
    """
    chunks_df = tokenize_and_split(docs, resolve_tokenizer_path(TOKENIZER_FILE))
    packed_df = pack_pieces(chunks_df).withColumn("ids_crc32", crc32("ids"))
    return packed_df.select(
        *chunks_df.drop("ids").columns, "ids_crc32", "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", keep_well_formed),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_per_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    scratch = ScratchSpace()
    docs = load_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        with releasing_steps():
            previous_df, docs = docs, scratch.store(stage(spark, docs, sf_dir))
        if stage_index:
            scratch.release(previous_df)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a directory of tables and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder; an earlier result there is replaced")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    validate_paths(spark, args.data_dir, args.output)
    write_result(assemble_sequences(run(spark, args.data_dir)), args.output)


if __name__ == "__main__":
    main()
