"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. Every stage but the
last preserves its input columns, whatever their names; the last uses only the id and text. All stages process texts of
any length without truncation, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm import jaccard_join, language_id, mixing, packing, queries, secret_scan
from lapwise.session import build_session
from lapwise.sources import files
from lapwise.sources.parquet import table_path
from lapwise.sources.workspace import IterationCheckpoint, eager_shuffle_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently classified as one of the corpus languages.

    The classifier is trained on the documents' ``lang`` labels, plus the optional ``language_samples`` table (``text``,
    ``lang``). If there are no labels, every text containing a letter is kept and a warning is issued. Duplicate rows
    are either all kept or all dropped.
    """
    labelled_df = docs.select("text", "lang")
    if files.exists(spark, samples_path := table_path(sf_dir, "language_samples")):
        labelled_df = labelled_df.unionByName(
            spark.read.parquet(samples_path).select("text", "lang")
        )
    return language_id.filter_by_language(
        docs, language_id.train(labelled_df), min_score=0.8
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Texts that are null or contain no words are kept. Identical rows are reduced to one.
    """
    return jaccard_join.drop_similar_documents(docs, words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. All rows are kept, including null texts."""
    redacted_df = secret_scan.redact_secrets(
        docs, names=secret_scan.find_common_identifiers(docs)
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, in shuffled order. Copies keep the document's id.

    A null source has weight 1, a null text is treated as empty, and duplicate rows get the same random draw.
    """
    return mixing.replicate(docs, queries.source_rates(docs), numbered=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each tokenised chunk of each copy a position in a training sequence. A null text is treated as empty."""
    return packing.pack(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output as Parquet for the next to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
