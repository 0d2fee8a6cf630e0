"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. The two classifiers are
trained on the labelled documents in that directory. Every stage except the last preserves its input columns.

Stages accept nulls, empty and very long texts, duplicate rows, extra columns and empty tables. See the
corresponding operators in `geocloak.llm` for the behaviour in each case.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.llm import jobs
from geocloak.llm.jaccard_join import drop_near_duplicates
from geocloak.llm.labels import quality_model, toxicity_model
from geocloak.llm.packing import pack_documents
from geocloak.llm.secrets import redact_secrets
from geocloak.llm.tables import read_corpus_table, saved, saved_for_now
from geocloak.llm.vocabularies import resolve_tokenizer_path
from geocloak.session import get_session
from geocloak.sources.results import write_results


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are treated as non-toxic."""
    return docs.filter(
        toxicity_model(*_read_training_tables(spark, sf_dir)).score("text")
        < jobs.TOXICITY_THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including those that contain no words."""
    return docs.filter(
        quality_model(*_read_training_tables(spark, sf_dir)).score("text")
        >= jobs.QUALITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. If `n_chars` is present, update it for modified texts."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    packed_df = pack_documents(
        docs,
        resolve_tokenizer_path(jobs.BPE_TOKENIZER_FILE),
        jobs.SEQUENCE_LENGTH,
        jobs.EOS_TOKEN_ID,
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", keep_one_per_group),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    Only the final output is kept in the shared directory, because intermediate outputs contain unredacted credentials.
    """
    docs, (*intermediate_stages, (_, final_stage)) = (
        read_corpus_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with ExitStack() as stack:
        for _, stage in intermediate_stages:
            docs = stack.enter_context(saved_for_now(stage(spark, docs, sf_dir)))
        return saved(final_stage(spark, docs, sf_dir))


def _read_training_tables(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_corpus_table(spark, sf_dir, "documents"), read_corpus_table(
        spark, sf_dir, "labels"
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the tables documents and labels",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder at which the packed pieces are published",
    )
    args = parser.parse_args()
    write_results(run(get_session(), args.data), args.output)


if __name__ == "__main__":
    main()
