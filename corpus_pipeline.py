"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, including extra ones. Empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import quality, queries, simhash
from cohortwise.llm.frames import stored, unpack_row, pack_row
from cohortwise.runtime import build_session


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, using a classifier fitted on ``sf_dir`` labels.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    model = queries.quality_model(spark, docs, sf_dir)
    return quality.filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest doc_id (nulls last).

    Identical rows count as duplicates, and all texts without words form one cluster.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute n_chars for affected rows. Keep all rows, even with null text."""
    redacted = queries.redact_documents(docs.select(pack_row(docs), "text", "source"))
    has_secret = F.exists("findings", lambda finding: finding.is_secret)
    n_chars = F.when(has_secret, F.length("text")).otherwise(F.col("row.n_chars"))
    return unpack_row(redacted, {"text": F.col("text"), "n_chars": n_chars})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source has its target share of words.

    Null is treated as a separate source, duplicate rows are counted individually, and texts
    without words are excluded.
    """
    return queries.plan_source_mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as sampled SentencePiece IDs: null for null text, empty for empty text."""
    return queries.encode_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a folder of tables, and write the encoded rows to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="where to write the result as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
