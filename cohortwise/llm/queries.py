"""Predefined queries that take ``(spark, folder)`` and apply each operator to a corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import (
    impact_search,
    mixing,
    nearest,
    packing,
    pieces,
    pii,
    quality,
    secret_scan,
    simhash,
)
from cohortwise.llm.secret_examples import generate_starter_findings

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
QUALITY_THRESHOLD = 0.7
SHARDS = 16
SURROGATE_KEY_SETTING = "spark.cohortwise.surrogates.secret"
# This key is public, so its surrogates are open to dictionary attacks. Set your own for real data.
PUBLIC_SURROGATE_KEY = "public demonstration key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest doc_id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, folder, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> quality.QualityModel:
    """Fit a quality classifier on text and recorded length, excluding the 25% holdout set."""
    labels = read_table(spark, folder, "labels").where(~_is_held_out())
    length = F.coalesce("n_chars", F.length("text"))
    return quality.fit_quality_model(docs, labels, metadata=[length])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(
        docs, quality_model(spark, docs, folder), QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their positions.

    The key is read from ``spark.cohortwise.surrogates.secret`` and defaults to the public demo key.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY).encode()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, key).withColumn(
        "n_entities", F.size("entities")
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """Mask secrets with a forest trained on synthetic findings, using ``source`` as the path."""
    forest = secret_scan.fit_secret_forest(generate_starter_findings(docs.sparkSession))
    return secret_scan.scan_secrets(docs, forest, path="source")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's redacted text, candidate findings and number of secrets."""
    n_secrets = F.size(F.filter("findings", lambda finding: finding.is_secret)).alias(
        "n_secrets"
    )
    redacted = redact_documents(read_table(spark, folder, "documents"))
    return redacted.select("doc_id", "text", "findings", n_secrets)


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by integer inner product for every 100th embedding."""
    vectors = read_table(spark, folder, "embeddings")
    index = impact_search.build_impact_index(vectors, scale=1024)
    return impact_search.top_inner_products(
        index, vectors.where("vec_id % 100 = 0"), k=10
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return 5 approximate nearest neighbours by cosine similarity for every 50th embedding."""
    vectors = read_table(spark, folder, "embeddings")
    index = nearest.build_graph_index(vectors)
    return nearest.nearest_neighbours(index, vectors.where("vec_id % 50 = 0"), k=5)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes, returning their sizes and checksums too.

    ``law`` is ``bytes``. Packing is not stable when shards are added, so ``grown_shard`` is null.
    """
    return packing.assign_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def plan_source_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of the word count in up to two passes, cycling source weights 3, 1, 2."""
    return mixing.mix_sources(
        docs, mixing.repeating_weights([3, 1, 2]), volume=1.5, max_passes=2
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count the mix uses from each document, with its source's size and target."""
    return plan_source_mix(read_table(spark, folder, "documents")).usage()


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id, source, sampled piece ids, piece count and round-trip flag."""
    encoded = pieces.encode_pieces(docs, pieces.load_vocabulary())
    n_pieces = F.array_size("piece_ids").alias("n_pieces")
    return encoded.select("doc_id", "source", "piece_ids", n_pieces, "lossless")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as sampled SentencePiece ids, with a round-trip check."""
    return encode_documents(read_table(spark, folder, "documents"))
