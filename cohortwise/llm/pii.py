"""Replace personal data (PII) with consistent surrogates, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.frames import (
    column,
    insert_end_offsets,
    interleave,
    let,
    salted_join,
    stored,
    unpack_row,
    pack_row,
)
from cohortwise.llm.pii_patterns import (
    normalise_entity,
    gender_votes,
    has_mentions,
    classify_mention,
    mention_pattern,
)
from cohortwise.llm.surrogates import apply_mention_format, generate_surrogate
from cohortwise.runtime import materialise

SPANS_SCHEMA = "array<struct<kind:string,start:int,length:int>>"


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` that is not a real value.

    Each iteration generates a candidate for every pending entity. A candidate is rejected if it
    collides with a real value, an assigned surrogate or the candidate for a smaller value, and the
    entity is then retried. If the input has a ``vote`` column from `gender_votes`, an entity's
    gender is the rounded mean of its votes.
    """
    candidate = generate_surrogate(
        key, *map(F.col, ("kind", "value", "attempt", "gender"))
    )
    gender = F.round(F.avg("vote" if "vote" in entities.columns else F.lit(0)))
    pending = materialise(entities.groupBy("kind", "value").agg(gender.alias("gender")))
    reserved = pending.select("kind", F.col("value").alias("surrogate"))
    pending = pending.withColumn("attempt", F.lit(0))
    is_first = (
        F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value"))
        == 1
    )
    assigned = None
    while assigned is None or not pending.isEmpty():
        checked_candidates = materialise(
            pending.withColumn("surrogate", candidate)
            .join(
                reserved.withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left"
            )
            .withColumn("won", F.isnull("taken") & is_first)
        )
        accepted = checked_candidates.where("won").select("kind", "value", "surrogate")
        assigned = accepted if assigned is None else assigned.unionByName(accepted)
        reserved = reserved.unionByName(accepted.drop("value"))
        pending = checked_candidates.where("not won")
        pending = pending.selectExpr(
            "kind", "value", "gender", "attempt + 1 as attempt"
        )
    return assigned


def _split_at_mentions(docs: DataFrame, text_column: str) -> DataFrame:
    """Return documents with mentions, with a row id and text split into ``gaps`` and ``mentions``."""

    def split_text(pattern: Column) -> Column:
        mentions = F.regexp_extract_all(column(text_column), pattern, 0)
        return F.struct(
            F.split(column(text_column), pattern).alias("gaps"),
            mentions.alias("mentions"),
        )

    split_docs = docs.where(has_mentions(column(text_column))).select(
        F.monotonically_increasing_id().alias("row_no"),
        pack_row(docs, {text_column: F.lit("")}),
        let(mention_pattern(column(text_column)), split_text).alias("cut"),
    )
    return stored(split_docs, "mentions").select("row_no", "row", "cut.*")


def _identify_entities(mentions: DataFrame) -> DataFrame:
    classified = mentions.withColumn("kind", classify_mention(F.col("mention")))
    return classified.withColumn(
        "value", normalise_entity(F.col("kind"), F.col("mention"))
    )


def _build_replacements(split_docs: DataFrame, key: bytes) -> DataFrame:
    """Return each ``row_no`` with ``new``, its mentions' kinds and replacement texts in order."""
    mentions = _identify_entities(
        split_docs.select("row_no", F.posexplode("mentions").alias("at", "mention"))
    )
    votes = gender_votes(F.col("gaps"), F.col("mentions"))
    mention_votes = split_docs.select(
        F.inline(F.arrays_zip("mentions", votes)).alias("mention", "vote")
    )
    surrogates = assign_surrogates(_identify_entities(mention_votes), key)
    replacement = apply_mention_format(
        F.col("mention"), F.col("kind"), F.col("surrogate")
    )
    return (
        salted_join(mentions, surrogates, ["kind", "value"], F.col("row_no"))
        .select(
            "row_no", F.struct("at", "kind", replacement.alias("text")).alias("new")
        )
        .groupBy("row_no")
        .agg(F.sort_array(F.collect_list("new")).alias("new"))
    )


def replace_personal_data(
    docs: DataFrame, key: bytes, text_column: str = "text"
) -> DataFrame:
    """Replace PII in ``text_column`` with surrogates and add their kinds and spans as ``entities``.

    Detects names; street, e-mail and IP addresses; and phone, card, account and social security
    numbers. A given name's gender comes from a lookup list, falling back to the preceding titles.
    All mentions of an entity across the input get the same surrogate, each in its original format.
    Different entities never share a surrogate, and none equals a real value of its kind. The same
    ``key`` and entities produce the same surrogates. Spans use zero-based character offsets in the
    rewritten text.

    Only documents with mentions are stored and shuffled. They are written to the shared directory,
    and the key appears in the query plan, so treat both as being as sensitive as the input.

    All rows are returned, including duplicates, and no id column is required. Null, empty and
    PII-free texts are unchanged and have no entities. Texts are scanned in full. Other columns are
    preserved, except that an existing ``entities`` column is replaced. Empty input produces an
    empty result.
    """
    if not key:
        raise ValueError("the key may not be empty")

    def build_span(replacement: Column, end: Column) -> Column:
        length = F.length(replacement.text)
        return F.struct(replacement.kind, end - length, length)

    split_docs = _split_at_mentions(docs, text_column)
    gaps = F.col("gaps")
    texts = F.col("new.text")
    spans = F.zip_with(
        "new", F.slice(insert_end_offsets(gaps, texts), 1, F.size("new")), build_span
    )
    rewritten = unpack_row(
        split_docs.join(_build_replacements(split_docs, key), "row_no"),
        {text_column: interleave(gaps, texts), "entities": spans.cast(SPANS_SCHEMA)},
    )
    unchanged = docs.where(~has_mentions(column(text_column))).withColumn(
        "entities", F.array().cast(SPANS_SCHEMA)
    )
    return unchanged.union(rewritten)
