"""Detect and redact secrets: regexes find candidates, and a random forest drops false positives.

The fitted forest is embedded as a literal, so a scan is a single projection of built-in functions.
"""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortwise.llm.frames import (
    column,
    constant,
    insert_end_offsets,
    interleave,
    let,
    unpack_row,
    pack_row,
)
from cohortwise.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    CANDIDATE_PREFIX_PATTERN,
    features,
)
from cohortwise.runtime import collect_bounded, materialise, new_shared_path

MAX_NODES = 100_000
TREES_SCHEMA = (
    "array<array<struct<feature:int,threshold:double,low:int,high:int,share:double>>>"
)
FINDINGS_SCHEMA = "array<struct<start:int,length:int,score:double,is_secret:boolean>>"


@dataclass(frozen=True)
class SecretForest:
    """A random forest as root-first node lists. Leaves hold only ``share``, the positive rate."""

    trees: list[list[dict]]
    depth: int

    def score(self, feature_array: Column) -> Column:
        """Return the secret probability for an array of `features`, averaged over all trees."""

        def predict_probability(values: Column) -> Column:
            def add_tree_score(acc: Column, tree: Column) -> Column:
                def descend(node: Column, _: Column) -> Column:
                    goes_left = values[node.feature] <= node.threshold
                    child = F.when(goes_left, node.low).otherwise(node.high)
                    return F.coalesce(tree[child], node)

                levels = F.array_repeat(F.lit(0), self.depth)
                return acc + F.aggregate(levels, tree[0], descend).share

            return F.aggregate(
                constant(self.trees, TREES_SCHEMA), F.lit(0.0), add_tree_score
            ) / len(self.trees)

        return let(feature_array, predict_probability)


def _parse_node(node: Row) -> dict:
    if node.leftChild < 0:
        return {"share": sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1)}
    return {
        "feature": node.split.featureIndex,
        "threshold": node.split.leftCategoriesOrThreshold[0],
        "low": node.leftChild,
        "high": node.rightChild,
    }


def fit_secret_forest(
    findings: DataFrame,
    trees: int = 24,
    depth: int = 9,
    max_training_rows: int = 100_000,
    seed: int = 0,
) -> SecretForest:
    """Fit on findings with ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    At most ``max_training_rows`` rows are sampled by content hash. Unlabelled findings are skipped.
    With no labelled findings, false positives cannot be ruled out, so every score is 1.
    """
    spark = findings.sparkSession
    input_columns = ["value", "before", "after", "path"]
    sample = materialise(
        findings.where("is_secret is not null")
        .select(*input_columns, F.col("is_secret").cast("double").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), *input_columns, "label"))
        .limit(max_training_rows)
    )
    if sample.isEmpty():
        return SecretForest([[{"share": 1.0}]], 0)
    vectors = array_to_vector(features(*map(F.col, input_columns))).alias("features")
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.4",
        seed=seed,
    )
    folder = new_shared_path(spark, "secret-forest")
    classifier.fit(materialise(sample.select(vectors, "label"))).save(folder)
    rows = collect_bounded(
        spark.read.parquet(f"{folder}/data"), MAX_NODES, "nodes in the forest"
    )
    nodes_by_tree = [[] for _ in range(trees)]
    for row in sorted(rows, key=lambda row: row.nodeData.id):
        nodes_by_tree[row.treeID].append(_parse_node(row.nodeData))
    return SecretForest(nodes_by_tree, depth)


def _scan_text(
    text: Column, path: Column, forest: SecretForest, threshold: float, mask: str
) -> Column:
    """Return a struct of the redacted ``text`` and its ``findings``."""

    def score_match(match: Column, before: Column, after: Column) -> Column:
        prefix = F.regexp_extract(match, CANDIDATE_PREFIX_PATTERN, 0)
        value = F.regexp_replace(match, CANDIDATE_PREFIX_PATTERN, "")
        before = F.concat(F.right(before, F.lit(CONTEXT_CHARS)), prefix)
        return F.struct(
            prefix.alias("lead"),
            value.alias("value"),
            forest.score(features(value, before, after, path)).alias("score"),
        )

    def build_finding(match: Column, end: Column) -> Column:
        length = F.length(match.value)
        return F.struct(end - length, length, match.score, match.score >= threshold)

    def redact_match(match: Column) -> Column:
        return F.concat(
            match.lead, F.when(match.score >= threshold, mask).otherwise(match.value)
        )

    def build_result(text: Column, findings: Column) -> Column:
        return F.struct(
            text.alias("text"), findings.cast(FINDINGS_SCHEMA).alias("findings")
        )

    def redact_text(matches: Column, gaps: Column) -> Column:
        ends = F.slice(insert_end_offsets(gaps, matches), 1, F.size(matches))
        return let(
            F.transform(
                matches, lambda match, i: score_match(match, gaps[i], gaps[i + 1])
            ),
            lambda scored: build_result(
                interleave(gaps, F.transform(scored, redact_match)),
                F.zip_with(scored, ends, build_finding),
            ),
        )

    def redact_if_matched(matches: Column) -> Column:
        redacted = let(
            F.split(text, CANDIDATE_PATTERN), lambda gaps: redact_text(matches, gaps)
        )
        return F.when(F.size(matches) > 0, redacted).otherwise(
            build_result(text, F.array())
        )

    return let(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), redact_if_matched
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    text: str = "text",
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Mask the secrets in ``text`` and add a ``findings`` column with every classified candidate.

    Each finding has a zero-based ``start`` and ``length`` in the original text, a ``score`` and
    ``is_secret`` (``score >= threshold``), but never the matched value. ``path`` optionally names a
    column with each document's source path. Texts are scanned in full, without a shuffle.

    All rows are returned, including duplicates. Null, empty and clean texts are unchanged and have
    no findings, and a null path is ignored. Other columns pass through, except that an existing
    ``findings`` column is overwritten. Empty input produces empty output.
    """
    path_column = column(path).cast("string") if path else F.lit("")
    scan_result = _scan_text(column(text), path_column, forest, threshold, mask)
    scanned = docs.select(pack_row(docs), F.inline(F.array(scan_result)))
    return unpack_row(scanned, {text: F.col("text"), "findings": F.col("findings")})
