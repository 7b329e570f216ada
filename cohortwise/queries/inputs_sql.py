"""Shared DuckDB SQL fragments for the reference queries. They favour readability over speed."""

from collections.abc import Sequence

from cohortwise.schema import FEATURES, MEASUREMENT_TYPES, ZERO_AS_MISSING_COLUMNS

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_PATTERN = "[+-]?[0-9]+"


def each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def number(text_expr: str, type_name: str) -> str:
    """Strictly cast a string to a finite ``int`` or ``double``, or null if it is invalid."""
    pattern = INTEGER_PATTERN if type_name == "int" else DECIMAL_PATTERN
    cast_expr = f"TRY_CAST({text_expr} AS {type_name})"
    return f"if(regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def cells(source: str, columns: Sequence[str], select_prefix: str = "") -> str:
    """Unpivot columns into ``column_name`` and ``value``, replacing non-finite values with null."""
    value_expr = "CASE WHEN isfinite(@) THEN @::DOUBLE END"
    select_template = f"SELECT {select_prefix} '@' AS column_name, {value_expr} AS value FROM {source}"
    return f"({each(select_template, columns, ' UNION ALL ')})"


def marked(source: str, columns: Sequence[str]) -> str:
    """Replace 0, NaN and infinities with null in the given columns."""
    replacements = each("CASE WHEN isfinite(@) AND @ <> 0 THEN @ END AS @", columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {source})"


def filled(
    source: str, columns: Sequence[str], statistic: str = "median", donor: str = ""
) -> str:
    """Impute nulls with a statistic computed on ``donor``, which defaults to ``source``."""
    impute_template = f"coalesce(@::DOUBLE, (SELECT {statistic}(@::DOUBLE) FROM {donor or source})) AS @"
    return f"(SELECT * REPLACE ({each(impute_template, columns)}) FROM {source})"


def data_lines(table: str) -> str:
    """Split each CSV line into a list of trimmed ``cells``, skipping headers and empty lines."""
    return f"""(
        SELECT * EXCLUDE (lines, text),
               trim(string_split(lines[1], ',')[1], ' "') = '' AS indexed,
               [trim(cell, ' "') FOR cell IN string_split(text, ',')] AS cells
        FROM (SELECT *, unnest(lines) AS text, generate_subscripts(lines, 1)::INT AS line_no
              FROM (SELECT * EXCLUDE (csv_text), regexp_split_to_array(csv_text, '\\r?\\n') AS lines
                    FROM {table}))
        WHERE line_no > 1 AND text <> '')"""


def tree_scores(source: str, model_filter: str = "model_name = 'served'") -> str:
    """Score each row once per selected tree model, adding ``probability`` and ``prediction``."""
    feature_value = (
        f"CASE node.feature {each("WHEN '@' THEN walk.@::DOUBLE", FEATURES, ' ')} END"
    )
    return f"""(
        WITH RECURSIVE
        scored_rows AS MATERIALIZED (SELECT * FROM {source}),
        tree_nodes AS MATERIALIZED (
            SELECT model_name, tree_key, unnest(nodes) AS node,
                   generate_subscripts(nodes, 1)::INT - 1 AS place
            FROM model_trees WHERE {model_filter}),
        walk AS (
            SELECT DISTINCT {each("@", FEATURES)}, tree_key, 0 AS place
            FROM scored_rows JOIN model_trees ON {model_filter}
            UNION ALL
            SELECT {each("@", FEATURES)}, tree_key,
                   CASE WHEN {feature_value} IS NULL OR isnan({feature_value}) THEN node.if_missing
                        WHEN {feature_value} < node.threshold THEN node.if_below
                        ELSE node.if_not_below END
            FROM walk JOIN tree_nodes USING (tree_key, place) WHERE node.feature IS NOT NULL),
        points AS (
            SELECT {each("@", FEATURES)}, model_name,
                   CASE WHEN model_name = 'forest' THEN avg(node.leaf_value)
                        ELSE 1 / (1 + exp(-sum(node.leaf_value))) END AS probability
            FROM walk JOIN tree_nodes USING (tree_key, place) WHERE node.feature IS NULL
            GROUP BY {each("@", FEATURES)}, model_name)
        SELECT s.*, model_name, probability, (probability > 0.5)::INT AS prediction
        FROM scored_rows s
        JOIN points p ON {each("s.@ IS NOT DISTINCT FROM p.@", FEATURES, " AND ")})"""


def gaussian_model(observations: str) -> str:
    """Fit Gaussian naive Bayes parameters on rows of ``class``, ``column_name`` and ``value``."""
    return f"""(
        WITH observations AS MATERIALIZED (SELECT * FROM {observations})
        SELECT class, column_name, count(*) AS n,
               count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS prior,
               avg(value) AS mean,
               var_pop(value) + 1e-9 * (SELECT max(v) FROM (
                   SELECT var_pop(value) AS v FROM observations GROUP BY column_name)) AS variance
        FROM observations GROUP BY class, column_name)"""


def gaussian_scores(model: str, records: str, key: str) -> str:
    """Compute the class 1 ``probability`` and ``prediction`` per ``key`` from unpivoted records."""
    return f"""(
        SELECT {key}, sum(weight) FILTER (class = 1) / sum(weight) AS probability,
               first(class ORDER BY score DESC, class) AS prediction
        FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY {key})) AS weight
              FROM (SELECT {key}, class,
                           ln(max(prior)) - sum(ln(variance) + (value - mean) ** 2 / variance) / 2
                               AS score
                    FROM {records} JOIN {model} USING (column_name) GROUP BY ALL))
        GROUP BY ALL)"""


def class_report(predictions: str) -> str:
    """Build a classification report from rows of ``model_name``, ``outcome`` and ``prediction``."""
    metrics = ("precision_score", "recall_score", "f1_score")
    return f"""(
        WITH scored AS MATERIALIZED (SELECT model_name, outcome, prediction FROM {predictions}),
        classes AS (
            SELECT model_name, class::VARCHAR AS row_name,
                   count_if(outcome = class AND prediction = class) AS hits,
                   count_if(outcome = class)::BIGINT AS support,
                   coalesce(hits / nullif(count_if(prediction = class), 0), 0) AS precision_score,
                   coalesce(hits / nullif(support, 0), 0) AS recall_score,
                   coalesce(2 * precision_score * recall_score
                            / nullif(precision_score + recall_score, 0), 0) AS f1_score
            FROM scored JOIN (SELECT model_name, outcome AS class FROM scored
                              UNION SELECT model_name, prediction FROM scored) USING (model_name)
            GROUP BY model_name, class)
        SELECT model_name, row_name, {each("@", metrics)}, support FROM classes
        UNION ALL SELECT model_name, 'macro avg', {each("avg(@)", metrics)}, sum(support)::BIGINT
        FROM classes GROUP BY 1
        UNION ALL SELECT model_name, 'weighted avg',
                         {each("sum(@ * support) / sum(support)", metrics)}, sum(support)::BIGINT
        FROM classes GROUP BY 1
        UNION ALL SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support),
                         sum(support)::BIGINT
        FROM classes GROUP BY 1)"""


_CELL = {
    name: f"cells[{position}]" for position, name in enumerate(MEASUREMENT_TYPES, 1)
}
_VALUE = {
    name: number(_CELL[name], type_name)
    for name, type_name in MEASUREMENT_TYPES.items()
}
_ERROR_CASES = " ".join(
    f"WHEN {_CELL[c]} <> '' AND {_VALUE[c]} IS NULL THEN '{c}'" for c in _CELL
)
_VALUES = ", ".join(
    f"CASE WHEN error IS NULL THEN {_VALUE[c]} END AS {c}" for c in _CELL
)

RAW_LINES = f"""(
    SELECT file_id, line_no, {_VALUES}, error
    FROM (SELECT *, CASE WHEN len(cells) <> 9 THEN 'cell_count' {_ERROR_CASES} END AS error
          FROM {data_lines("raw_files")}))"""

VALID_LINES = f"(SELECT * EXCLUDE (error) FROM {RAW_LINES} WHERE error IS NULL)"

REDUCED_LINES = marked(
    f"(SELECT file_id, line_no, {each('@', FEATURES)}, outcome FROM {VALID_LINES})",
    FEATURES,
)

ALL_FINITE = each("isfinite(@)", FEATURES, " AND ")
MARKED_SCREENINGS = marked("screenings", ZERO_AS_MISSING_COLUMNS)
LABELLED_SCREENINGS = f"(SELECT * FROM {MARKED_SCREENINGS} WHERE outcome IN (0, 1))"
TRAINABLE_PATIENTS = f"(SELECT * FROM cohort WHERE {ALL_FINITE} AND outcome IN (0, 1))"

_ELEMENTS = ", ".join(
    f"CASE WHEN well_formed AND NOT isnan(features[{position}]) THEN features[{position}] END AS {name}"
    for position, name in enumerate(FEATURES, 1)
)

NEW_RECORDS = f"""(
    SELECT record_id, coalesce(len(features) = 4, false) AS well_formed, {_ELEMENTS}
    FROM patient_vectors)"""

BINARY_COUNTS = """
    count(*) FILTER (outcome = 1 AND prediction = 1) AS tp,
    count(*) FILTER (outcome = 0 AND prediction = 1) AS fp,
    count(*) FILTER (outcome = 0 AND prediction = 0) AS tn,
    count(*) FILTER (outcome = 1 AND prediction = 0) AS fn,
    avg((outcome = prediction)::INT) AS accuracy"""
