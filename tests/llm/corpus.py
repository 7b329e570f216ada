"""Helpers for building small synthetic test corpora."""

import random

from cohortwise.runtime import create_literal_df
from tests.support import get_physical_plan

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row row_key row_no id salt place size group draw slice cut gaps value fingerprint a.b`c"


def prose(seed: int, n_words: int = 120) -> str:
    """Generate lines of synthetic words mixed with common stop words."""
    rng = random.Random(seed)
    syllables = "ba ne ri to lu ka mi so ve da".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    line_lengths = [10] * (n_words // 10) + [n_words % 10] * bool(n_words % 10)
    return "\n".join(
        " ".join(generate_word() for _ in range(n)).capitalize() + "."
        for n in line_lengths
    )


def documents(spark, rows):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    records = [
        (doc_id, text, None, (*source, None)[0], None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return create_literal_df(spark, records, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df):
    """Add each column in ``CONFLICTING_COLUMNS`` to ``df``, with its own name as the value."""
    escaped_names = {
        name: name.replace("`", "``") for name in CONFLICTING_COLUMNS.split()
    }
    return df.selectExpr(
        "*", *(f"'{name}' AS `{escaped}`" for name, escaped in escaped_names.items())
    )


def preserves_conflicting_columns(rows) -> bool:
    return all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS.split()
    )


def assert_native_plan(df) -> None:
    forbidden_operators = ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    assert not any(
        operator in get_physical_plan(df) for operator in forbidden_operators
    )
