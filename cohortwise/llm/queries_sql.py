"""Brute-force DuckDB equivalents of the :mod:`cohortwise.llm.queries` that SQL can express."""

TOP_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS whole
        FROM embeddings
        WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
    products AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.whole, v.whole)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM products QUALIFY rank <= 10"""
