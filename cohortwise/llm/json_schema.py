"""Column expressions for canonical JSON and JSON Schema validation, using Spark's variant type."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.llm.frames import let

# Identify each JSON type by the first character of its serialised form.
TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": "^[-0-9]",
}
ANNOTATION_KEYWORDS = {
    "title",
    "description",
    "default",
    "examples",
    "format",
    "$schema",
}
STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
# Lower- and upper-bound keywords for each JSON type.
BOUND_KEYWORDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}


def _cast_variant(value: Column, type_name: str) -> Column:
    return F.try_variant_get(value, "$", type_name)


def parse_strict_json(text: Column) -> Column:
    """Parse exactly one JSON value as a variant. Invalid JSON or duplicate keys return null.

    `to_json` serialises a variant canonically: keys sorted at every level, no whitespace, and
    normalised strings and decimals. Spark's parser ignores trailing content, so the text must
    parse both inside an array and inside an object.
    """
    in_array = _cast_variant(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "array<variant>"
    )
    in_object = F.try_parse_json(F.concat(F.lit('{"":'), text, F.lit("}")))
    return let(
        in_array, lambda arr: F.when((F.size(arr) == 1) & in_object.isNotNull(), arr[0])
    )


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(value, "number") & (_cast_variant(value, "double") % 1 == 0)
    return F.to_json(value).rlike(TYPE_PATTERNS[type_name])


def _violation_conditions(
    value: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    """Yield (rule, violation condition) pairs for the value, without recursing into children."""
    keys = F.map_keys(_cast_variant(value, "map<string,variant>"))
    measures = {
        "number": _cast_variant(value, "double"),
        "string": F.length(_cast_variant(value, "string")),
        "array": F.size(_cast_variant(value, "array<variant>")),
    }
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield "type", ~F.array_max(
            F.array(*(_has_type(value, type_name) for type_name in types))
        )
    if "enum" in schema:
        allowed = [
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        ]
        yield "enum", ~F.to_json(value).isin(allowed)
    if "pattern" in schema:
        yield "pattern", _has_type(value, "string") & ~_cast_variant(
            value, "string"
        ).rlike(schema["pattern"])
    for type_name, (min_key, max_key) in BOUND_KEYWORDS.items():
        if min_key in schema:
            yield min_key, _has_type(value, type_name) & (
                measures[type_name] < schema[min_key]
            )
        if max_key in schema:
            yield max_key, _has_type(value, type_name) & (
                measures[type_name] > schema[max_key]
            )
    for name in schema.get("required", ()):
        yield f"required {name}", ~F.array_contains(keys, name)
    if schema.get("additionalProperties") is False:
        allowed_keys = list(schema.get("properties", ()))
        yield "additionalProperties", F.exists(
            keys, lambda key: ~key.isin(allowed_keys)
        )


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's ``schema`` violations, such as ``$.limit: maximum``; empty for null.

    Unsupported keywords raise immediately so that no constraint is silently skipped.
    """
    unsupported = set(schema).difference(
        ANNOTATION_KEYWORDS, STRUCTURAL_KEYWORDS, *BOUND_KEYWORDS.values()
    )
    if not isinstance(schema.get("additionalProperties", True), bool):
        unsupported.add("additionalProperties with a schema")
    if unsupported:
        raise ValueError(
            f"unsupported JSON Schema keywords at {path}: {sorted(unsupported)}"
        )

    def validate(instance: Column) -> Column:
        checks = [
            F.when(violated, f"{path}: {rule}")
            for rule, violated in _violation_conditions(instance, schema)
        ]
        violations = [F.array(*checks).cast("array<string>")]
        for name, subschema in schema.get("properties", {}).items():
            field = F.try_element_at(
                _cast_variant(instance, "map<string,variant>"), F.lit(name)
            )
            violations.append(find_violations(field, subschema, f"{path}.{name}"))
        if "items" in schema:
            items = F.coalesce(_cast_variant(instance, "array<variant>"), F.array())
            item_violations = F.transform(
                items, lambda item: find_violations(item, schema["items"], f"{path}[]")
            )
            violations.append(F.flatten(item_violations))
        return F.array_distinct(
            F.filter(F.concat(*violations), lambda rule: rule.isNotNull())
        )

    return let(value, validate)
