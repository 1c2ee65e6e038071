"""Helpers for writing SQL expressions safely."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal. Floats keep full precision; lists and tuples become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, (list, tuple)):
        return array_of(literal(item) for item in value)
    return str(value)


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def struct_of(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def is_in(expression: str, values: Iterable[object]) -> str:
    return f"({expression} IN ({', '.join(map(literal, values))}))"


def all_of(conditions: Iterable[str]) -> str:
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def any_of(conditions: Iterable[str]) -> str:
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def is_not_true(condition: str) -> str:
    """Check whether the condition is false or null."""
    return f"(({condition}) IS NOT TRUE)"


def first_match(conditions: Mapping[object, str], otherwise: object = None) -> str:
    """Build a CASE expression that returns the label of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def all_matches(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels of all true conditions, in the given order."""
    labels = array_of(
        f"if({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact({labels})"


def case_when(
    selector: str, branches: Mapping[object, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that returns the branch whose key matches ``selector``."""
    if not branches:
        return otherwise
    cases = " ".join(
        f"WHEN {literal(value)} THEN {expression}"
        for value, expression in branches.items()
    )
    return f"CASE {selector} {cases} ELSE {otherwise} END"


def without_codegen(expression: str) -> str:
    """Wrap an expression in a no-op that excludes its operator from whole-stage code generation.

    With whole-stage codegen, an expression over dozens of columns becomes one Java method too large for the JIT
    compiler and runs several times slower. Without it, the generated code is split into many short methods.
    """
    return f"transform(array({expression}), same -> same)[0]"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one column per expression, aliased to its keyword, for use in ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
