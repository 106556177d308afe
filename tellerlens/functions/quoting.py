"""Quote identifiers and format literals for use in Spark SQL."""


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Format a finite double losslessly. Without the `D` suffix Spark would parse a decimal."""
    return f"({float(value)!r}D)"
