"""SQL expressions that compare two versions of a row, given as structs or table aliases."""

from collections.abc import Iterable


def differing_columns(left: str, right: str, columns: Iterable[str]) -> str:
    """Return the comma-separated names of the columns that differ, using null-safe equality."""
    diff_exprs = (f"if({left}.{c} <=> {right}.{c}, NULL, '{c}')" for c in columns)
    return f"concat_ws(',', {', '.join(diff_exprs)})"
