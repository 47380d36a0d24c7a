"""Column expressions for formatting report lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tab_line(key_col: str, value_col: str) -> Column:
    """Format two columns as ``key<TAB>value`` without rounding numbers."""
    return F.concat_ws("\t", key_col, F.col(value_col).cast("string"))


def aircraft_list(entries_col: str, with_counts: bool = False) -> Column:
    """Render (manufacturer, model, flights) structs as ``[MAKER MODEL, MAKER MODEL]``.

    ``with_counts`` appends each entry's flight count, as in ``[MAKER MODEL (12)]``.
    """

    def format_entry(entry: Column) -> Column:
        name = F.concat(entry["manufacturer"], F.lit(" "), entry["model"])
        return (
            F.format_string("%s (%d)", name, entry["flights"]) if with_counts else name
        )

    return F.concat(
        F.lit("["),
        F.array_join(F.transform(entries_col, format_entry), ", "),
        F.lit("]"),
    )
