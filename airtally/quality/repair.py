"""Normalize values that are unambiguous but in a nonstandard format.

The reports match strings exactly and the analyses require ISO dates, so they drop such records or
group them under a separate key. Ambiguous values are left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import CLOCK_PATTERN
from airtally.functions.dates import parse_strict_date
from airtally.operators.parsing import with_columns_once
from airtally.sources.layouts import CLOCKS, FLIGHT_FIELDS

_CODE_COLUMNS = ("carrier_code", "origin", "destination", "tail_number")

# Regex patterns for formats seen in the source files, mapped to replacements that normalize them.
_DATE_REWRITES = {
    r"^(\d\d)/(\d\d)/(\d{4})\z": "$3-$1-$2",
    r"^(\d{4})(\d\d)(\d\d)\z": "$1-$2-$3",
    r"^(\d{4}-\d\d-\d\d)[ T][\d:.]*\z": "$1",
}
_SHORT_TIME_REWRITES = {r"^([01]\d|2[0-4]):?([0-5]\d)\z": "$1:$2:00"}
_DISTANCE_REWRITES = {r"^(\d+)\.0+\z": "$1"}


def repair_records(flights: DataFrame) -> DataFrame:
    """Normalize every record and add a ``repaired`` column listing the fields that changed.

    Codes are trimmed and uppercased. Dates are converted to ``yyyy-MM-dd`` if the result is a valid
    date. Parseable times, and times missing only their seconds, are reformatted as ``HH:mm:ss``.
    Whole-number distances have their decimal part removed.
    """
    with_iso_date = with_columns_once(
        flights, iso_date=_apply_rewrites("flight_date", _DATE_REWRITES)
    )
    repairs = {
        **{
            name: F.when(_is_nonstandard_code(name), F.upper(F.trim(name)))
            for name in _CODE_COLUMNS
        },
        **{name: _normalize_time(name) for name in CLOCKS},
        "flight_date": F.when(
            parse_strict_date("iso_date").isNotNull(), F.col("iso_date")
        ),
        "distance": _apply_rewrites("distance", _DISTANCE_REWRITES),
    }
    temp_names = {name: f"new_{name}" for name in FLIGHT_FIELDS if name in repairs}
    repaired = F.concat_ws(
        ",", *(F.when(F.col(temp_names[name]).isNotNull(), name) for name in temp_names)
    )
    return (
        with_columns_once(
            with_iso_date, **{temp_names[name]: repairs[name] for name in temp_names}
        )
        .withColumns({name: F.coalesce(temp_names[name], name) for name in temp_names})
        .select(*flights.columns, repaired.alias("repaired"))
    )


def _is_nonstandard_code(column: str) -> Column:
    return F.col(column).rlike(r"^(?![A-Z0-9]*\z) *[A-Za-z0-9]+ *\z")


def _normalize_time(column: str) -> Column:
    """Zero-pad each time component to at least two digits; null if unchanged or unparseable."""
    text = F.col(column)
    padded = F.regexp_replace(text, rf"(?s){CLOCK_PATTERN}.*", "0$1:0$2:0$3")
    normalized = F.nullif(F.regexp_replace(padded, r"(?<!\d)0+(?=\d\d)", ""), text)
    return (
        F.when(text.rlike(r"^\d\d:\d\d:\d\d\z"), None)
        .when(text.rlike(CLOCK_PATTERN), normalized)
        .otherwise(_apply_rewrites(column, _SHORT_TIME_REWRITES))
    )


def _apply_rewrites(column: str, rewrites: dict[str, str]) -> Column:
    """Apply the first matching regex rewrite, or return null if none matches."""
    text = F.col(column)
    cases = (
        F.when(text.rlike(regex), F.regexp_replace(text, regex, rewrites[regex]))
        for regex in rewrites
    )
    return F.coalesce(*cases)
