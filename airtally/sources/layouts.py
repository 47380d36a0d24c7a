"""Field order of the three CSV files, and the column masks that jobs use to select fields."""

from dataclasses import dataclass

FLIGHT_FIELDS = (
    "flight_id",
    "carrier_code",
    "flight_number",
    "flight_date",
    "origin",
    "destination",
    "tail_number",
    "sched_dep",
    "sched_arr",
    "actual_dep",
    "actual_arr",
    "distance",
)
AIRLINE_FIELDS = ("carrier_code", "airline_name", "country")
AIRCRAFT_FIELDS = (
    "tail_number",
    "owner_type",
    "manufacturer",
    "issue_date",
    "model",
    "reg_status",
    "aircraft_type",
    "engine_type",
    "build_year",
)

FLIGHT_TEXT_FIELDS = FLIGHT_FIELDS[1:]
CLOCKS = ("sched_dep", "sched_arr", "actual_dep", "actual_arr")


@dataclass(frozen=True)
class ColumnMask:
    """Selects the fields of a layout by position: ``101`` reads the first and the third."""

    layout: tuple[str, ...]
    bits: str

    def __post_init__(self) -> None:
        if len(self.bits) != len(self.layout) or set(self.bits) - {"0"} != {"1"}:
            raise ValueError(
                f"a mask needs {len(self.layout)} zeros and ones, not all zero: {self.bits!r}"
            )

    @property
    def positions(self) -> dict[str, int]:
        """Mapping from each selected field name to its zero-based position."""
        return {self.layout[position]: position for position in self._ones()}

    @property
    def required_fields(self) -> int:
        """Minimum number of fields a line needs to include the last selected field."""
        return self._ones()[-1] + 1

    def _ones(self) -> list[int]:
        return [position for position, bit in enumerate(self.bits) if bit == "1"]


# The fields each report reads. A mask also determines which lines are dropped as too short.
DEPARTURE_MASK = ColumnMask(FLIGHT_FIELDS, "000110000100")
DELAY_MASK = ColumnMask(FLIGHT_FIELDS, "010100011110")
TAIL_MASK = ColumnMask(FLIGHT_FIELDS, "010000100000")
ID_AND_TAIL_MASK = ColumnMask(FLIGHT_FIELDS, "110000100000")
AIRLINE_MASK = ColumnMask(AIRLINE_FIELDS, "111")
AIRCRAFT_MASK = ColumnMask(AIRCRAFT_FIELDS, "101010000")

WHOLE_FLIGHT_MASK = ColumnMask(FLIGHT_FIELDS, "1" * len(FLIGHT_FIELDS))
