"""Small synthetic tables with a wide range of deliberately malformed and edge-case data.

Values are sampled from short lists, so ties, duplicate keys and exact boundary cases are frequent.
The first value of each list is a hot key that accounts for at least a third of the rows.
"""

import random
from datetime import timedelta

from airtally.sources.layouts import AIRCRAFT_FIELDS, AIRLINE_FIELDS, FLIGHT_FIELDS
from tests.builders import aircraft, airline, at, to_csv_line, make_line_rows

# The last two sort differently by code point than in UTF-16.
_NON_ASCII_CHARS = ["é", "ｚ", "\U0001f6eb"]
CARRIERS = ["AA", "BB", "BB", "CC", "DD", "EE", "aa", "AA ", "ZZ", "", None]
AIRPORTS = ["HUB", *"ABCDEFG", "a", "A ", "1:A", *_NON_ASCII_CHARS, "", None]
TAIL_NUMBERS = ["UNKNOWN", *(f"N{number}" for number in range(14)), "n1", "", None]
DATES = [
    "1994-01-01",
    *(
        "1993-01-15",
        "1993-11-30",
        "1993-12-30",
        "1993-12-31",
        "1994-01-02",
        "1994-01-29",
    ),
    *(
        "1994-01-30",
        "1994-02-28",
        "1994-03-01",
        "1994-12-31",
        "1995-01-01",
        "1995-02-01",
    ),
    *("1969-12-31", "1992-02-29", "1997-06-01"),
]
INVALID_DATES = [
    *("1994-02-30", "1994-13-01", "0000-01-01", "1994-1-1", "01/02/1994", "19940102"),
    *("1994-01-01 00:00:00", " 1994-01-01", "1994-01-01 ", "١٩٩٤-01-01", "", None),
]
EDGE_CASE_TIMES = [
    *(
        "24:00:00",
        "25:10:00",
        "49:00:00",
        "8:5:0",
        "08:05:00.000",
        " 08:05:00",
        "\t8:75:99x",
    ),
    *(
        "08:05:001",
        "0000000000000008:00:00",
        "NA",
        "08:05",
        "0805",
        "-1:00:00",
        "+8:00:00",
    ),
    *("08: 5:00", "٠٨:05:00", " ", "", None),
]
DISTANCES = [
    "300",
    "100",
    "200",
    "400",
    "00500",
    "99999",
    "100000",
    "0",
    "-1",
    "412.0",
    "NA",
    None,
]
MANUFACTURERS = [
    "ACME",
    "ACME CO",
    "Acme",
    "BOLT",
    "BOLT LTD",
    "CRANE",
    *_NON_ASCII_CHARS,
    "",
    None,
]
MODELS = [*(f"M{number}" for number in range(14)), "", None]
BUILD_YEARS = ["1990", "1994", "1894", "2010", "0000", "None", "90", "", None]
AIRLINES = [
    *(airline("AA", "Alpha Air"), airline("AA", "Alpha Air"), airline("BB", "beta")),
    *(
        airline("BB", "Ébène"),
        airline("BB", "Ébène", "Zembla"),
        airline("CC", "Alpha Air"),
    ),
    *(
        airline("CC", "Zeta", "Canada"),
        airline("DD", None),
        airline("EE", "Echo", "USA"),
    ),
    *(airline(None, ' Tab\tand "quote", Inc. '), airline("aa", "Back\\slash\tAir")),
    *(airline("AA ", "Nowhere", None), airline("NF", "Never Flies")),
]
RARE_EVENT_TYPES = ["cancellation", "test", "", None]
EDGE_CASE_CSV_LINES = ["", "  ", ",", "#note", '"1","AA"', "," * 9, "," * 10, "," * 30]


def generate_edge_case_rows(seed: int, flights: int = 1500) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    registry = [rng.aircraft() for _ in range(40)]
    registry_export = (
        registry[5:] + [rng.aircraft() for _ in range(5)] + [aircraft("NEW")]
    )
    size_labels = {
        "a.csv": "tiny",
        "b c+d%20[1].csv": "small",
        "_in/é.csv": "small",
        "": "x y/*",
    }
    flight_lines = make_line_rows(
        "headed.csv", [",".join(FLIGHT_FIELDS)], size_label="none"
    )
    for file_name, size in size_labels.items():
        records = [rng.flight(flights) for _ in range(flights // 8)]
        flight_lines += make_line_rows(
            file_name, rng.lines(records, FLIGHT_FIELDS), size_label=size
        )
    tables = {
        "flights": rng.with_copies([rng.flight(flights) for _ in range(flights)]),
        "airlines": list(AIRLINES),
        "aircrafts": [*registry, aircraft("OLD")],
        "flight_lines": flight_lines,
        "airline_lines": make_line_rows(
            "airlines.csv", rng.lines(AIRLINES, AIRLINE_FIELDS)
        ),
        "aircraft_lines": make_line_rows(
            "aircrafts.csv", rng.lines(registry_export, AIRCRAFT_FIELDS)
        ),
        "flight_corrections": rng.with_copies(
            [rng.correction(n) for n in range(flights // 3)]
        ),
        "gate_events": rng.with_copies([rng.message(n) for n in range(flights // 2)]),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


class _RandomRowGenerator(random.Random):
    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def mostly(self, default, edge_cases, edge_case_rate=0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 40

    def clock(self, minutes):
        seconds = (minutes * 60 + self.mostly(0, [-1, 1])) % 86400
        formatted = f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
        return self.mostly(formatted, EDGE_CASE_TIMES)

    def flight(self, ids):
        dep_minutes = self.randrange(48) * 30
        arr_minutes = dep_minutes + self.choice([0, 30, 60, 60, 90, 150, 600])
        delays = [self.choice([0, 0, -5, 14, 15, 30, 60, 200, 720]) for _ in range(2)]
        return {
            "flight_id": self.randrange(-5, 4 * ids),
            "carrier_code": self.skewed(CARRIERS),
            "flight_number": self.skewed(["1", "2", "x\x01y\rz" * 300, "", None]),
            "flight_date": self.mostly(self.skewed(DATES), INVALID_DATES),
            "origin": self.skewed(AIRPORTS),
            "destination": self.skewed(AIRPORTS),
            "tail_number": self.skewed(TAIL_NUMBERS),
            "sched_dep": self.clock(dep_minutes),
            "sched_arr": self.clock(arr_minutes),
            "actual_dep": self.clock(dep_minutes + delays[0]),
            "actual_arr": self.clock(arr_minutes + delays[1]),
            "distance": self.skewed(DISTANCES),
        }

    def aircraft(self):
        return aircraft(
            self.skewed(TAIL_NUMBERS),
            self.choice(MANUFACTURERS),
            self.choice(MODELS),
            self.skewed(BUILD_YEARS),
        )

    def lines(self, records, fields):
        header = ",".join(fields)
        full_lines = [to_csv_line(record, fields) for record in records]
        truncated_lines = [
            ",".join(line.split(",")[: self.randrange(len(fields))])
            for line in full_lines[:30]
        ]
        body = [
            *full_lines,
            *truncated_lines,
            *EDGE_CASE_CSV_LINES,
            header,
            f'{full_lines[0]},"extra, quoted"',
        ]
        self.shuffle(body)
        return [self.choice([header, "", full_lines[0]]), *body]

    def correction(self, change_id):
        change_type = self.mostly(
            self.choice(["upsert", "upsert", "delete"]), ["UPSERT", "noop"]
        )
        record = self.flight(ids=50)
        record = (
            {"flight_id": record["flight_id"]} if change_type == "delete" else record
        )
        changed_at = at(self.randrange(4))
        return {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": changed_at,
            **record,
        }

    def message(self, event_id):
        def add_jitter(timestamp):
            return timestamp + timedelta(microseconds=self.mostly(0, [-1, 1], 0.2))

        # This range spans the start of daylight saving time in the tests' time zone.
        event_time = add_jitter(at(24 * 95 + self.randrange(100)))
        delay = timedelta(minutes=self.choice([-5, 0, 14, 15, 15, 90]))
        ingestion_lag = timedelta(hours=self.choice([0, 0, 0.5, 1, 2, 2, 3, 70, -20]))
        event_type = self.mostly(
            self.choice(["departure", "arrival"]), RARE_EVENT_TYPES
        )
        return {
            "event_id": event_id,
            "flight_id": self.skewed(range(60)),
            "event_type": event_type,
            "carrier_code": self.skewed(CARRIERS),
            "tail_number": self.skewed(TAIL_NUMBERS),
            "airport": self.skewed(AIRPORTS),
            "scheduled_at": self.mostly(add_jitter(event_time - delay), [None]),
            "event_time": self.mostly(event_time, [None]),
            "received_at": add_jitter(event_time + ingestion_lag),
        }
