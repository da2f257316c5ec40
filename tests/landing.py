"""Helpers for building small test landing directories. All names and malformed values are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.frames import ColumnTypes
from touchline.sources.schemas import CSV_FEED_COLUMNS, SOURCE_COLUMNS, raw_columns

Rows = Sequence[Mapping[str, object]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(columns: ColumnTypes, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def build_raw_table(entity: str, rows: Rows) -> pa.Table:
    """Build a raw table from rows in arrival order. Missing lineage gets defaults; other missing values are null."""
    lineage = {
        "load_no": 1,
        "loaded_at": datetime(2024, 7, 1),
        "source_file": f"{entity}.csv",
    }
    return to_arrow_table(
        raw_columns(entity),
        [{"row_id": row_id, **lineage, **row} for row_id, row in enumerate(rows, 1)],
    )


def write_landing(
    landing_dir: Path, tables: Mapping[str, Rows], files: Rows = ()
) -> str:
    """Write all seven raw tables and the file feed. Any that are omitted are written empty."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for entity in SOURCE_COLUMNS:
        pq.write_table(
            build_raw_table(entity, tables.get(entity, ())),
            landing_dir / f"raw_{entity}.parquet",
        )
    pq.write_table(
        to_arrow_table(CSV_FEED_COLUMNS, files), landing_dir / "csv_files.parquet"
    )
    return str(landing_dir)


BLANK_VALUES = (None, "", "  ")
EDGE_CASE_NUMBERS = (
    *BLANK_VALUES,
    *(
        "n/a",
        "NA",
        "90+3",
        "1e3",
        "1,5",
        "７",
        "1.",
        ".5",
        "-",
        "\t",
        "1234567890123456",
    ),
    *(
        "-1",
        "-0.4",
        "-0.5",
        "130.4",
        "130.5",
        "99.9",
        "99.94",
        "260",
        "261",
        "32767",
        "32768",
        "2147483648",
    ),
)
EDGE_CASE_AMOUNTS = (
    *EDGE_CASE_NUMBERS,
    "0",
    "0.005",
    "-0.001",
    "999999999999.99",
    "999999999999.995",
    "1000000000000",
    "€1.5m",
)
EDGE_CASE_DATES = (
    *BLANK_VALUES,
    "tbc",
    "2023-02-30",
    "12/31/2021",
    "2022-3-7",
    "0000-01-01",
    "20210412",
    "\t2021-01-01",
    "2021-01/01",
)


class DirtyDataGenerator:
    """Generates a small football dataset with malformed values, duplicates and heavily skewed keys."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.competitions = ["L1", "l1", "NA", "CUP", "Ünï", "TENLETTERS"]
        self.clubs = [0, 1, 2, 63, 64, 511, 512, 2147483647]
        self.players = [100, *range(7, 30), 2147483647]
        self.games = list(range(5, 125))

    def _pick(self, values: Sequence):
        return self._random.choice(values)

    def _hot(self, values: Sequence):
        return values[0] if self._random.random() < 0.35 else self._pick(values)

    def _or_odd(self, value: str, edge_cases: Sequence, edge_case_rate: float = 0.04):
        return (
            self._pick(edge_cases) if self._random.random() < edge_case_rate else value
        )

    def _integer(self, value: int, edge_case_rate: float = 0.02) -> str | None:
        formatted = self._or_odd(
            "{}", (" {} ", "+{}", "00{}", "{}.0", "{}.49", "{}\t", "\n{}"), 0.15
        ).format(value)
        return self._or_odd(formatted, EDGE_CASE_NUMBERS, edge_case_rate)

    def _label(self, *labels: str) -> str | None:
        label = self._hot(labels)
        return self._or_odd(
            label,
            (
                *BLANK_VALUES,
                f" {label} ",
                f"{label}\t",
                f"{label}\u00a0",
                label.upper(),
            ),
            0.15,
        )

    def _date(
        self, start_year: int, num_years: int, edge_case_rate: float = 0.06
    ) -> str | None:
        day = date(start_year, 1, 1) + timedelta(
            self._random.randrange(365 * num_years)
        )
        day = self._or_odd(
            day,
            (
                day.replace(month=6, day=30),
                day.replace(month=7, day=1),
                day.replace(month=12, day=31),
            ),
            0.2,
        )
        format_variants = (
            f"{day} 18:30:00",
            f"{day:%Y/%m/%d}",
            f"{day.day}/{day.month}/{day.year}",
            f" {day:%d-%m-%Y}\nlate",
        )
        return self._or_odd(
            self._or_odd(str(day), format_variants, 0.3),
            EDGE_CASE_DATES,
            edge_case_rate,
        )

    def _competition(self) -> dict:
        return {
            "competition_id": self._or_odd(
                self._pick(self.competitions),
                (*BLANK_VALUES, "ELEVENCHARS", " L1 "),
                0.15,
            ),
            "name": self._label("Top Flight", 'The "Open", Cup', "Ωmega"),
            "type": self._label("league", "cup"),
            "country_name": self._label("Norland", "Surland"),
            "confederation": self._label("East", "West"),
        }

    def _club(self) -> dict:
        return {
            "club_id": self._integer(self._pick(self.clubs), 0.1),
            "name": self._label("Rovers", "United", "#1 \\ FC"),
            "domestic_competition_id": self._or_odd(
                self._hot(self.competitions), (*BLANK_VALUES, "XX", " CUP"), 0.3
            ),
            "squad_size": self._integer(25, 0.5),
            "average_age": self._or_odd("24.35", EDGE_CASE_NUMBERS, 0.6),
            "stadium_name": self._label("Park", "Dome"),
        }

    def _player(self) -> dict:
        return {
            "player_id": self._integer(self._pick(self.players), 0.05),
            "name": self._label("Ana Vel", "Çem Ïsk", "名前"),
            "position": self._label("Attack", "Defender", "Midfield"),
            "sub_position": self._label("Left", "Right"),
            "date_of_birth": self._or_odd(
                self._date(1996, 9, 0.15), (None, "0001-01-01", "1582-10-10"), 0.15
            ),
            "height_in_cm": self._integer(181, 0.4),
            "current_club_id": self._integer(self._pick([*self.clubs, 999]), 0.1),
            "market_value_in_eur": self._or_odd("2500000.125", EDGE_CASE_AMOUNTS, 0.6),
        }

    def _game(self) -> dict:
        season = self._pick([2021, 2022, 2023])
        return {
            "game_id": self._integer(self._pick(self.games)),
            "competition_id": self._or_odd(
                self._hot(self.competitions), (*BLANK_VALUES, "XX")
            ),
            "season": self._integer(season),
            "round": self._label("Week 1", "Final"),
            "date": self._date(season, 2),
            "home_club_id": self._integer(self._hot(self.clubs)),
            "away_club_id": self._integer(self._pick(self.clubs)),
            "home_club_goals": self._integer(self._random.randrange(4), 0.05),
            "away_club_goals": self._integer(self._random.randrange(3), 0.05),
            "attendance": self._integer(self._random.randrange(3) * 5000, 0.3),
            "referee": self._label("Ira Tov", "Zo\u00eb Lam", "Zoe\u0308 Lam"),
        }

    def _appearance(self) -> dict:
        metrics = {
            name: self._integer(self._hot(range(3)), 0.01)
            for name in ("goals", "assists", "yellow_cards", "red_cards")
        }
        return {
            "appearance_id": self._or_odd(
                f"a{self._random.randrange(15_000)}",
                (*BLANK_VALUES, " hot ", "HOT", "é" * 40, "x" * 41),
                0.1,
            ),
            "game_id": self._integer(self._hot(self.games[:-15])),
            "player_id": self._integer(self._hot(self.players)),
            "player_club_id": self._integer(self._hot(self.clubs)),
            "date": self._date(2021, 4, 0.1),
            "minutes_played": self._integer(self._pick([0, 45, 90, 90, 120]), 0.05),
            **metrics,
        }

    def _event(self) -> dict:
        return {
            "game_event_id": self._or_odd(
                f"e{self._random.randrange(1500)}",
                (*BLANK_VALUES, "hot", "SYN-9-x", "y" * 64, "y" * 65),
                0.15,
            ),
            "date": self._date(2021, 4, 0.1),
            "game_id": self._integer(self._hot(self.games[10:])),
            "minute": self._integer(
                self._pick([0, 14, 15, 44, 45, 60, 89, 90, 104, 105, 130]), 0.1
            ),
            "type": self._label("Goals", "Cards", "Substitutions"),
            "club_id": self._integer(self._hot(self.clubs)),
            "player_id": self._integer(self._hot([*self.players, 999]), 0.1),
            "description": self._label(
                'a "dive", then\na card', "back\\slash\r\nline\rend", "⚽" * 3000
            ),
            "player_in_id": self._integer(999, 0.7),
            "player_assist_id": self._integer(self._pick([*self.players, 999]), 0.5),
        }

    def _valuation(self) -> dict:
        return {
            "player_id": self._integer(self._hot(self.players[:-3])),
            "date": self._date(2019, 6),
            "market_value_in_eur": self._or_odd(
                str(self._random.randrange(1, 12) * 10**9), EDGE_CASE_AMOUNTS, 0.12
            ),
            "current_club_id": self._integer(self._hot([*self.clubs[:-2], 999]), 0.1),
        }

    def tables(self) -> dict[str, list[dict]]:
        """Generate unordered raw rows for each entity. Row ids exceed 32 bits and are independent of load order."""
        row_factories = (
            self._competition,
            self._club,
            self._player,
            self._game,
            self._appearance,
            self._event,
            self._valuation,
        )
        tables = {}
        for entity, make_row, num_rows in zip(
            SOURCE_COLUMNS, row_factories, (25, 30, 80, 330, 5000, 800, 500)
        ):
            rows = [make_row() for _ in range(num_rows)]
            rows += self._random.choices(rows, k=num_rows // 10)
            row_ids = self._random.sample(
                range(2**40, 2**40 + 10 * num_rows), len(rows)
            )
            tables[entity] = [
                {**row, "row_id": row_id, **self._lineage()}
                for row, row_id in zip(rows, row_ids)
            ]
        return tables

    def _lineage(self) -> dict:
        # DST gap: 02:00-02:59 does not exist on this date in most European time zones.
        loaded_at = datetime(2024, 3, 31, 1, 45) + timedelta(
            seconds=self._pick([0, 899, 900, 2000, 5000])
        )
        return {"load_no": self._random.randint(1, 6), "loaded_at": loaded_at}


def generate_fuzzed_csv_records(num_records: int, num_fields: int) -> list[list[str]]:
    """Generate random records from quotes, delimiters, line breaks and other characters special to CSV parsers."""
    rng = random.Random(num_fields)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "😀",
        "\0",
        "\ufeff",
        "\u2028",
        "\x85",
    ]
    return [
        ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(num_fields)]
        for _ in range(num_records)
    ]


_EVENT_HEADER = ",".join(SOURCE_COLUMNS["game_events"])
EDGE_CASE_FILE_CONTENTS = (
    b"",
    b"\xef\xbb\xbf",
    _EVENT_HEADER.encode(),
    f"{_EVENT_HEADER}\r\n\r\n".encode(),
    "\ufeff Type ,MINUTE,description\nGoals,12,Zoë\n".encode(),
    "type,minute,description\nGoals,12,Zoë\n".encode("latin-1"),
    b'description,type\r\n"two\r\nlines, ""quoted""",Cards\r\n"",NA\r\n back\\slash\\, \r\n"ends in \\",x',
    b"type,minute\nGoals\n\nCards,5,\nCards,5,,\nGoals,7,extra\n,\n  \nGoals,9\nGoals,9\n\n",
    b'"game_id","odd, name",type,game_id,\n1,x,Goals,2,\n"3","",""""\n',
    b"type,description\nGoals,5'11\" tall\nCards,fine\n",
    ('description\n"' + 'long ""text""\n' * 3000 + '"\n""\n').encode(),
)


def build_edge_case_file_feed() -> list[dict]:
    """Build a file feed with edge-case CSV files, very large out-of-order ids, and loads with missing entities."""
    files = [
        ("game_events", 1 + i % 2, content)
        for i, content in enumerate(EDGE_CASE_FILE_CONTENTS)
    ]
    files += [
        ("clubs", 1, b"club_id,name\n1,Rovers\n2,United\n"),
        ("clubs", 1, b"club_id,name\n1,Rovers\n2,United\n"),
        ("clubs", 4, b"club_id,name\n"),
        ("lineups", 3, b"who\nnobody\n"),
    ]
    return [
        {
            "file_id": 2**62 - i,
            "entity": entity,
            "load_no": load_no,
            "file_name": f"{entity}.csv",
            "content": content,
        }
        for i, (entity, load_no, content) in enumerate(files)
    ]
