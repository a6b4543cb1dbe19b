"""Synthetic catalogue datasets for tests. Much of the data is intentionally malformed."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trackmill.schema import ARTIST_COLUMNS, TRACK_COLUMNS, UNIT_FEATURES

_ENVELOPE = [
    ("update_id", pa.int64()),
    ("changed_at", pa.timestamp("us")),
    ("received_at", pa.timestamp("us")),
]
_LINES = [
    ("file_name", pa.string()),
    ("line_no", pa.int64()),
    ("line_text", pa.string()),
]
_LISTING = [
    ("release_id", pa.int64()),
    ("track_no", pa.int32()),
    ("track_id", pa.string()),
]
_TRACK = [(name, pa.string()) for name in TRACK_COLUMNS]
_ARTIST = [(name, pa.string()) for name in ARTIST_COLUMNS]
SCHEMAS = {
    "raw_tracks": pa.schema(_TRACK),
    "raw_artists": pa.schema(_ARTIST),
    "track_updates": pa.schema([*_ENVELOPE, ("op", pa.string()), *_TRACK]),
    "artist_updates": pa.schema([*_ENVELOPE, *_ARTIST]),
    "release_tracks": pa.schema(_LISTING),
    "track_csv_lines": pa.schema(_LINES),
    "artist_csv_lines": pa.schema(_LINES),
}

EDGE_CASE_INTS = [
    None,
    "",
    " 7\t",
    "+5",
    "-1",
    "007",
    "12.0",
    "1e2",
    "150",
    "n/a",
    "\x017",
    "９",
]
EDGE_CASE_INTS += ["2147483647", "-2147483648", "2147483648", "true"]
EDGE_CASE_DOUBLES = [
    None,
    "",
    "NaN",
    "-nan",
    "+Inf",
    "-infinity",
    " .5\n",
    "5.",
    "1e-3",
    "-0.1",
    "1.25",
]
EDGE_CASE_DOUBLES += [
    "0,5",
    "0.5f",
    "0x1p-1",
    "0.2",
    "0.4",
    "0.6",
    "0.8",
    "0.15",
    "0",
    "1",
]
EDGE_CASE_DATES = [
    None,
    "",
    "0000",
    "1919-12-31",
    "1920",
    "1987-13",
    "2021-02-30",
    "2000-02-29",
    "9999",
]
EDGE_CASE_DATES += [
    "1900-02-29",
    "1987-6-5",
    "1987 ",
    "1987\n",
    "１９８７",
    "1987-06-05 00:00:00",
]
EDGE_CASE_COUNTS = [
    None,
    "",
    "12.5",
    " 9.00 ",
    "-4",
    "0",
    "9.",
    "many",
    "9223372036854775807",
]
EDGE_CASE_COUNTS += ["-9223372036854775808", "9223372036854775808"]
EDGE_CASE_LISTS = [
    None,
    "",
    "[]",
    "['']",
    "['a1', 'a1', 'a2']",
    "['', 'a3', 'a4",
    "['A1']",
    "['a\nb']",
]
TITLES = [
    "Dawn",
    " dawn  (Live)",
    "DAWN - Remaster",
    'Say "hi", ok',
    "Two\nlines",
    " (x)",
    "",
]
TITLES += ["Back\\slash", "Ünï 🎵", "Ünï ～", "x" * 4000, None]
NAMES = [
    "Nova Band",
    "nova  band ",
    "Nova Bands",
    "Mova Band",
    "Nva Band",
    "Noav Band",
    "Abcd",
]
NAMES += ["Abcde", "Növa Band", "N🎵va Band", "N🎶va Band", "aaaaaa", "aaaaa", None]
NAMES += ['The "Q",\n\nDuo']
GENRES = ["rock", "Rock", "pop", "jazz", " folk", "dub"]

# The update feeds span a week boundary (Monday) and the start of the latest delivery.
FEED_START = datetime(2026, 1, 28)


def write_catalogue(folder: Path, **tables: Sequence[dict]) -> str:
    """Write the catalogue as Parquet. Omitted tables are empty and omitted fields are null."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(list(tables.get(name, ())), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


class AdversarialCatalogue:
    """Generates random edge-case tables in which one hot key per entity has a third of the rows."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        tracks = [self.track() for _ in range(700)] + [
            self.shifted_track() for _ in range(12)
        ]
        artists = [self.artist() for _ in range(120)]
        return {
            "raw_tracks": tracks + self.random.sample(tracks, 60),
            "raw_artists": artists + self.random.sample(artists, 10),
            "track_updates": self.feed(self.track_update, 500),
            "artist_updates": self.feed(self.artist_update, 300, days=30),
            "track_csv_lines": self.deliveries(self.track, TRACK_COLUMNS),
            "artist_csv_lines": self.deliveries(self.artist, ARTIST_COLUMNS),
            "release_tracks": [self.listing() for _ in range(900)],
        }

    def mostly(self, default, edge_cases: Sequence, edge_case_rate: float = 0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else str(default)
        )

    def key(self, prefix: str, cardinality: int) -> str:
        return self.mostly(
            f"{prefix}{self.random.randrange(cardinality)}", [f"{prefix}0"], 1 / 3
        )

    def track(self) -> dict:
        rng = self.random
        release_date = datetime(1915, 1, 1) + timedelta(days=rng.randrange(40_000))
        artist_ids = [self.key("a", 90)] + [f"a{rng.randrange(150)}"] * (
            rng.random() < 0.3
        )
        return {
            "id": self.mostly(self.key("t", 900), [None, "T1", " t1", ""], 0.03),
            "name": rng.choice(TITLES),
            "popularity": self.mostly(rng.randrange(101), EDGE_CASE_INTS),
            "duration_ms": self.mostly(
                rng.randrange(200_000, 230_000, 667), EDGE_CASE_INTS
            ),
            "explicit": self.mostly(rng.randrange(2), EDGE_CASE_INTS),
            "artists": rng.choice(["['x']", "['y']", None]),
            "id_artists": self.mostly(artist_ids, EDGE_CASE_LISTS),
            "release_date": self.mostly(
                release_date.isoformat()[: rng.choice([4, 7, 10])], EDGE_CASE_DATES
            ),
            **{
                name: self.mostly(rng.random(), EDGE_CASE_DOUBLES, 0.06)
                for name in UNIT_FEATURES
            },
            "key": self.mostly(rng.randrange(12), EDGE_CASE_INTS),
            "loudness": self.mostly(rng.gauss(-9, 2), EDGE_CASE_DOUBLES),
            "mode": self.mostly(rng.randrange(2), EDGE_CASE_INTS),
            "tempo": self.mostly(rng.randrange(90, 140), EDGE_CASE_DOUBLES),
            "time_signature": self.mostly(4, EDGE_CASE_INTS),
        }

    def shifted_track(self) -> dict:
        fields = [*map(self.track().get, TRACK_COLUMNS)]
        fields[2:2] = self.random.choices([' part"', None], k=self.random.randint(1, 4))
        return dict(zip(TRACK_COLUMNS, fields))

    def artist(self) -> dict:
        rng = self.random
        return {
            "id": self.mostly(self.key("a", 100), [None], 0.03),
            "followers": self.mostly(
                f"{int(10 ** rng.uniform(0, 7))}.0", EDGE_CASE_COUNTS, 0.3
            ),
            "genres": self.mostly(
                rng.sample(GENRES, rng.choice([0, 0, 1, 2, 4])), EDGE_CASE_LISTS
            ),
            "name": rng.choice(NAMES),
            "popularity": self.mostly(rng.randrange(101), EDGE_CASE_INTS, 0.2),
        }

    def listing(self) -> dict:
        track_id = self.mostly(self.key("t", 900), [None, "T1"], 0.03)
        return {
            "release_id": int(self.key("", 60)),
            "track_no": 1,
            "track_id": track_id,
        }

    def track_update(self) -> dict:
        op = self.mostly("upsert", ["delete", "delete", "DELETE"], 0.25)
        fixed_fields = {
            "name": "Dawn",
            "popularity": "50",
            "explicit": None,
            "release_date": "1999",
        }
        row = self.track() | (fixed_fields if self.random.random() < 0.3 else {})
        return row | {"id": self.key("t", 120), "op": op}

    def artist_update(self) -> dict:
        partial_update = {
            name: value
            for name, value in self.artist().items()
            if self.random.random() < 0.7
        }
        return partial_update | {"id": self.key("a", 130)}

    def feed(self, make_row, count: int, days: int = 6) -> list[dict]:
        """Generate updates with timestamp ties, early/late arrivals and possibly altered replays."""
        rng = self.random
        day = timedelta(days=1)
        microsecond = timedelta(microseconds=1)
        delays = [
            -microsecond,
            timedelta(),
            timedelta(seconds=1.5),
            day / 4,
            day,
            day + microsecond,
            3 * day,
        ]
        rows = []
        for update_id in rng.sample(range(2**32, 2**32 + 10 * count), count):
            changed_at = FEED_START + timedelta(minutes=10 * rng.randrange(days * 144))
            envelope = {"update_id": update_id, "changed_at": changed_at}
            row = (
                make_row() | envelope | {"received_at": changed_at + rng.choice(delays)}
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
            if rng.random() < 0.2:
                replayed_at = row["received_at"] + rng.choice(
                    [microsecond, day / 2, 4 * day]
                )
                altered_row = make_row() | envelope | {"changed_at": replayed_at}
                rows.append(
                    rng.choice([row, altered_row]) | {"received_at": replayed_at}
                )
        rng.shuffle(rows)
        return rows

    def deliveries(self, make_row, columns: Sequence[str]) -> list[dict]:
        rng = self.random
        layouts = [
            (columns, 150),
            (rng.sample(columns, len(columns)), 60),
            (["extra", *columns[:-1], "id", "", "Name"], 60),
            (columns[1:], 3),
            (columns, 1),
            (columns, 0),
        ]
        files = [['id,"name', "a,b", "", 'id,"name'], ["", "a", "a,b"]]
        files.append(
            ["on,big,day,none", "TRUE,1,2000-02-29,", 'false,4294967296,1999-01-01,""']
        )
        for column_names, row_count in layouts:
            header = self.csv_line(column_names)
            bad_lines = [
                "",
                header,
                "\ufeff" + header,
                "a,b",
                'a"b"c',
                '"a"b,c',
                '"open,',
                ",",
            ]
            records = [
                self.csv_line(map(make_row().get, column_names))
                for _ in range(row_count)
            ]
            body = [self.mostly(record, bad_lines, 0.1) for record in records]
            files.append(
                "\n".join([rng.choice(["", "\ufeff"]) + header, *body]).split("\n")
            )
        rows = [
            {
                "file_name": f"file{file_index}.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for file_index, lines in enumerate(files)
            for line_no, text in enumerate(lines, start=1)
        ]
        rng.shuffle(rows)
        return rows

    def csv_line(self, values) -> str:
        def format_field(text: str) -> str:
            needs_quotes = set(text) & set(',"\n') or self.random.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ",".join(format_field(value or "") for value in values)
