"""Small raw tables that cover edge cases.

All card numbers, ids, posts and malformed records here are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from swipebeat.sources.raw import SCHEMAS

NAN, INF = float("nan"), float("inf")

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " 7",
    "7 ",
    "007",
    "a,b",
    'say "hi"',
    "\\N",
    "a\\",
    "two\nlines",
    "#1",
    "ａ",
    "😀",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_CARDS = [f"c{number}" for number in range(14)]
_POSTCODES = ["01234", "1234", "20000", "20001", "east", "west", ""]
_BAD_TIMES = [
    None,
    "",
    "29-02-2023 10:00:00",
    "01-01-2023 24:00:00",
    "1-1-2023 10:00:00",
    "01-01-2023 10:00:00\n",
    " 01-01-2023 10:00:00",
    "01-01-2023 10:00:60",
    "01-01-２０２３ 10:00:00",
]
_EXTREME_TIMES = ["31-12-1969 23:59:59", "10-10-1582 00:00:00", "31-12-9999 23:59:59"]
_BAD_PAYLOADS = [
    None,
    "",
    "42",
    "null",
    "[]",
    "{}",
    "{'card_id': 1}",
    '{"card_id": 1',
    "{} {}",
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all raw tables to ``folder``; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        fields = {
            n: _ARROW_TYPES[dtype]
            for n, dtype in (f.split() for f in schema.split(","))
        }
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write tables with nulls, duplicates, orphaned ids, edge-case text and one hot key each."""
    generator = _EdgeCaseGenerator(seed)
    return write_tables(
        folder, **{name: getattr(generator, name)() for name in SCHEMAS}
    )


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, *edge_cases, rate=0.12):
        return self.choice(edge_cases) if self.random() < rate else default

    def key(self, keys):
        return self.mostly(
            self.mostly(self.choice(keys), keys[0], rate=0.35), None, *EDGE_CASE_IDS
        )

    def numbered(self, rows, step=2**33):
        rows = rows + self.sample(rows, len(rows) // 10)
        numbered = [((index - 20) * step, *row) for index, row in enumerate(rows)]
        return self.sample(numbered, len(numbered))

    def time_text(self, start, hours):
        offset = timedelta(
            hours=self.randrange(hours), seconds=self.choice([0, 0, 1, 30, 59, 60, 119])
        )
        text = (start + offset).strftime("%d-%m-%Y %H:%M:%S")
        return self.mostly(
            self.mostly(text, *_EXTREME_TIMES, rate=0.01), *_BAD_TIMES, rate=0.05
        )

    def compact_date(self):
        return self.mostly(
            f"202312{self.randint(20, 28)}", None, "20230229", "2023-12-24", "2023122"
        )

    def card_transactions(self):
        def make_record():
            card = self.key(_CARDS)
            amount = 0.1 if card == "c1" else round(self.uniform(5, 200), 2)
            status = self.mostly(
                "GENUINE", "FRAUD", "FRAUD", "genuine", "GENUINE ", None, rate=0.3
            )
            return (
                card,
                self.mostly(f"m{card}", None, "other"),
                (
                    self.mostly(amount, None, NAN, INF, -INF, 0.0, -5.0)
                    if card != "c2"
                    else None
                ),
                self.mostly(self.choice(_POSTCODES), None, "nowhere"),
                self.key([f"t{number}" for number in range(30)]),
                self.time_text(datetime(2023, 12, 24), 24 * 8),
                "FRAUD" if card == "c3" else status,
            )

        return self.numbered([make_record() for _ in range(700)])

    def card_member(self):
        boundaries = [
            datetime(2010, 2, 2, tzinfo=UTC),
            datetime(2020, 1, 1, tzinfo=UTC),
        ]
        timestamps = [
            boundary + timedelta(microseconds=step)
            for boundary in boundaries
            for step in (-1, 0, 1, 10**14)
        ]
        return [
            (
                card,
                self.mostly(f"m{card}", None, "mc0"),
                self.mostly(self.choice(timestamps), None),
                self.mostly("05/13", None),
                self.mostly("Ostrevia", None, ""),
                self.choice([None, *EDGE_CASE_IDS]),
            )
            for card in [*_CARDS[:-1], *EDGE_CASE_IDS[:9], "unused"]
        ]

    def member_score(self):
        members = [
            f"m{card}" for card in [*_CARDS[:-2], *EDGE_CASE_IDS]
        ] + EDGE_CASE_IDS
        return [
            (member, self.mostly(640, None, 0, 199, 200, rate=0.3))
            for member in members
        ]

    def postcode_geo(self):
        coords = [
            (40.0, -74.0),
            (40.0, -73.0),
            (41.5, -74.0),
            (41.5, -74.0),
            (0.0, 179.9),
        ]
        coords += [(0.0, -179.9), (90.0, 180.0)]
        rows = [
            (
                postcode,
                *lat_lon,
                self.choice(EDGE_CASE_IDS),
                self.choice(["North", "South", "", None]),
                None,
            )
            for postcode, lat_lon in zip(_POSTCODES, coords, strict=True)
        ]
        invalid_coords = [
            (NAN, 0.0),
            (None, 0.0),
            (90.1, 0.0),
            (0.0, -180.1),
            (0.0, INF),
        ]
        rows += [
            ("01234", *lat_lon, "Lost", "North", "t1") for lat_lon in invalid_coords
        ]
        return self.numbered(
            [
                ("1234", 1.0, 1.0, "Old", "North", "t1"),
                *rows,
                (None, 0.0, 0.0) + ("",) * 3,
            ]
        )

    def pos_messages(self):
        def make_payload():
            message = {
                "card_id": self.key([*_CARDS, "stranger", 9999999999999999]),
                "member_id": self.mostly("m", 7, True, "[7]", [7], {"id": 7}),
                "amount": self.mostly(
                    self.randint(1, 30000) / 100, "12.5", "1e2", -3, 0.1, "NaN", "1,5"
                ),
                "postcode": self.mostly(
                    self.choice(_POSTCODES[:4]), 1234, "nowhere", "east", "west"
                ),
                "pos_id": "t1",
                "transaction_dt": self.time_text(datetime(2023, 12, 31, 12), 16),
            }
            message |= self.mostly({}, {"score": 900}, {"Amount": 1}, rate=0.03)
            text = json.dumps(dict(self.sample(list(message.items()), len(message))))
            return self.mostly(text, f"{text} x", *_BAD_PAYLOADS, rate=0.05)

        start = datetime(2023, 12, 31, 16, tzinfo=UTC)
        arrivals = [
            start + timedelta(minutes=step * 2 + self.mostly(0, -9, 0.01))
            for step in range(350)
        ]
        return self.numbered(
            [(arrival, make_payload()) for arrival in arrivals], step=9000
        )

    def play_log(self):
        def make_line():
            song = self.mostly(
                f"s{int(self.paretovariate(0.6)) % 25}", "", "S1", '"s1"', "ａ", "😀"
            )
            hour = self.mostly(
                self.randrange(24), "24", "-1", "+7", "007", "7.0", "", "1234567890"
            )
            day = f"2023-12-{self.randint(21, 31)}"
            day = self.mostly(
                day,
                "2023-11-24",
                "2024-01-01",
                "2023-02-30",
                "2023-12-2",
                "2023-12-24 ",
            )
            return self.mostly(
                f"{song},u,0,{hour},{day}",
                None,
                "",
                "a,b,c,1",
                f"{song},,,{hour},{day},,x",
            )

        return self.numbered([(make_line(),) for _ in range(3000)])

    def listen_activity(self):
        users = [f"u{n}" for n in range(60)]
        songs = [f"s{n}" for n in range(25)]
        rows = [
            (self.key(users), "NA", self.key(songs), self.compact_date())
            for _ in range(500)
        ]
        return [*rows, *rows[:30], (None, None, None, None)]

    def song_artists(self):
        songs = [f"s{n}" for n in range(22)] + EDGE_CASE_IDS + [None]
        rows = [
            (song, self.artist())
            for song in songs
            for _ in range(self.mostly(1, 2, 3, rate=0.3))
        ]
        return rows + rows[:4]

    def artist(self):
        return self.mostly(str(self.randint(5, 14)), None, *EDGE_CASE_IDS, rate=0.25)

    def notification(self):
        return self.mostly(f"n{self.randrange(8)}", None, *EDGE_CASE_IDS, rate=0.3)

    def notification_clicks(self):
        users = [f"u{n}" for n in range(70)]
        rows = [
            (self.notification(), self.key(users), self.compact_date())
            for _ in range(400)
        ]
        return rows + rows[:30]

    def notification_artists(self):
        rows = [(self.notification(), self.artist()) for _ in range(45)]
        return [*rows, *rows[:10], ("silent", None)]

    def social_profiles(self):
        words = [
            "The",
            "don't",
            "Café_x,",
            "#A1",
            "shoes",
            "SALE",
            "İstanbul",
            "Kelvin",
            "a\nb",
            "😀",
        ]

        def make_profile():
            label = self.choice(["brand", "female", "male"])
            post = " ".join(self.choices([*words, label, label], k=self.randrange(9)))
            return (
                self.choice([True, False, None]),
                self.mostly(label, "Male", "brand ", "unknown", None),
                self.mostly(1.0, 0.9999, NAN, None, rate=0.25),
                self.choice([label, label, "male", "male\nfemale", None]),
                self.choice([None, *EDGE_CASE_IDS]),
                self.choice(["00AA11", "00aa11", "0", None]),
                self.choice(["4.40E+05", "000000", None]),
                self.mostly(post, None),
                None,
                None,
            )

        return self.numbered([make_profile() for _ in range(150)])

    def profile_upload(self):
        lines = [
            'TRUE,male,1,male,"one, two",001122,000000,"say ""hi""", padded ,',
            'false,brand,0.5,,back\\slash,001122,0,"ends with \\",,""',
            ",,,,,,,,,",
            "fAlSe,female,1e-1,,#first,12,34,\\N,,",
            "yes,male,1,,,1,2,bad flag,,",
            "true,male,NaN,,,1,2,bad number,,",
            "true,male,1d,,,1,2,bad number,,",
            "true,male,1,,,1,2,too few,",
            "true,male,1,,,1,2,too many,,,",
            "",
            None,
        ]
        return self.numbered([(line,) for line in lines])
