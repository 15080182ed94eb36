"""Small synthetic tables with a high density of edge cases.

Values are drawn from short lists to force frequent collisions: null and empty keys, duplicate
rows, ties, plays within the same second, and timestamps on both sides of every boundary. The
malformed JSON bodies and log lines are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from playledger.functions.calendar import date_to_epoch
from playledger.operators.plays import PLAY_TEXT_COLUMNS
from playledger.plans.inputs import DEFAULT_TIME
from tests.support import RECEIVED_AT, write_tables

ARTISTS = [
    *("Quorvane", "Quorvane", "QUORVANE", "Quorvane ", "Bel", "bel", " Cor", "", None),
    *("Café", "Café", "～ wave", "\U0001f312 moon", "Жук", "a:b", "x | y"),
    *('say "hi", x=1', "back\\n\\", "two\r\nlines\r", "tab\there", "long " * 300),
]
TITLES = [
    "One",
    "one",
    "Two",
    "Two",
    'a" duration=9',
    "\\\\",
    "new\nline",
    "ダンス",
    "",
    None,
]
TAGS = [
    "metal",
    "Doom METAL",
    "sludge",
    "rock",
    "Rock",
    "pop",
    "jazz",
    "a,b",
    " folk",
    "",
    None,
]
ARTIST_MBIDS = [*(f"ar-{i}" for i in range(14)), "AR-1", "", None, None]
TRACK_MBIDS = [*(f"tr-{i}" for i in range(12)), "", None]
DURATIONS = [225_999, 185_000, 3_600_000, 59_999, 0, -5, None]
FLAGS = [True, True, False, False, None]

_BOUNDARY_TIMESTAMPS = [
    *(
        date_to_epoch(2014),
        date_to_epoch(2015),
        date_to_epoch(2013, 2),
        date_to_epoch(2014, 7),
        date_to_epoch(2012, 2, 29),
    ),
    *(date_to_epoch(2014, 3, 9) + 9000, DEFAULT_TIME),
]
_NON_STRING_VALUES = [{}, [], 7, 1.5, True, None, ["x"]]
_NUMERIC_STRINGS = [
    "0",
    "12",
    "007",
    "2147483648",
    "9" * 18,
    "1" * 19,
    "9" * 19,
    "-3",
    "3:45",
    " 4",
    "4\n",
]
_MALFORMED_BODIES = [
    *(
        None,
        "",
        "  ",
        "\n",
        "null",
        " null ",
        "nu",
        "503",
        "503 busy",
        "true",
        '"text"',
    ),
    *(
        "<html>busy</html>",
        '{"error": "41", "message": "no"}',
        '{"error": null}',
        "[1]]",
        "1,2",
    ),
    *('{"name": "Bel"} x', "[null, 3, [], {}]", '[{"error": "1"}]', "{}", "[]"),
]


def write_edge_case_tables(output_dir, seed=1):
    generator = _EdgeCaseGenerator(seed)
    plays = generator.plays()
    return write_tables(
        output_dir,
        plays=plays,
        artists=generator.many(16, generator.artist),
        artist_tags=generator.artist_tags(),
        similar_artists=generator.many(40, generator.similar_artist),
        tracks=generator.many(14, generator.track),
        tag_overrides=[
            {"tag": tag} for tag in ("rock", "rock", "metal", "POP", "tag-1", None)
        ],
        play_pages=generator.pages(plays),
        artist_responses=generator.artist_responses(plays),
        track_responses=generator.many(50, generator.track_response),
        tag_responses=generator.many(50, generator.tag_response),
        top_track_responses=generator.many(70, generator.top_track_response),
        log_lines=generator.log_lines(),
    )


class _EdgeCaseGenerator(random.Random):
    def many(self, count, factory):
        return [factory() for _ in range(count)]

    def time(self):
        offsets = [
            -1801,
            -1800,
            -1,
            0,
            0,
            1,
            1800,
            3601,
            self.randrange(-200_000, 200_000),
        ]
        return self.choice(_BOUNDARY_TIMESTAMPS) + self.choice(offsets)

    def artist_key(self):
        return {
            "artist_mbid": self.choice(ARTIST_MBIDS),
            "artist_name": self.choice(ARTISTS),
        }

    def stored_at(self):
        timestamp = datetime.fromtimestamp(self.time(), timezone.utc)
        return self.choice(
            [None, timestamp, timestamp + timedelta(microseconds=123_456)]
        )

    def play(self):
        return {
            "user_id": self.choice([1, 1, 1, 2, 3, 2**40]),
            "time_utc": self.time() if self.random() < 0.95 else None,
            **self.artist_key(),
            "track_mbid": self.choice(TRACK_MBIDS),
            "track_name": self.choice(TITLES),
            "album_mbid": self.choice(["al-1", "", None]),
            "album_name": self.choice(TITLES),
        }

    def plays(self):
        plays = self.many(300, self.play)
        for original in self.sample(plays, 60):
            column = self.choice(list(original))
            plays += [original, {**original, column: self.play()[column]}]
        plays += [
            {**self.play(), "user_id": 8, "time_utc": time_utc}
            for time_utc in (-1, 0, 1)
        ]
        plays.append({**self.play(), "user_id": 9, "time_utc": None})
        # Plays with the same value in different columns must not be treated as duplicates.
        plays += [
            {"user_id": 4, "time_utc": DEFAULT_TIME, name: "x"}
            for name in PLAY_TEXT_COLUMNS
        ]
        self.shuffle(plays)
        return plays

    def artist(self):
        return {
            **self.artist_key(),
            "listeners": self.choice([0, 5, None]),
            "playcount": self.choice([2**40, None]),
            "placeformed": self.choice(ARTISTS),
            "yearformed": self.choice([1990, None]),
            "image": self.choice(TITLES),
            "created_date": self.stored_at(),
            "is_metal": self.choice(FLAGS),
        }

    def artist_tags(self):
        tags = self.many(24, lambda: {**self.artist_key(), "tag": self.choice(TAGS)})
        tag_chain = ["metal", *(f"tag-{i}" for i in range(1, 5))]
        for i, pair in enumerate(zip(tag_chain, tag_chain[1:])):
            key = {"artist_mbid" if i % 2 else "artist_name": f"link-{i}"}
            tags += [{**key, "tag": tag} for tag in pair]
        return [
            *tags,
            *tags[:5],
            {"tag": "lonely metal"},
            {"artist_mbid": "", "tag": "lonely"},
        ]

    def similar_artist(self):
        return {
            **self.artist_key(),
            "similar_artist_name": self.choice([*ARTISTS, *TAGS]),
        }

    def track(self):
        return {
            "track_mbid": self.choice(TRACK_MBIDS),
            "track_name": self.choice(TITLES),
            "artist_name": self.choice(ARTISTS),
            "duration": self.choice(DURATIONS),
            "listeners": self.choice([3, None]),
            "created_date": self.stored_at(),
        }

    def loose(self, **fields):
        """Return a JSON object in which any field may be missing or have the wrong type."""
        present_fields = {
            name: value for name, value in fields.items() if self.random() < 0.93
        }
        return {
            name: value if self.random() < 0.92 else self.choice(_NON_STRING_VALUES)
            for name, value in present_fields.items()
        }

    def listed(self, factory):
        values = self.many(self.choice([0, 1, 1, 3, 6]), factory)
        if len(values) == 1 and self.random() < 0.7:
            return values[0]
        return self.sample([*values, self.choice(_NON_STRING_VALUES)], len(values))

    def body(self, payload):
        text = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        if self.random() < 0.25:
            return self.choice([*_MALFORMED_BODIES, text[:-1]])
        return self.choice([text, text, f"\n {text}\t"])

    def entry(self, play):
        return self.loose(
            date=self.loose(
                uts=self.choice([str(play["time_utc"])] * 20 + _NUMERIC_STRINGS[1::2])
            ),
            artist={
                "mbid": play.get("artist_mbid"),
                "content": play.get("artist_name"),
            },
            mbid=play.get("track_mbid"),
            name=play.get("track_name"),
            album={"mbid": play.get("album_mbid"), "content": play.get("album_name")},
        )

    def pages(self, plays):
        pages = []
        for user_id in (1, 2, 3, 9, 10):
            user_plays = [
                play
                for play in plays
                if play["user_id"] == user_id and play["time_utc"]
            ]
            user_plays = sorted(user_plays, key=lambda play: play["time_utc"]) or [
                self.play()
            ]
            watermark = user_plays[-1]["time_utc"] or 0
            pool = [
                *user_plays[-2:],
                *user_plays[-1:],
                self.choice(user_plays),
                self.play(),
            ]
            pool += [
                {**self.play(), "time_utc": watermark + offset}
                for offset in (-1, 0, 1, 1, 60, 10**7)
            ]
            for _ in range(14):
                entries = self.listed(lambda pool=pool: self.entry(self.choice(pool)))
                pages.append(
                    {
                        "page_id": len(pages),
                        "user_id": user_id,
                        "body": self.body(entries),
                    }
                )
        pages += [
            {"page_id": 1000 + i, "body": body}
            for i, body in enumerate(_MALFORMED_BODIES)
        ]
        return pages + self.sample(pages, 10)

    def artist_answer(self):
        image_sizes = ["small", "large", "Large"]
        return self.loose(
            mbid=self.choice([*ARTIST_MBIDS[-6:], "new-1", "new-1", "new-2"]),
            name=self.choice([*ARTISTS[3:9], "New", "New"]),
            stats=self.loose(
                listeners=self.choice(_NUMERIC_STRINGS),
                playcount=self.choice(_NUMERIC_STRINGS),
            ),
            bio=self.loose(
                placeformed=self.choice(ARTISTS),
                yearformed=self.choice(_NUMERIC_STRINGS),
                formationlist=self.loose(
                    yearfrom="1999", yearto=self.choice(_NUMERIC_STRINGS)
                ),
            ),
            image=self.listed(
                lambda: self.loose(
                    size=self.choice(image_sizes), content=self.choice(TITLES)
                )
            ),
            tags=self.loose(
                tag=self.listed(lambda: self.loose(name=self.choice(TAGS)))
            ),
            similar=self.loose(
                artist=self.listed(lambda: self.loose(name=self.choice(ARTISTS)))
            ),
        )

    def artist_responses(self, plays):
        return [
            {
                "artist_mbid": play.get("artist_mbid"),
                "artist_name": play.get("artist_name"),
                "body": self.body(self.artist_answer()),
            }
            for play in self.choices(plays, k=260)
        ]

    def track_response(self):
        numeric_fields = {
            name: self.choice(_NUMERIC_STRINGS)
            for name in ("duration", "listeners", "playcount")
        }
        return {
            "track_mbid": self.choice([*TRACK_MBIDS, "never-played"]),
            "artist_name": self.choice(ARTISTS),
            "track_name": self.choice(TITLES),
            "body": self.body(self.loose(**numeric_fields)),
        }

    def tag_response(self):
        similar_tags = self.listed(lambda: self.choice([*TAGS, *TITLES]))
        return {"tag": self.choice([*TAGS, *TITLES]), "body": self.body(similar_tags)}

    def top_track_response(self):
        def make_entry():
            numeric_fields = {
                name: self.choice(_NUMERIC_STRINGS) for name in ("rank", "playcount")
            }
            return self.loose(name=self.choice(TITLES), **numeric_fields)

        return {**self.artist_key(), "body": self.body(self.listed(make_entry))}

    def line(self, time_utc):
        def choose_quoted(values):
            return json.dumps(self.choice(values) or "", ensure_ascii=False).replace(
                "\\t", "\t"
            )

        artist_field = f"artist_name={choose_quoted(ARTISTS)}"
        duration_field = (
            f"duration={self.choice(['', '0', '225999', '185000', '9' * 18])}"
        )
        if self.random() < 0.4:
            flag = self.choice(
                ["true", "TRUE", "1", "false", "False", "0", "", "yes", "t"]
            )
            return (
                f"{time_utc} {artist_field} album_name={choose_quoted(TITLES)} tags={choose_quoted(TAGS)} {duration_field} "
                f"listeners={self.choice(['', '4'])} track_name={choose_quoted(TITLES)} is_metal={flag}"
            )
        timestamp = (
            f"{datetime.fromtimestamp(time_utc, timezone.utc):%Y-%m-%d %H:%M:%S}"
        )
        timestamp = self.choice(
            [timestamp] * 9 + ["2014-02-30 10:00:00", "2014-01-01 25:00:00"]
        )
        return (
            f"{timestamp} time_utc={time_utc} artist_mbid={self.choice(ARTIST_MBIDS) or ''} {artist_field} "
            f"track_mbid={self.choice(TRACK_MBIDS) or ''} track_name={choose_quoted(TITLES)} "
            f"album_mbid= album_name={choose_quoted(TITLES)} {duration_field}"
        )

    def log_lines(self):
        min_time = int(RECEIVED_AT.timestamp()) - 9999 * 86_400
        lines = []
        for _ in range(400):
            line = self.line(
                self.choice([self.time()] * 12 + [min_time, min_time - 1, 5, 2 * 10**9])
            )
            malformed_lines = [
                *(
                    None,
                    "",
                    line[: len(line) // 2],
                    f" {line}",
                    f"{line} ",
                    f"{line} duration=1",
                ),
                *(
                    line.replace('="', '="\\t', 1),
                    line.replace('="', '=""', 1),
                    f"1{line}",
                ),
                line.replace("duration=", "duration=-"),
            ]
            lines.append(
                {
                    "user_id": self.choice([1, 1, 2]),
                    "received_at": RECEIVED_AT
                    + timedelta(microseconds=self.choice([0, 0, 1])),
                    "index_name": self.choice(
                        ["music", "music", "main", "a/b=c", "", None]
                    ),
                    "source_type": self.choice(
                        ["listens"] * 9 + ["Listens", "sync_agent", None]
                    ),
                    "line": (
                        line if self.random() < 0.85 else self.choice(malformed_lines)
                    ),
                }
            )
        return lines + self.sample(lines, 40)
