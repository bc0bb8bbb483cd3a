"""Generate a small synthetic catalogue of edge cases and deliberately corrupted data.

Documents are built well-formed and then randomly corrupted by dropping keys and injecting values
of the wrong type at any depth. The data is skewed towards one manga, path, log file and process.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from tests.builders import chapter, day, log_line, manga, relationship, request

_WRONG_TYPE_VALUES = [
    None,
    [],
    {},
    "",
    "text",
    7,
    True,
    ["x"],
    {"k": 1},
    '{"id":"m1"}',
    2**31,
    -3,
]
_TITLES = ["Alpha", "alpha", "Alpha", "", " ", "Ünï", "Ａ", "🌙", 'a "b" \\ c', None]
_TAGS = ["Action", "action", "Horror", "Girls' Love", "Café", "A&B=C", "100%", "", None]
_NAMES = ["Ann", "ann", "Bo", "Cy", "Di", "Ed", "", None]
_NUMBERS = [
    "1",
    "2",
    "007",
    "7.5",
    "7b",
    "9",
    "12",
    "40000",
    "999999999",
    "1234567890",
    "5\n",
    "",
]
_MANGA_IDS = [f"m{number}" for number in range(60)]
_FAILED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    '{"data":null}',
    '{"data":{}}',
    '{"data":[{"id"',
]
_SQL = [
    "SELECT 1",
    "select 'where' From Raw.Manga",
    "SELECT a FROM b LIMIT 5",
    "SELECT  2.50 ,t1.a, x_2, $3, -4, 1.2.3, é5",
    "SELECT 'it''s', '', 'open 12",
    "SELECT 'a''b",
    "SELECT 'duration: 5000.000 ms' -- app=dashboards client=x LOG:  y",
    "",
    " \t ",
]


class _Generator(Random):
    def time(self) -> datetime:
        boundaries = [
            day(5, 20, 6),
            day(5, 27, 6),
            day(7, 1),
            datetime(2018, 1, 1, tzinfo=UTC),
        ]
        return self.choice(
            [
                self.choice(boundaries) - timedelta(microseconds=self.randrange(2)),
                day(5, 1) + timedelta(hours=self.randrange(1600)),
                day(6, 5) + timedelta(seconds=self.randrange(3)),
                day(1, 1) - timedelta(days=self.randrange(2700)),
            ]
        )

    def time_text(self) -> str:
        if self.random() < 0.02:
            return self.choice(
                ["soon", "2025-02-30T00:00:00+00:00", "2025-13-01T00:00:00Z", ""]
            )
        zone = timezone(timedelta(minutes=self.choice([0, 0, 0, 330, -480])))
        text = self.time().astimezone(zone).isoformat()
        return text.replace("+00:00", self.choice(["+00:00", "Z"]))

    def pull(self) -> datetime:
        near_checkpoint = [day(4, 14, 4), day(4, 14, 5), day(4, 14, 6)]
        return self.choice(
            [day(1, 1), *near_checkpoint, day(5, 10), day(6, 1), day(6, 20), day(7, 2)]
        )

    def pull_or_none(self) -> datetime | None:
        return self.pull() if self.random() > 0.1 else None

    def manga_id(self) -> str:
        return "m1" if self.random() < 1 / 3 else self.choice(_MANGA_IDS)

    def some(self, values: list, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))

    def damaged(self, value, rate: float = 0.015):
        if self.random() < rate:
            return self.choice(_WRONG_TYPE_VALUES)
        if isinstance(value, dict):
            return {
                k: self.damaged(v, rate)
                for k, v in value.items()
                if self.random() > rate
            }
        return (
            [self.damaged(v, rate) for v in value] if isinstance(value, list) else value
        )

    def text_of(self, value) -> str:
        text = json.dumps(
            self.damaged(value),
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )
        return (
            self.choice([text[:-1], text + " x", text + "}"])
            if self.random() < 0.03
            else text
        )

    def manga(self, manga_id: str) -> dict:
        creators = [
            relationship(role, name=self.choice(_NAMES))
            for role in self.some(["author", "artist"], 3)
        ]
        covers = [
            relationship("cover_art", fileName=name)
            for name in self.some(["a.jpg", "", None], 2)
        ]
        return manga(
            manga_id,
            tags=self.some(_TAGS, 6),
            relationships=creators + covers,
            title=self.titles(),
            altTitles=[self.titles()],
            description=self.choice(
                [[], {"en": None, "ja": "あ"}, {"en": "", "ja": "あ"}]
            ),
            status=self.choice(
                ["ongoing", "ongoing", "Ongoing", "completed", "", None]
            ),
            year=self.choice([2019, "2020", 1999, "", None] * 4 + ["n/a"]),
            contentRating=self.choice(["safe", "safe ", "erotica", None]),
            originalLanguage=self.choice(["ja", None]),
            createdAt=self.time_text(),
            updatedAt=self.time_text(),
        )

    def titles(self) -> dict:
        languages = self.sample(["zh", "en", "ja-ro", "ko", "de"], self.randint(0, 4))
        return {language: self.choice(_TITLES) for language in languages}

    def chapter(self, chapter_id: str) -> dict:
        groups = [
            relationship("scanlation_group", name=name) for name in self.some(_NAMES, 2)
        ]
        timestamps = {
            key: self.time_text()
            for key in ("publishAt", "readableAt", "createdAt", "updatedAt")
        }
        return chapter(
            chapter_id,
            self.manga_id(),
            groups=self.some([relationship("scanlation_group")], 1) + groups,
            volume=self.choice(["1", "", 2, None]),
            chapter=self.choice([*_NUMBERS, None]),
            title=self.choice(_TITLES),
            externalUrl=self.choice(["", None, "https://elsewhere.example"]),
            isUnavailable=self.choice([False, False, False, "false", True, None]),
            pages=self.choice([20, "3", None, 2**31 - 1]),
            **{key: text for key, text in timestamps.items() if self.random() > 0.05},
        )

    def statistics(self) -> dict:
        ratings = [8.255, "8.245", 7, 0, -1.005, 999.994, None, "", 6.5, 9.1]
        votes = {
            str(score): self.choice([0, 1, 5, "2", -1, 2**31 - 1])
            for score in range(12)
        }
        return {
            "rating": {
                "average": self.choice([*ratings, 999.995]),
                "bayesian": self.choice(ratings),
                "distribution": self.choice([votes, votes, {}, None]),
            },
            "follows": self.choice(
                [0, 5, "12", 900, 2**31 - 1, -(2**31), "", None] * 2 + ["1k+"]
            ),
            "comments": self.choice([None, {"repliesCount": 3}]),
        }

    def pages(self, count: int, make_body) -> list[tuple]:
        rows = [
            (
                3 * n,
                self.pull(),
                self.text_of(make_body()) if n % 5 else self.choice(_FAILED_BODIES),
            )
            for n in range(count)
        ]
        return rows + self.choices(rows, k=4) + [rows[1]] * 10

    def listing(self, make_document, ids: list[str], max_count: int):
        return lambda: {
            "data": [make_document(doc_id) for doc_id in self.some(ids, max_count)]
        }

    def follow_pages(self) -> list[tuple]:
        def make_follows_body() -> dict:
            ids = self.some(_MANGA_IDS[:30], 8)
            data = [
                {"id": manga_id, "attributes": {"title": self.titles()}}
                for manga_id in ids
            ]
            return {"data": data, "total": self.choice([3, "20", 100, None, "many"])}

        def make_ratings_body() -> dict:
            values = [1, 7, "8", 10, 0, 11, "great", None]
            entries = {
                manga_id: {"rating": self.choice(values), "createdAt": self.time_text()}
                for manga_id in self.some(_MANGA_IDS[:30], 12)
            }
            return {"ratings": entries or []}

        endpoints = {
            "follows": make_follows_body,
            "ratings": make_ratings_body,
            "Ratings": make_ratings_body,
        }
        return [
            (page_id + id_offset, fetched_at, body, page_id % 7, endpoint)
            for id_offset, (endpoint, make_body) in enumerate(endpoints.items())
            for page_id, fetched_at, body in self.pages(16, make_body)
        ] + [(1000, day(6, 1), None, 99, "follows")]

    def request(self, row_id: int) -> dict:
        manga_id = self.manga_id()
        paths = ["/manga"] * 5 + [
            f"/manga/{manga_id}",
            f"/manga/{manga_id}/chapters",
        ] * 2
        paths += ["/chapters/recent"] * 2 + [
            "/health",
            "/manga/",
            "/manga//chapters",
            "",
            None,
        ]
        paths += ["/Manga", "/manga/m1/chapters\n", "/manga/{id}"]
        query_params = (
            "limit=1 limit=3 limit=100 limit=101 limit= limit=x Limit=2 %6Cimit=2 offset=2 offset=95"
            " offset=-1 offset=2147483647 offset=2147483648 status=ongoing status status= debug"
            " tag=Action tag=Girls%27+Love tag=Caf%C3%A9 tag=A%26B=C tag=100% tag=%zz"
            " content_rating=safe content_rating=safe+"
        ).split()
        durations = [self.uniform(0, 900)] * 6 + [5.0, None, float("nan"), float("inf")]
        return request(
            row_id,
            ts=day(6, 16)
            + timedelta(
                hours=12 * self.randrange(34), seconds=self.choice([0, -1, 90])
            ),
            request_id=f"r{self.randrange(150)}",
            method=self.choice(["GET"] * 8 + ["POST", None]),
            path=self.choice(paths),
            query_string=self.choice(
                ["&".join(self.some(query_params, 3))] * 6 + [None, " ", "&&="]
            ),
            status_code=self.choice([200, 200, 399, 400, 500, None]),
            duration_ms=self.choice(durations),
            client_ip=self.choice(["192.0.2.1", "192.0.2.2", "", None]),
        )

    def line(self) -> str:
        ms = self.choice(
            ["0.001", "999.999", "1000.000", "999999999999.999", "1.5", "2.25x"]
        )
        sql = self.choice(_SQL)
        messages = [
            f"statement: {sql}",
            f"duration: {ms} ms",
            f"duration: {ms} ms  statement: {sql}",
        ]
        entry = log_line(
            self.choice([*messages, *messages, "flushed", ""]),
            pid=self.choice([1, 1, 1, 2, 3, self.randrange(30), 10**17, 10**18]),
            level=self.choice(["LOG"] * 6 + ["ERROR", "STATEMENT", "log"]),
            app=self.choice(
                ["dashboards"] * 3
                + ["Dashboards", " rest  api ", "", "a client=b", "é"]
            ),
            time=self.choice(
                ["2025-06-29 10:00:00", "2025-06-29 09:59:59"] * 9
                + ["2025-06-31 10:00:00"]
            ),
        )
        non_entry_lines = [
            "\tAND x = 'b'",
            "\t",
            "\t\t" + entry,
            "\tb' , 3",
            "",
            "noise",
            entry[:50],
        ]
        return entry if self.random() < 0.7 else self.choice(non_entry_lines)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    gen = _Generator(seed)
    chapter_ids = [f"c{number}" for number in range(1100)]
    lines = [(7 * n - 50, gen.choice("aaabc"), gen.line()) for n in range(700)]
    queries = [
        "SELECT $1",
        None,
        "SELECT * FROM pg_stat_statements",
        "pgXstatXstatements",
    ]
    block_counts = [0, 0, 1, 15, 2**63 - 1]
    tables = {
        "manga_responses": [
            (manga_id, gen.pull_or_none(), gen.text_of(gen.manga(manga_id)))
            for manga_id in _MANGA_IDS[:50]
        ]
        + [("unmentioned", None, "{")],
        "chapter_responses": [
            (
                chapter_id,
                gen.manga_id(),
                gen.pull_or_none(),
                gen.text_of(gen.chapter(chapter_id)),
            )
            for chapter_id in chapter_ids[:600]
        ],
        "manga_statistics": [
            (
                manga_id,
                gen.text_of(gen.statistics()),
                gen.choice([day(5, 10), day(6, 1)]),
            )
            for manga_id in _MANGA_IDS[5:55]
        ],
        "user_follows": [
            (
                manga_id,
                gen.choice(_TITLES) or "",
                gen.time(),
                gen.choice([None, 0, 3, 9, 11]),
                None,
            )
            for manga_id in _MANGA_IDS[1::3]
        ],
        "job_checkpoints": [
            ("load_chapters", day(5, 20, 6), None),
            ("load_manga", day(2, 10, 6), day(2, 10, 7)),
            ("notify_new_chapters", day(4, 14, 6), None),
            ("notify_new_manga", day(4, 14, 5), None),
        ],
        "manga_pages": gen.pages(20, gen.listing(gen.manga, _MANGA_IDS, 10)),
        "chapter_pages": gen.pages(30, gen.listing(gen.chapter, chapter_ids[300:], 70)),
        "statistics_pages": gen.pages(
            20,
            lambda: {
                "statistics": {
                    manga_id: gen.statistics() for manga_id in gen.some(_MANGA_IDS, 12)
                }
            },
        ),
        "follow_pages": gen.follow_pages(),
        "api_requests": [gen.request(row_id) for row_id in range(600)],
        "statement_log": lines + gen.choices(lines, k=40) + [lines[9]] * 300,
        "statement_stats": [
            (
                n,
                "db",
                gen.choice(queries),
                n,
                gen.choice([1.0, gen.random()]),
                gen.random(),
                n,
            )
            + (gen.choice(block_counts), gen.choice(block_counts))
            for n in range(14)
        ],
    }
    for rows in tables.values():
        gen.shuffle(rows)
    return tables
