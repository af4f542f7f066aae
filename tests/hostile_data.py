"""Generate a small, random adversarial dataset that satisfies only the tables' key constraints.

All data is synthetic, including the corrupted documents and messages. Keys are skewed: one feed
and one ID account for about a third of the rows. Timestamps tie or fall exactly on the jobs'
boundaries, and rows from the same poll may have different feeds or timestamps.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.sources.dataset import TABLE_SCHEMAS
from tests.helpers import utc

FEEDS = [
    "a/latest",
    "a/world",
    "A/world",
    "b/sport",
    "b/sport ",
    "ü/home",
    "",
    "007",
    "unlisted",
]
SECTIONS = ["latest", "world", "world", "sport", None, "home", "unknown", ""]
TOPICS = ["news", "News", "007", "a/b=c % 新闻" * 30, ""]
IDS = [
    "",
    " ",
    "a",
    "a ",
    " a",
    "A",
    "007",
    "7",
    "it's",
    "é",
    "e\u0301",
    "～",
    "😀",
    "null",
]
IDS += [f"story-{number}" for number in range(70)]
TEXTS = [
    None,
    "",
    " \t",
    "plain",
    "Café ß",
    "Москва 北京 😀",
    '<b>x</b> & "y"\n\\',
    "\u2028",
]
BAD_DATES = [None, "", "soon", "2024-02-27T10:00:00Z", "Fri, 30 Feb 2024 10:00:00 GMT"]
START = utc(2024, 2, 24)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset as Parquet. Omitted tables are empty and omitted columns are null."""
    for name in TABLE_SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    polls = generator.polls()
    messages = generator.messages()
    tables = {
        "feeds": generator.feeds(),
        "feed_polls": polls,
        "feed_entries": generator.with_copies(generator.entries(polls)),
        "feed_documents": generator.documents(),
        "cursor_saves": generator.with_copies(generator.cursor_saves()),
        "topic_messages": messages,
        "send_reports": generator.with_copies(generator.send_reports(messages)),
        "consumer_commits": generator.with_copies(generator.commits(messages)),
        "stored_articles": [
            generator.article(START) | {"id": article_id}
            for article_id in generator.sample(IDS, 30)
        ],
    }
    responses = [
        document
        | {
            "response_id": document["fetch_id"],
            "http_status": generator.choice([200] * 9 + [500, None]),
        }
        | {"raw_body": document["body"] and document["body"].encode(encoding)}
        for document, encoding in zip(
            tables["feed_documents"], cycle(["utf-8", "utf-16"])
        )
    ]
    return tables | {"feed_responses": responses}


def rss_document(items: list[dict]) -> str:
    """Serialize articles as an RSS document, omitting null fields."""
    tag_by_field = {"id": "guid", "published": "pubDate"}

    def render_element(field: str, text: str | None) -> str:
        tag = tag_by_field.get(field, field)
        return "" if text is None else f"<{tag}>{escape(text)}</{tag}>"

    items_xml = "".join(
        f"<item>{''.join(render_element(*pair) for pair in item.items())}</item>"
        for item in items
    )
    return f'<?xml version="1.0"?>\n<rss><channel><title>t</title>{items_xml}</channel></rss>\n'


class _RandomDataGenerator(random.Random):
    def mostly(self, hot_key, candidates):
        return hot_key if self.random() < 0.35 else self.choice(candidates)

    def feed(self) -> str:
        return self.mostly(FEEDS[0], FEEDS)

    def instant(self) -> datetime:
        hours = self.choice([12 * self.randrange(18), self.randrange(216)])
        return START + timedelta(
            hours=hours, microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 3)
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def article(self, seen_at: datetime) -> dict:
        published_date = seen_at - timedelta(
            days=self.choice([0, 0, 0, 1, 1, 2, 3, 5, 9, -1, -400])
        )
        published_time = self.choice(
            ["00:00:00 GMT", "23:59:59 -0330", "07:30:00 +08:00"]
        )
        default_fields = {
            "title": "plain",
            "link": None,
            "published": None,
            "description": "",
        }
        random_fields = {
            "title": self.choice(TEXTS),
            "link": self.choice(
                [None, "", "", "", "", f"https://news.example/{self.randrange(200)}"]
            ),
            "published": self.choice(
                [f"{published_date:%a, %d %b %Y} {published_time}"] * 30 + BAD_DATES
            ),
            "description": self.choice(TEXTS),
        }
        article_id = self.mostly(
            "live", [None] * 5 + IDS + [f"rare-{self.randrange(999)}"] * 40
        )
        return {
            "id": article_id,
            **(default_fields if self.random() < 0.15 else random_fields),
        }

    def feeds(self) -> list[dict]:
        feed_sections = [*zip(FEEDS, SECTIONS), ("never polled", "world")]
        return [
            {
                "feed": feed,
                "url": f"https://{n // 2}.example",
                "topic": "news",
                "section_name": section,
            }
            for n, (feed, section) in enumerate(feed_sections)
        ]

    def polls(self) -> list[dict]:
        return [
            {
                "poll_id": poll_id,
                "feed": self.feed(),
                "polled_at": self.instant(),
                "failure": self.choice([None, None, None, None, "timed out", ""]),
            }
            for poll_id in self.sample(range(-20, 200), 110)
        ]

    def entries(self, polls: list[dict]) -> list[dict]:
        thumbnail = {"url": "https://img.example/1", "width": 320, "height": None}
        media = [
            None,
            {"credit": "", "keywords": []},
            {"keywords": ["é", None], "thumbnail": thumbnail},
        ]
        extras = [
            None,
            "",
            "{}",
            "[1]",
            '{"a":1} x',
            '{"a":{"b":1.50,"c":{}},"a_b": [ "x y", {} ]}',
        ]
        missing_poll = {"poll_id": 999, "feed": "never listed", "polled_at": START}
        rows = []
        for poll in [*polls, missing_poll]:
            for seq in self.sample(range(40), self.choice([0, 3, 8, 16])):
                source_poll = self.choice(polls) if self.random() < 0.08 else poll
                rows.append(
                    self.article(source_poll["polled_at"])
                    | {
                        "poll_id": poll["poll_id"],
                        "seq": seq,
                        "feed": source_poll["feed"],
                        "polled_at": self.choice([poll, source_poll])["polled_at"],
                        "author": self.choice([None, "", " ", "Zoë", "Ann"]),
                        "origin": self.choice(
                            [None, {"href": "https://o.example", "title": None}]
                        ),
                        "media": self.choice(media),
                        "media_credit": "own",
                        "extras": self.choice(extras),
                    }
                )
        return rows

    def documents(self) -> list[dict]:
        rows = []
        for fetch_id in self.sample(range(500), 90):
            fetched_at = self.instant()
            body = rss_document(
                [self.article(fetched_at) for _ in range(self.randrange(9))]
            )
            truncated = body[: self.randrange(len(body))]
            malformed = [
                None,
                "",
                "<html/>",
                truncated,
                body + "junk",
                body.replace("&amp;", "&", 1),
            ]
            rows.append(
                {
                    "fetch_id": fetch_id,
                    "feed": self.feed(),
                    "url": f"https://{self.randrange(4)}.example",
                    "fetched_at": fetched_at,
                    "body": self.choice([body] * 16 + malformed),
                }
            )
        return rows

    def cursor_saves(self) -> list[dict]:
        values = [
            None,
            "",
            "2024-02-30",
            " 2024-03-09",
            "2024-2-21",
            "2024-02-23",
            "2024-02-25",
        ]
        saves = [
            {
                "feed": self.mostly(FEEDS[0], FEEDS[:5]),
                "last_processed": self.choice(values),
            }
            for _ in range(50)
        ]
        saves += [
            {"feed": FEEDS[5], "last_processed": "2031-01-01"},
            {"feed": FEEDS[6]},
        ]
        return [save | {"saved_at": self.instant()} for save in saves]

    def messages(self) -> list[dict]:
        positions = {
            (
                self.mostly(TOPICS[0], TOPICS),
                self.mostly(0, [0, 1, 2]),
                2**32 + self.randrange(150),
            )
            for _ in range(600)
        }
        rows = []
        for topic, partition_no, offset in sorted(positions):
            article = self.article(START) | self.choice(
                [{}, {"author": self.choice(TEXTS)}]
            )
            text = json.dumps(article, ensure_ascii=self.random() < 0.5)
            variants = [
                f"[1, {text}, {json.dumps(text)}]",
                json.dumps(text),
                text[:-1],
                text + text,
            ]
            edge_cases = [
                "",
                "null",
                "{}",
                '{"ID":"a"}',
                '{"id":7,"title":{"a":[true]}}',
                *variants,
            ]
            payload = self.choice(
                [text.encode()] * 60 + [None, b"\xff{}", *map(str.encode, edge_cases)]
            )
            rows.append(
                {
                    "topic": topic,
                    "partition_no": partition_no,
                    "msg_offset": offset,
                    "appended_at": self.instant(),
                    "msg_key": self.choice([None, b"", b"other"]),
                    "msg_value": payload,
                }
            )
        self.shuffle(rows)
        return rows

    def send_reports(self, messages: list[dict]) -> list[dict]:
        lags_us = [
            0,
            1999,
            -1,
            300_000_000,
            300_000_001,
            600_000_000,
            600_000_001,
            900_000_000,
        ]
        return [
            {
                "send_id": send_id,
                "feed": self.feed(),
                "article_id": self.choice(["live", None, ""]),
                "sent_at": message["appended_at"]
                - timedelta(microseconds=self.choice(lags_us)),
                "topic": message["topic"],
                "partition_no": self.choice([message["partition_no"]] * 9 + [None]),
                "msg_offset": self.choice([message["msg_offset"]] * 9 + [None, 5]),
                "failure": self.choice([None] * 6 + ["refused", ""]),
            }
            for send_id, message in enumerate(self.choices(messages, k=400))
        ]

    def commits(self, messages: list[dict]) -> list[dict]:
        empty_partition = {"topic": "gone", "partition_no": 0, "msg_offset": 500}
        return [
            {
                "topic": message["topic"],
                "partition_no": message["partition_no"],
                "next_offset": message["msg_offset"] - self.choice([0, 40, 200]),
                "committed_at": self.instant(),
            }
            for message in [*self.sample(messages, 14), empty_partition]
        ]
