"""Brute-force reference implementations of the jobs, using stdlib XML, JSON and date parsers."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from operator import itemgetter
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from feedloom.schemas import ARTICLE_FIELDS, DOCUMENT_ORDER, ENTRY_KEY, ENTRY_ORDER
from tests.helpers import table

INVALID_JSON = object()
_FIELD_TO_ELEMENT = dict(
    zip(ARTICLE_FIELDS, ["guid", "title", "link", "pubDate", "description"])
)


def parse_xml(text: str) -> Element | None:
    parser = expat.ParserCreate()
    builder = TreeBuilder()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return None
    return builder.close()


def item_fields(item: Element) -> dict:
    return {
        field: element_text(item.find(tag)) for field, tag in _FIELD_TO_ELEMENT.items()
    }


def element_text(element: Element | None) -> str | None:
    return None if element is None else "".join(element.itertext()).strip(" \t\r\n")


def parse_rss_items(body: str | None) -> list[dict] | None:
    root = parse_xml(body or "")
    if root is None or root.tag != "rss":
        return None
    return [item_fields(item) for item in root.findall("channel/item")]


def parse_json(data: bytes | str | None, **hooks):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        text = data.decode() if isinstance(data, bytes) else data or ""
        return json.loads(text, parse_constant=reject_constant, **hooks)
    except ValueError:
        return INVALID_JSON


class RawNumber(str):
    """A JSON number preserved as its source text."""


RAW_NUMBER_HOOKS = {"parse_int": RawNumber, "parse_float": RawNumber}


def compact(value) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(compact, value))}]"
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    return (
        value if isinstance(value, RawNumber) else json.dumps(value, ensure_ascii=False)
    )


def message_fields(payload: dict) -> dict:
    values = {field: payload.get(field) for field in ARTICLE_FIELDS}
    return {
        f: v if v is None or isinstance(v, str) else compact(v)
        for f, v in values.items()
    }


def json_type(value) -> str:
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def publication_time(text: str | None) -> datetime | None:
    try:
        return datetime.strptime(
            re.sub("(?i)gmt", "+0000", text or ""), "%a, %d %b %Y %H:%M:%S %z"
        )
    except ValueError:
        return None


def publication_day(item: dict) -> date | None:
    published_at = item.get("iso_time") or publication_time(item["published"])
    return published_at and published_at.astimezone(timezone.utc).date()


def saved_cursors(data_dir: str) -> dict[str, date]:
    cursors = {}
    for row in table(data_dir, "cursor_saves"):
        try:
            day = datetime.strptime(row["last_processed"] or "", "%Y-%m-%d").date()
        except ValueError:
            continue
        cursors[row["feed"]] = max(day, cursors.get(row["feed"], day))
    return cursors


def stored_ids(data_dir: str) -> set[str]:
    return {article["id"] for article in table(data_dir, "stored_articles")}


def entries(data_dir: str) -> list[dict]:
    rows_by_key = {
        itemgetter(*ENTRY_KEY)(row): row for row in table(data_dir, "feed_entries")
    }
    return sorted(rows_by_key.values(), key=itemgetter(*ENTRY_ORDER))


def documents(data_dir: str) -> list[dict]:
    """Return documents in fetch order, with parsed ``items`` that include the document's fields."""
    rows = sorted(table(data_dir, "feed_documents"), key=itemgetter(*DOCUMENT_ORDER))
    for row in rows:
        items = parse_rss_items(row["body"])
        row["items"] = items and [
            row | item | {"seq": seq} for seq, item in enumerate(items)
        ]
    return rows


def is_old(item: dict, cursors: dict[str, date]) -> bool:
    day = publication_day(item)
    return day is not None and item["feed"] in cursors and day <= cursors[item["feed"]]


def kept(poll_items: list[dict], cursors: dict[str, date]) -> list[dict]:
    eligible = [
        item
        for item in poll_items
        if item["id"] is not None and not is_old(item, cursors)
    ]
    return [
        item
        for item in eligible
        if not any(
            other["id"] == item["id"] and other["seq"] > item["seq"]
            for other in eligible
        )
    ]


def moved(
    cursors: dict[str, date], items: list[dict], timestamp_field: str
) -> dict[str, date]:
    updated = dict(cursors)
    for item in items:
        day = publication_day(item)
        if day and day <= item[timestamp_field].date():
            updated[item["feed"]] = max(
                day - timedelta(1), updated.get(item["feed"], date.min)
            )
    return updated


def published(data_dir: str) -> tuple[list[dict], dict[str, date]]:
    """Return the messages from one publish run, in order, and the updated cursors."""
    cursors = saved_cursors(data_dir)
    messages = [
        item
        for doc in documents(data_dir)
        for item in kept(doc["items"] or [], cursors)
    ]
    return messages, moved(cursors, messages, "fetched_at")


def filter_new_items(items: list[dict], existing_ids: set[str]) -> list[dict]:
    first_by_id = {}
    for item in items:
        first_by_id.setdefault(item["id"], item)
    return [item for item in first_by_id.values() if item["id"] not in existing_ids]


def continuous(data_dir: str) -> tuple[list[dict], dict[str, date]]:
    cursors, loaded = saved_cursors(data_dir), []
    for document in documents(data_dir):
        accepted = kept(document["items"] or [], cursors)
        cursors = moved(cursors, accepted, "fetched_at")
        loaded += accepted
    return filter_new_items(loaded, stored_ids(data_dir)), cursors


def expected_replay(data_dir: str) -> tuple[list[dict], dict[str, date]]:
    polls_by_day = defaultdict(lambda: defaultdict(list))
    for entry in entries(data_dir):
        day = entry["polled_at"].date()
        polls_by_day[day][entry["poll_id"]].append(entry | {"run_day": day})
    cursors, loaded = {}, []
    for polls in polls_by_day.values():
        accepted = [entry for poll in polls.values() for entry in kept(poll, cursors)]
        cursors = moved(cursors, accepted, "polled_at")
        loaded += sorted(accepted, key=itemgetter(*ENTRY_ORDER))
    return filter_new_items(loaded, set()), cursors


def expected_funnel(data_dir: str) -> dict[str, Counter]:
    cursors = saved_cursors(data_dir)
    existing_ids = stored_ids(data_dir)
    sent_ids = set()
    counts_by_feed = defaultdict(Counter)
    for doc in documents(data_dir):
        items = doc["items"] or []
        counts = counts_by_feed[doc["feed"]]
        counts.update(
            n_documents=1, n_unreadable=int(doc["items"] is None), n_items=len(items)
        )
        accepted = kept(items, cursors)
        for item in items:
            categories = {
                "n_old": is_old(item, cursors),
                "n_no_id": item["id"] is None,
                "n_superseded": item not in accepted,
                "n_stored": item["id"] in existing_ids,
                "n_repeated": item["id"] in sent_ids,
                "n_added": True,
            }
            counts[next(name for name, applies in categories.items() if applies)] += 1
        sent_ids |= {item["id"] for item in accepted}
    return counts_by_feed
