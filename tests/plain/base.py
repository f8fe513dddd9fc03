from collections import defaultdict
from decimal import Decimal
from functools import cached_property
from math import asin, cos, radians, sin, sqrt
from re import fullmatch, search
from types import SimpleNamespace as Row

import pyarrow.parquet as pq


class ReferenceTables:
    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return [
            Row(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def feed(self):
        """Return the first valid source row for each place, with its text fields cleaned."""
        rows = sorted(self.table("place_rows"), key=lambda row: row.row_pos)
        cleaned = [
            Row(
                **vars(row)
                | {name: clean_text(getattr(row, name)) for name in PLACE_FIELDS}
            )
            for row in rows
        ]
        return deduplicate_by_key(
            [row for row in cleaned if row.place_id and row.shop_name],
            lambda row: row.place_id,
        )


PLACE_FIELDS = ("place_id", "shop_name", "address", "city", "state_code", "website")


def clean_text(text):
    return "" if text is None or text.strip() == "nan" else text.strip()


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def deduplicate_by_key(rows, key):
    return [group[0] for group in group_by_key(rows, key).values()]


def deduplicate_and_sort_captures(captures):
    return sorted(
        deduplicate_by_key(captures, lambda row: row.capture_id),
        key=lambda row: (row.fetched_at, row.capture_id),
    )


def get_latest_captures(captures, key=lambda row: row.url):
    return {key(row): row for row in deduplicate_and_sort_captures(captures)}


def get_http_status(capture):
    return capture.http_status if capture and capture.fetch_error is None else None


def extract_host(url):
    match = search("://([^/?#:]*)", url)
    return match[1].lower() if match else ""


def parse_price(price):
    return Decimal(price) if fullmatch(r"[0-9]{1,6}(\.[0-9]{1,2})?", price) else None


def has_position(row):
    not_null = row.latitude is not None and row.longitude is not None
    return (
        not_null
        and abs(row.latitude) <= 90
        and abs(row.longitude) <= 180
        and (row.latitude, row.longitude) != (0, 0)
    )


def haversine_metres(start, end):
    delta_lat = radians(end.latitude - start.latitude)
    delta_lon = radians(end.longitude - start.longitude)
    haversine = (
        sin(delta_lat / 2) ** 2
        + cos(radians(start.latitude))
        * cos(radians(end.latitude))
        * sin(delta_lon / 2) ** 2
    )
    return 2 * 6_371_000 * asin(sqrt(min(haversine, 1)))


def find_connected_components(rows, is_adjacent):
    """Group rows into connected components, with edges defined by the `is_adjacent` predicate."""
    unvisited, components = list(rows), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            by_adjacency = group_by_key(
                unvisited, lambda row, member=member: bool(is_adjacent(member, row))
            )
            component += by_adjacency[True]
            unvisited = by_adjacency[False]
        components.append(component)
    return components


def edit_distance(source, target):
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]
