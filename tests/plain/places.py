import io
import json
import re
import zipfile
import zlib
from collections import Counter
from functools import cached_property
from itertools import combinations
from types import SimpleNamespace as Row

from tests.plain.base import (
    PLACE_FIELDS,
    ReferenceTables,
    find_connected_components,
    edit_distance,
    deduplicate_by_key,
    group_by_key,
    has_position,
    haversine_metres,
    clean_text,
)

NULL_MARKERS = {
    "",
    "#N/A N/A",
    *"NA N/A n/a NULL null None NaN nan -NaN -nan <NA> #N/A #NA 1.#IND -1.#IND 1.#QNAN -1.#QNAN".split(),
}
ROLE_PATTERNS = ("place_?id", "name", "address", "city", "state", "website")


def csv_table(text):
    rows, cells, offset = [], [], 0
    while offset < len(text) or cells:
        field = re.compile(
            r'(?:"((?:[^"]|"")*+)"|(?!"))([^,\r\n]*)(,|\r\n|\r|\n|\Z)'
        ).match(text, offset)
        if not field:
            raise ValueError("open quote")
        offset = field.end()
        if cells or field[0].strip("\r\n"):
            cells.append((field[1] or "").replace('""', '"') + field[2])
        if field[3] != "," and cells:
            rows.append(cells)
            cells = []
    if not rows or max(map(len, rows)) > len(rows[0]):
        raise ValueError("no header or a long record")
    padded_rows = [row + [""] * (len(rows[0]) - len(row)) for row in rows[1:]]
    return rows[0], [
        [None if cell in NULL_MARKERS else cell for cell in row] for row in padded_rows
    ]


def split_json_parts(source):
    """Split a JSON array or object on top-level commas and colons, returning each part as minified JSON."""
    parts, depth = [""], 0
    for token in re.findall(r'"(?:[^"\\]|\\.)*"|\S', source)[1:-1]:
        depth += (token in "[{") - (token in "]}")
        if depth == 0 and token in ",:":
            parts.append("")
        else:
            parts[-1] += token
    return [part for part in parts if part]


def json_table(text):
    is_array = text.lstrip().startswith("[")
    sources = (
        [text.lstrip()]
        if is_array
        else [line for line in re.split("[\r\n]", text) if line.strip()]
    )
    for source in sources:
        json.loads(source, parse_constant=int)
    records = []
    for source in split_json_parts(text) if is_array else sources:
        if not source.lstrip().startswith("{"):
            raise ValueError("not an object")
        parts = [
            json.loads(part) if part[0] in '"n' else part
            for part in split_json_parts(source)
        ]
        records.append(dict(zip(parts[::2], parts[1::2])))
    headers = list({key: None for record in records for key in record})
    return headers, [[record.get(key) for key in headers] for record in records]


def read_member(archive_name, name, content):
    member = Row(
        archive=archive_name,
        name=name,
        content=content,
        kind="csv" if name.endswith("csv") else "json",
    )
    try:
        member.headers, member.records = {"csv": csv_table, "json": json_table}[
            member.kind
        ](content.decode("utf-8-sig"))
    except ValueError:
        return Row(**vars(member), headers=None, records=[], reason="unparsable_member")
    roles = [
        next((role for role in ROLE_PATTERNS if re.search(role, header.lower())), None)
        for header in member.headers
    ]
    member.positions = list(
        map({role: col_idx for col_idx, role in enumerate(roles)}.get, ROLE_PATTERNS)
    )
    member.reason = "missing_required_columns" if None in member.positions[:2] else None
    return member


class ReferencePlaces(ReferenceTables):
    @cached_property
    def archives(self):
        """Map each archive name to its parsed members, or to None if the archive is corrupt."""
        members_by_archive = {}
        for row in self.table("place_archives"):
            if row.archive_name.endswith(".zip"):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(row.zip_bytes))
                    names = {
                        name
                        for name in archive.namelist()
                        if re.search(r"\.(csv|jsonl?)\Z", name)
                    }
                    members_by_archive[row.archive_name] = [
                        read_member(row.archive_name, name, archive.read(name))
                        for name in names
                    ]
                except (zipfile.BadZipFile, zlib.error):
                    members_by_archive[row.archive_name] = None
        return members_by_archive

    @cached_property
    def members(self):
        return sorted(
            (m for members in self.archives.values() for m in members or ()),
            key=lambda m: (m.archive, m.name),
        )

    @cached_property
    def exported(self):
        return [
            (
                *("" if idx is None else clean_text(cells[idx]) for idx in m.positions),
                m.archive,
                m.name,
                record_pos,
            )
            for m in self.members
            if not m.reason
            for record_pos, cells in enumerate(m.records)
        ]

    def records(self, file_format):
        members = [m for m in self.members if m.kind == file_format]
        return [
            (m.archive, m.name, pos, m.headers, cells)
            for m in members
            for pos, cells in enumerate(m.records)
        ]

    def zip_member_scan(self):
        return [
            (m.archive, m.name, m.kind, len(m.content), m.content) for m in self.members
        ]

    def csv_member_scan(self):
        return self.records("csv")

    def json_member_scan(self):
        return self.records("json")

    def header_role_mapping(self):
        return [
            (m.archive, m.name, m.headers, *m.positions, not m.reason)
            for m in self.members
            if m.headers is not None
        ]

    def ingest_rejects(self):
        corrupt = [
            (name, "", "corrupt_archive")
            for name, members in self.archives.items()
            if members is None
        ]
        return corrupt + [
            (m.archive, m.name, m.reason) for m in self.members if m.reason
        ]

    def places_ingest(self):
        return deduplicate_by_key(
            [place for place in self.exported if all(place[:2])], lambda place: place[0]
        )

    def export_column_repair(self):
        known_values = [
            {getattr(place, name) for place in self.feed} for name in PLACE_FIELDS
        ]
        listings = []
        ingested = {place[0]: place[:6] for place in self.places_ingest()}
        for m in (m for m in self.members if m.headers is not None):
            inferred_roles = {}
            for col_idx in range(len(m.headers)):
                values = {clean_text(cells[col_idx]) for cells in m.records} - {""}
                scores = [len(values & role_values) for role_values in known_values]
                if max(scores) > len(values) / 2:
                    inferred_roles[col_idx] = (
                        max(scores),
                        col_idx,
                        scores.index(max(scores)),
                    )
            positions = [
                None if col_idx in inferred_roles else col_idx
                for col_idx in m.positions
            ]
            for _, col_idx, role in sorted(inferred_roles.values()):
                positions[role] = col_idx
            for record_pos, cells in enumerate(m.records):
                fields = (
                    "" if col_idx is None else clean_text(cells[col_idx])
                    for col_idx in positions
                )
                listings.append((*fields, m.archive, m.name, record_pos))
        return [
            (
                *place,
                {None: "recovered", place[:6]: "unchanged"}.get(
                    ingested.get(place[0]), "corrected"
                ),
            )
            for place in deduplicate_by_key(
                [place for place in listings if all(place[:2])], lambda place: place[0]
            )
        ]

    def ingest_reconciliation(self):
        total = Counter(place[6] for place in self.exported)
        invalid = Counter(place[6] for place in self.exported if not all(place[:2]))
        ingested = Counter(place[6] for place in self.places_ingest())
        return [
            (
                name,
                members is None,
                len(members or ()),
                sum(bool(m.reason) for m in members or ()),
            )
            + (
                total[name],
                invalid[name],
                ingested[name],
                total[name] - invalid[name] - ingested[name],
            )
            for name, members in self.archives.items()
        ]

    def places_upsert(self):
        existing = {
            place.place_id: tuple(getattr(place, name) for name in PLACE_FIELDS)
            for place in self.feed
        }
        merged = {
            place_id: (*place, "retained") for place_id, place in existing.items()
        }
        for place in (place[:6] for place in self.places_ingest()):
            change_type = {None: "inserted", place: "unchanged"}.get(
                existing.get(place[0]), "updated"
            )
            merged[place[0]] = (*place, change_type)
        return merged.values()

    def place_near_duplicates(self):
        return near_duplicates(self.feed)

    def place_entity_clusters(self):
        def get_match_keys(place):
            digits = re.sub("[^0-9]", "", place.phone or "")
            name_address = (
                place.shop_name.lower(),
                place.address.lower(),
                place.city.lower(),
            )
            return {
                key
                for key, valid in (
                    (digits, len(digits) >= 7),
                    (name_address, all(name_address)),
                )
                if valid
            }

        clusters = find_connected_components(
            [(place.place_id, get_match_keys(place)) for place in self.feed],
            lambda a, b: a[1] & b[1],
        )
        return [
            (place_id, min(cluster)[0], len(cluster))
            for cluster in clusters
            for place_id, _ in cluster
        ]


def near_duplicates(places):
    pairs = combinations(
        sorted(filter(has_position, places), key=lambda place: place.place_id), 2
    )
    nearby_pairs = [
        (
            a.place_id,
            b.place_id,
            haversine_metres(a, b),
            edit_distance(a.shop_name.lower(), b.shop_name.lower()),
        )
        for a, b in pairs
        if abs(a.latitude - b.latitude) < 0.01 and haversine_metres(a, b) <= 100
    ]
    return [pair for pair in nearby_pairs if pair[3] <= 3]


def find_places_near_schools(schools, places):
    places = list(filter(has_position, places))
    for school in filter(has_position, schools):
        distances = [
            (haversine_metres(school, p), p.place_id)
            for p in places
            if abs(p.latitude - school.latitude) < 0.1
        ]
        nearby = sorted(pair for pair in distances if pair[0] <= 1000)
        yield school.location_name, school.el_pos, school.school, len(
            nearby
        ), *reversed(nearby[0] if nearby else (None, None))


def campuses(schools):
    def is_adjacent(a, b):
        return (
            a.school.strip()
            and has_position(a)
            and has_position(b)
            and haversine_metres(a, b) <= 200
        )

    for name_group in group_by_key(
        schools, lambda row: (row.location_name, row.school.lower().strip())
    ).values():
        for campus in find_connected_components(name_group, is_adjacent):
            campus_id = min(row.el_pos for row in campus)
            yield from (
                (row.location_name, row.el_pos, row.school, campus_id, len(campus))
                for row in campus
            )
