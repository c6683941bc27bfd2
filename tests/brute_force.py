"""Brute-force Python reference implementations of the jobs that SQL can't express."""

import csv
import io
import re
import zipfile
from collections import Counter, defaultdict

from starload.functions.delimited import MISSING_VALUE_TOKENS
from starload.manifest import MANIFEST
from tests.made_up import BOM


def slugify(text):
    return "".join(
        c for c in text.replace(" ", "_") if c.isalnum() or c.isspace() or c in "_-"
    )


def place_key(city, country):
    return slugify(f"{city}_{country}".lower())


def parse_version(url):
    return url.split("/")[-1].split(".")[0]


def split_into_lines(text):
    return [line.decode() for line in text.encode().splitlines()]


def read_archive_members(payload):
    """Return the lines of each member by name, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        return {
            entry.filename: split_into_lines(archive.read(entry).decode())
            for entry in archive.infolist()
        }
    except (zipfile.BadZipFile, UnicodeDecodeError):
        return None


def _cast_field(field, dtype):
    if dtype == "string":
        return None if field in MISSING_VALUE_TOKENS else field
    is_int32 = re.fullmatch(" *[+-]?[0-9]+ *", field) and -(2**31) <= int(field) < 2**31
    return int(field) if is_int32 else None


def parse_records(lines, table):
    """Return a file's records as tuples of the required columns, or None if a column is missing."""
    non_empty_lines = [
        line for line in "\n".join(lines).removeprefix(BOM).split("\n") if line
    ]
    return cast_rows(list(csv.reader(non_empty_lines, delimiter="\t")), table)


def cast_rows(raw_rows, table):
    header, *rows = raw_rows or [[]]
    if not set(table.headers) <= set(header):
        return None
    padded = (row + [""] * len(header) for row in rows)
    return [
        tuple(_cast_field(row[header.index(c.header)], c.dtype) for c in table.columns)
        for row in padded
    ]


def parse_export(payload):
    """Return the records of all six tables by name, or None if the archive is invalid."""
    members = read_archive_members(payload) or {}
    tables = {
        name: parse_records(members.get(table.file_name, []), table)
        for name, table in MANIFEST._asdict().items()
    }
    return None if None in tables.values() else tables


def compute_facts(export):
    return Counter(
        (
            competition_id,
            place_key(city, host_country),
            event_id,
            nationality,
            f"{day}_{month}_{year}",
        )
        for competition_id, event_id, _, nationality in export["results"]
        for competition_key, _, city, host_country, year, month, day in export[
            "competitions"
        ]
        if competition_key == competition_id
        and None
        not in (
            competition_id,
            event_id,
            nationality,
            city,
            host_country,
            year,
            month,
            day,
        )
    )


def compute_dimension_ids(export):
    """Return the IDs of each of the five dimensions, including duplicates."""
    competitions = export["competitions"]
    countries = [
        (country_id, name)
        for country_id, country_continent_id, name in export["countries"]
        for continent_id, continent_name in export["continents"]
        if country_continent_id == continent_id
        and None not in (continent_id, name, continent_name)
    ]
    place_keys = {
        place_key(city, name)
        for _, _, city, host_country, *_ in competitions
        for country_id, name in countries
        if host_country == country_id and None not in (city, host_country)
    }
    return [
        [row[0] for row in competitions if None not in row],
        [row[0] for row in export["puzzle_events"] if None not in row],
        list({row[4:] for row in competitions if None not in row[4:]}),
        list(place_keys),
        [name for _, name in countries],
    ]


def find_components(nodes, edges):
    """Map each node to the (minimum node, size) of its connected component."""
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    components = {}
    for node in nodes:
        if node not in components:
            visited = frontier = {node}
            while (
                frontier := set().union(*(neighbours[current] for current in frontier))
                - visited
            ):
                visited = visited | frontier
            components |= dict.fromkeys(visited, (min(visited), len(visited)))
    return components


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def page_rank(nodes, weights, iterations=20):
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores
