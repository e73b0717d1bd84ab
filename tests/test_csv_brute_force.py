"""The CSV line parser agrees with a direct character-by-character reading of the field rules."""

from __future__ import annotations

import random

from marquee.sources import csv_lines as csv
from marquee.sources.tables import CSV_LINES


def split_line(line: str) -> list[str | None]:
    """Fields of one line: quoted fields run to their closing quote (or the end), '""' is '"'."""
    fields: list[str | None] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            out = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        out.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                out.append(line[i])
                i += 1
            fields.append("".join(out))
            # Anything between a closing quote and the next comma is not part of the field.
            while i < n and line[i] != ",":
                i += 1
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            text = line[i:j]
            fields.append(text if text else None)
            i = j
        if i >= n:
            return fields
        i += 1  # the comma


ALPHABET = ['a', 'B', ' ', '\t', '1', '-', '.', 'é', '😀', ',', '"']


def _field(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.15:
        return ""
    if kind < 0.5:
        body = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8)))
        closing = '"' if rng.random() < 0.9 else ""
        return '"' + body.replace('"', '""') + closing
    return "".join(rng.choice(ALPHABET[:-2]) for _ in range(rng.randint(0, 6)))


def test_parser_matches_direct_reading(spark):
    rng = random.Random(7)
    # Made-up delivery lines with random quoting, commas, padding and unclosed quotes.
    lines = []
    for i in range(600):
        line = ",".join(_field(rng) for _ in range(rng.randint(1, 6)))
        if line:
            lines.append((i + 2, "tags.csv", i + 2, line))
    df = spark.createDataFrame(lines, CSV_LINES)
    got = {r.line_id: tuple(r)[1:] for r in csv.parse_tags_csv(df).collect()}
    for line_id, _file, _no, text in lines:
        fields = (split_line(text) + [None] * 4)[:4]
        want_tag = fields[2]
        assert got[line_id][2] == want_tag, (text, got[line_id], fields)
        for pos, value in ((0, fields[0]), (1, fields[1]), (3, fields[3])):
            expected = int(value) if value is not None and _is_int(value) else None
            assert got[line_id][pos if pos < 2 else 3] == expected, (text, pos)


def _is_int(value: str) -> bool:
    body = value[1:] if value.startswith("-") else value
    return body.isascii() and body.isdigit() and -(2**63) <= int(value) < 2**63
