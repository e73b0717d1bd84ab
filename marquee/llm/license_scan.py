"""Find licence notices in texts, and how far they restrict reuse.

One Aho-Corasick automaton holds the phrases of notices and the tag that introduces a licence
expression such as ``(MIT OR GPL-2.0-only) AND CC-BY-4.0``.  Expressions are evaluated by a
shunting-yard parser: of alternatives the least restrictive counts, of joint licences the most
restrictive, and an exception takes a little off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import PLAIN, as_bytes, character_spans

#: How far a family of licences restricts reuse, from 0 (free) to 1 (not allowed or not known).
RESTRICTION = {
    "cc0": 0.1, "unlicense": 0.1, "public-domain": 0.1,
    "apache": 0.3, "bsd": 0.3, "cc-by": 0.3, "isc": 0.3, "mit": 0.3, "zlib": 0.3,
    "epl": 0.5, "lgpl": 0.5, "mpl": 0.5,
    "cc-by-sa": 0.7, "gfdl": 0.7, "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9, "cc-by-nd": 0.9,
    "all-rights-reserved": 1.0,
}
UNKNOWN = "other"  # any licence that is not listed
EXCEPTION = 0.1  # less restrictive with an exception

#: Phrases of notices by their words, with the family of licences they stand for.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

_RANKS = {"OR": 1, "AND": 2, "WITH": 3}
_SYMBOL = re.compile(r"[ \t]*([()]|[\w.+:-]+)")
_NOTICE = [("label", pa.string()), ("phrase", pa.string()), ("first_word", pa.int64()), ("begin_char", pa.int64()), ("end_char", pa.int64()), ("restriction", pa.float64())]
_FOUND = "struct<n_words: bigint, notices: array<struct<label: string, phrase: string, first_word: bigint, begin_char: bigint, end_char: bigint, restriction: double>>>"


def family(name: str) -> str:
    """The family of a licence identifier: the longest listed name that it begins with."""
    parts = name.lower().rstrip("+").split("-")
    names = ("-".join(parts[:n]) for n in range(len(parts), 0, -1))
    return next((n for n in names if n in RESTRICTION), UNKNOWN)


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """Families named in the licence expression that a line begins with, and how far it restricts.

    The expression ends where the line no longer fits the grammar.  Brackets that stay open are
    closed at its end.  None if no licence comes first.
    """
    names: list[str] = []
    levels: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), levels.pop(), levels.pop()
        levels.append({"OR": min, "AND": max}[operator](left, right) if operator != "WITH" else max(left - EXCEPTION, 0.0))

    operand = True  # comes next
    at = 0
    while found := _SYMBOL.match(expression, at):
        symbol = found[1]
        rank = _RANKS.get(symbol.upper())
        if operand:
            if symbol == "(":
                waiting.append(symbol)
            elif symbol == ")" or rank:
                break
            elif waiting and waiting[-1] == "WITH":
                levels.append(0.0)  # the exception's own name
                operand = False
            else:
                names.append(family(symbol))
                levels.append(RESTRICTION.get(names[-1], 1.0))
                operand = False
        elif symbol == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif rank:
            while waiting and _RANKS.get(waiting[-1], 0) >= rank:
                apply()
            waiting.append(symbol.upper())
            operand = True
        else:
            break
        at = found.end()
    while operand and waiting:  # drop what nothing follows
        operand = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return (names, levels[0]) if names else None


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*NOTICES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def find_notices(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple]]:
    """The number of words of a text and its notices, in the order of their ends."""
    line = b" " + text.translate(PLAIN) + b" "
    while b"  " in line:
        line = line.replace(b"  ", b" ")
    found = list(automaton.iter(line.decode("latin-1")))
    n_words = max(line.count(b" ") - 1, 0)
    if not found:
        return n_words, []
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    begin, end, stop = character_spans(text, PLAIN)
    notices = []
    for upto, (_, phrase) in zip(np.searchsorted(spaces, [at for at, _ in found]).tolist(), found):
        first = upto - phrase.count(" ") - 1
        named = [NOTICES[phrase]] if phrase != TAG else []
        level = RESTRICTION[named[0]] if named else 0.0
        if phrase == TAG:
            rest = text[stop[upto - 1] :].split(b"\n", 1)[0].decode(errors="replace").lstrip(": \t")
            named, level = evaluate(rest) or ([], 0.0)
        notices += [(name, phrase, first, int(begin[first]), int(end[upto - 1]), level) for name in dict.fromkeys(named)]
    return n_words, notices


def _finder():
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton()
        names = [name for name, _ in _NOTICE]
        kind = pa.struct([("n_words", pa.int64()), ("notices", pa.list_(pa.struct(_NOTICE)))])
        for texts in columns:
            found = (find_notices(text, automaton) for text in as_bytes(texts))
            yield pa.array([{"n_words": n, "notices": [dict(zip(names, x)) for x in notices]} for n, notices in found], kind)

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, _FOUND).asNondeterministic()


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with the licence notices in their whole texts.

    Adds n_words, notices (label: the family of licences, phrase, first_word from 0, begin_char and
    end_char in the original text, restriction) and restriction: that of the strictest notice, 0
    without any.  All must be kept, since each may cover another part of the text.  A tag gives one
    notice for each family that its expression names, all with the restriction of the whole.
    Columns of these names are replaced.  Null and empty texts have no words and no notices; rows
    that repeat are scanned alike.
    """
    out = docs.drop("n_words", "notices", "restriction").withColumn("_found", _finder()("text"))
    strictest = F.coalesce(F.array_max(F.col("_found.notices.restriction")), F.lit(0.0))
    return out.withColumns({"n_words": F.col("_found.n_words"), "notices": F.col("_found.notices"), "restriction": strictest}).drop("_found")
