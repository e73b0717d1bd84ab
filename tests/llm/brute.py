"""Plain statements of what the corpus operators return, for small inputs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def small_documents(seed: int = 5, n: int = 120) -> list[tuple]:
    """Made-up rows (doc_id, text, source): copies, edits, shared passages, empty and long texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "日本", "A", "a", "x y", "the"]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one", "two words", "same " * 60, "same " * 80]
    while len(texts) < n:
        words = [rng.choice(vocabulary) for _ in range(rng.choice((1, 3, 12, 13, 14, 60, 300)))]
        kind = rng.randrange(6)
        if kind == 0:
            words[len(words) // 2 : len(words) // 2] = passage[rng.randrange(20) :]
        if kind in (1, 2) and texts[-1]:
            words = texts[-1].split()
            for _ in range(len(words) // 25 if kind == 1 else 0):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(rng.choice((" ", "\n", "\t ")).join(words))
    texts.append(" ".join(rng.choice(vocabulary) for _ in range(30_000)))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(3 * i - 50, texts[k], rng.choice((None, "a", "b", "B", "é", "c"))) for i, k in enumerate(order)]


def shared_passages(rows: list[tuple], window: int = 13) -> dict:
    """doc_id -> (words, removed words, digest of the kept ones)."""
    least: dict[tuple, int] = {}
    words = {i: SPACED.findall(t or "") for i, t, *_ in rows}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            least[key] = min(i, least.get(key, i))
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if least[tuple(w[k : k + window])] < i for j in range(window)}
        out[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def contamination(rows: list[tuple], items: list[tuple], window: int = 13) -> dict:
    """doc_id -> (words, hit words, items, digest of the items, contaminated)."""
    owners = defaultdict(set)
    for item, text in items:
        w = PLAIN.findall((text or "").translate(TO_LOWER))
        for k in range(max(1, len(w) - window + 1) if w else 0):
            owners[tuple(w[k : k + window])].add(str(item))
    out = {}
    for i, t, *_ in rows:
        w = PLAIN.findall((t or "").translate(TO_LOWER))
        hit, found = set(), set()
        for n in {len(k) for k in owners}:
            for k in range(len(w) - n + 1):
                if (key := tuple(w[k : k + n])) in owners:
                    hit |= set(range(k, k + n))
                    found |= owners[key]
        out[i] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w))
    return out


def exact_groups(rows: list[tuple]) -> dict:
    """doc_id -> (id that stays, group size, kept, digest)."""
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    return {i: (max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}


def near_components(rows: list[tuple], length: int = 2) -> dict:
    """doc_id -> (shingles, smallest id reachable over links of similarity 0.8 or more, kept)."""
    sets = {}
    for i, t, *_ in rows:
        w = SPACED.findall((t or "").translate(TO_LOWER))
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    holders, near = defaultdict(list), {i: i for i in sets}

    def root(i):
        while near[i] != i:
            i = near[i]
        return i

    for i in sorted(sets):
        shared: dict[int, int] = defaultdict(int)
        for s in sets[i]:
            for j in holders[s]:
                shared[j] += 1
            holders[s].append(i)
        for j, n in shared.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                near[b] = a
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}
