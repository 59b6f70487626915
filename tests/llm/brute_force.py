"""Plain Python versions of what the text operators compute, for small tables."""

import hashlib
import itertools
import math
import re
from collections import Counter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_data(text):
    """(start, kind, end) of e-mail and IP addresses, card and phone numbers."""
    text = text or ""

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [
        (m.start(), 1, m.end())
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        if all(int(p) <= 255 for p in m[0].split("."))
    ]
    found += [
        (m.start(), 2, m.end())
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
        if 14 <= len(digits(m)) <= 19 and luhn(digits(m))
    ]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def benchmark_overlap(docs, items, size=13):
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    lengths = {len(w) for w in windows}
    for doc, text in docs:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if got := windows.get(tuple(words[i : i + n])):
                    found |= got
                    hit.update(range(i, i + n))
        yield doc, len(words), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit) and 20 * len(hit) >= len(words)


def quality_measures(text):
    text = text or ""
    words = SPACED.findall(text)
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def license_phrases(text):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    words, found = WORD.findall(lower(text)), []
    for phrase, label in phrases.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def shingle_bag(text):
    words = WORD.findall(lower(text))
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def near_duplicate_classes(docs, least=0.8):
    """Smallest id of each document's class, from all pairs that share a shingle."""
    bags, parent, holders = {d: shingle_bag(t) for d, t in docs}, {d: d for d, _ in docs}, {}
    texts = dict(docs)

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for doc, bag in sorted(bags.items()):
        near = {other for shingle in bag for other in holders.get(shingle, ())}
        for other in near:
            common = sum((bag & bags[other]).values())
            if common >= least * (sum(bag.values()) + sum(bags[other].values()) - common):
                a, b = sorted((top(doc), top(other)))
                parent[b] = a
        for shingle in bag:
            holders.setdefault(shingle, []).append(doc)
    return {d: top(d) for d in texts}


def loss_differences(docs, target, pair_share=1 / 1024, added=0.5, prior=8.0):
    """Gain per word of a target over a background bigram model, for (id, text) rows."""
    texts = [(d, WORD.findall(lower(t))) for d, t in docs]
    holders = Counter(w for _, words in texts for w in set(words))
    texts = [(d, [w if holders[w] > 1 else None for w in words]) for d, words in texts]
    vocabulary = {None} | {w for w in holders if holders[w] > 1}
    everything = sum(len(words) for _, words in texts)
    seen = Counter(w for _, words in texts for w in words)
    common = {w for w in vocabulary if w and seen[w] >= pair_share * everything}

    def model(rows):
        single = Counter(w for words in rows for w in words)
        pairs = Counter(p for words in rows for p in zip(words, words[1:]))
        size = sum(single.values()) + added * len(vocabulary)
        alone = {w: (single[w] + added) / size for w in vocabulary}
        after = {(v, w): (pairs[v, w] + prior * alone[w]) / (single[v] + prior) for v in common for w in common}
        rest = 1 - sum(alone[w] for w in common)
        left = {v: (1 - sum(after[v, w] for w in common)) / rest for v in common}
        return lambda v, w: after[v, w] if v in common and w in common else alone[w] * left.get(v, 1)

    background, wanted = model([words for _, words in texts]), model([words for d, words in texts if d in target])
    for doc, words in texts:
        gains = [math.log(wanted(v, w) / background(v, w)) for v, w in zip([None, *words], words)]
        yield doc, len(words), sum(gains) / max(len(gains), 1)


def whole_vectors(rows, scale):
    """(id, label, components) of usable vectors, by id."""
    found = [(i, label, tuple(math.floor(scale * x) for x in v)) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    return sorted(found, key=lambda r: (r[0] is None, r[0], r[2]))


def nearest(vector, points):
    return min((sum((x - y) ** 2 for x, y in zip(vector, p)), k) for k, p in enumerate(points))


def moved(points, members):
    return [tuple(sum(x) // len(m) for x in zip(*m)) if (m := members.get(k)) else p for k, p in enumerate(points)]


def vector_clusters(rows, clusters=16, rounds=3, size=64, scale=64):
    vectors = [r for r in whole_vectors(rows, scale) if len(r[2]) == size]
    named = [r for r in vectors if r[0] is not None]
    points = [v for _, _, v in sorted(named, key=lambda r: (sha(f"1:{r[0]}"), r[2]))[:clusters]]
    for turn in range(rounds + 1):
        places = [nearest(v, points) for _, _, v in vectors]
        if turn < rounds:
            members = {}
            for (_, k), (_, _, v) in zip(places, vectors):
                members.setdefault(k, []).append(v)
            points = moved(points, members)
    inertia = Counter()
    for d, k in places:
        inertia[k] += d
    for (i, _, _), (d, k) in zip(vectors, places):
        yield i, k, d, inertia[k], sum(inertia.values()), sha(",".join(map(str, points[k])))


def vector_codes(rows, parts=4, entries=256, rounds=4, size=64, scale=1024):
    vectors = [r for r in whole_vectors(rows, scale) if len(r[2]) == size]
    width = size // parts
    cut = [[v[p * width : (p + 1) * width] for _, _, v in vectors] for p in range(parts)]
    books, places = [c[:entries] for c in cut], []
    for turn in range(rounds + 1):
        places = [[nearest(v, book) for v in c] for c, book in zip(cut, books)]
        if turn < rounds:
            for p in range(parts):
                members = {}
                for (_, k), v in zip(places[p], cut[p]):
                    members.setdefault(k, []).append(v)
                books[p] = moved(books[p], members)
    digest = sha(",".join(str(x) for book in books for entry in book for x in entry))
    lost = [sum(places[p][n][0] for p in range(parts)) for n in range(len(vectors))]
    by_label = Counter()
    for (_, label, _), e in zip(vectors, lost):
        by_label[label] += e
    for n, (i, label, _) in enumerate(vectors):
        yield i, "".join(f"{places[p][n][1]:02x}" for p in range(parts)), lost[n], by_label[label], digest


def parts_of_line(line):
    """A long line cut after 16 words, or after a sentence once there are 5."""
    if len(line.strip()) <= 200:
        return [line]
    parts, words = [""], 0
    for word in re.findall(r"\s*\S+\s*", line, re.ASCII):
        parts[-1] += word
        words += 1
        if words == 16 or (words >= 5 and word.rstrip().endswith((".", "!", "?"))):
            parts.append("")
            words = 0
    return parts if parts[-1] else parts[:-1]


def without_repeated_lines(docs, size=3):
    """Texts by unique id without the runs of lines that stand earlier."""
    parts = {doc: [(n, part) for n, line in enumerate((text or "").split("\n")) for part in parts_of_line(line)] for doc, text in docs}
    seen, where, out = {}, {}, {}
    for doc, text in sorted(docs):
        lines = [(n, line.strip()) for n, (_, line) in enumerate(parts[doc]) if line.strip()]
        for i in range(len(lines) - size + 1):
            run = lines[i : i + size]
            where.setdefault(doc, []).append((tuple(line for _, line in run), run[0][0], run[-1][0]))
            seen.setdefault(where[doc][-1][0], []).append((doc, run[0][0]))
    for doc, text in docs:
        elsewhere, again, first = set(), set(), set()
        for run, start, end in where.get(doc, []):
            places = seen[run]
            if len(places) > 1:
                kind = first if places[0] == (doc, start) else again if places[0][0] == doc else elsewhere
                kind.update(range(start, end + 1))
        gone = elsewhere | (again - first)
        left = [part for n, part in enumerate(parts[doc]) if n not in gone]
        out[doc] = text if not gone else "\n".join("".join(x for _, x in line) for _, line in itertools.groupby(left, lambda part: part[0]))
    return out
