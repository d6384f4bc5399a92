"""Plain Python versions of what the corpus operators return, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return PLAIN.findall((text or "").translate(LOWER))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def quality(text):
    text = text or ""
    words = SPACES.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if SPACES.search(line)]
    n = len(words)
    failed = n < 20 or 100 * len(covered) > 30 * n
    return n, sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed


def benchmark_hits(docs, benchmark):
    windows = {}
    for item, text in benchmark:
        w = plain_words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(item)
    lengths = {len(w) for w in windows}
    for doc_id, text in docs:
        w = plain_words(text)
        hit, items = set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        items = {i for i in items if i is not None}
        yield doc_id, len(w), len(hit), len(items), sha256(",".join(sorted(map(str, items)))), bool(hit) and 20 * len(hit) >= len(w)


def declarations(text):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    w = plain_words(text)
    places = [(i, label) for label, p in phrases.items() for i in range(len(w)) if w[i:i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def listed(spans, order):
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], order.index(s[0]))))


def secrets(text):
    text = text or ""
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    spans = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    order = ["assign", "access", "hex"]
    return *(sum(s[0] == k for s in spans) for k in order), sha256(listed(spans, order))


def luhn(digits):
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def personal_data(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    spans += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    order = ["email", "ip", "card", "phone"]
    return *(sum(s[0] == k for s in spans) for k in order), sha256(listed(spans, order))


def judge_url(url, rules):
    scheme, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0].translate(LOWER) if found else ""
    path = re.split("[?#]", rest[len(host):])[0] if found else ""
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def near_duplicates(docs, width):
    """doc_id, size of the shingle set and smallest doc_id reachable over links of similarity 0.8 or more."""
    sets = []
    for _, text in docs:
        w = SPACES.findall((text or "").translate(LOWER))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 10 * min(len(a), len(b)) >= 8 * max(len(a), len(b)):
                same = len(a & b)
                if 100 * same >= 80 * (len(a) + len(b) - same):
                    parent[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(docs):
        smallest[root(i)] = min(smallest.get(root(i), doc_id), doc_id)
    return [(doc_id, len(sets[i]), smallest[root(i)]) for i, (doc_id, _) in enumerate(docs)]


def draw(docs, target, longest, buckets, percent, min_words, seed):
    """doc_id, words, features, weight, score and rank of an importance draw over n-grams of whole texts."""

    def features(text):
        w = plain_words(text)
        return len(w), [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    counted = [(doc_id, *features(text)) for doc_id, text in docs]
    corpus = Counter(b for _, _, found in counted for b in found)
    wanted = Counter(b for text in target for b in features(text)[1])
    n, m = corpus.total() + buckets, wanted.total() + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * n / ((corpus[b] + 1) * m))) for b in corpus}
    rows = []
    for doc_id, n_words, found in counted:
        h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}")[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        weight = sum(gain[b] for b in found)
        rows.append([doc_id, n_words, len(found), weight, weight + noise, None])
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[5] = rank
    return [tuple(r) for r in rows]


def merkle(leaves):
    """Root and, per leaf, the siblings before and after it on each level; runs of three nodes have a parent."""
    ways, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for way, place in zip(ways, places):
            first = place - place % 3
            way.append((nodes[first:place], nodes[place + 1:first + 3]))
        places = [p // 3 for p in places]
        nodes = [sha256("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def proofs(rows):
    """Leaf, subroot, root, proof and folded root of (id, group, leaf, arrived leaf) rows."""
    first = lambda v: (v is not None, v)
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=first)
    members = [sorted(groups[name], key=lambda r: (first(r[0]), r[2])) for name in names]
    trees = [merkle([r[2] for r in rs]) for rs in members]
    root, upper = merkle([subroot for subroot, _ in trees])
    for rs, (subroot, ways), above in zip(members, trees, upper):
        for (row_id, _, leaf, arrived), way in zip(rs, ways):
            node = arrived or leaf
            for before, after in way + above:
                node = sha256("".join([*before, node, *after]))
            yield row_id, leaf, subroot, root, sha256("".join(s for before, after in way + above for s in before + after)), node, node == root


def nearest(vectors, asked, k, scale=256):
    """Query, rank, id and score of each asked vector's best others by inner product."""
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    for place, (query, q) in enumerate(usable):
        if asked(query):
            scored = sorted((-sum(a * b for a, b in zip(q, v)), i) for other, (i, v) in enumerate(usable) if other != place)
            yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1))
