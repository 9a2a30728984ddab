"""Plain single-machine versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from html.parser import HTMLParser

import xxhash

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def known_spans(text: str | None) -> list[str]:
    spans = []
    for kind, pattern in FORMS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return spans


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def simhash(text: str | None, shingle: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict) -> dict:
    """Smallest id reachable through fingerprints at most two bits apart, by comparing all pairs."""
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def contamination(text: str | None, items: list[tuple], size: int = 10) -> tuple:
    """``n_words, n_hit, n_items, items_sha256, contaminated`` by looking for every window everywhere."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(t))

    doc = words(text)
    places: dict[tuple, list[int]] = {}
    hit, found = set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(size, len(w))
        if not n:
            continue
        for i in range(len(w) - n + 1):
            window = tuple(w[i:i + n])
            if (n, ) not in places:
                places[(n, )] = [1]
                for j in range(len(doc) - n + 1):
                    places.setdefault(tuple(doc[j:j + n]) + (None, ), []).append(j)
            for j in places.get(window + (None, ), ()):
                hit.update(range(j, j + n))
                found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit)


def infilling(doc_id, text: str | None, unit: str = "words", share: int = 50, seed: int = 42) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` by slicing at regular-expression matches."""
    text = text or ""
    pattern = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+" if unit == "words" else r"(?s:.)"
    ends = [0, *[m.end() for m in re.finditer(pattern, text)]]
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(ends[x % len(ends)] for x in h[:2])
    if not text or h[2] % 100 >= share or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(ends) - 1, "plain", None, None, text
    if h[3] % 100 < 80:
        return len(ends) - 1, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(ends) - 1, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def importance(docs: list[tuple], target: list[str | None], percent: int, min_words: int, ngrams: int, buckets: int = 10_000) -> list[tuple]:
    """``doc_id, n_features, weight, score, rank`` of every document, counting one feature after another."""
    def found(text: str | None) -> tuple[int, Counter]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        return len(words), Counter(zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                                   for n in range(1, ngrams + 1) for i in range(len(words) - n + 1))

    each, wanted = [found(t) for _, t in docs], sum((found(t)[1] for t in target), Counter())
    corpus = sum((c for _, c in each), Counter())
    s, t = corpus.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(buckets)]
    rows = []
    for (doc_id, _), (n_words, counts) in zip(docs, each):
        weight = sum(gain[b] * n for b, n in counts.items())
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, counts.total(), weight, weight + noise, None, n_words])
    eligible = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(eligible[:len(eligible) * percent // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


def repeated_lines(docs: list[tuple], min_docs: int, min_chars: int, keep_first: bool) -> list[tuple]:
    """``doc_id, text, n_lines, n_dropped`` of every document, comparing all lines."""
    def key(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    lines = [(t or "").split("\n") for _, t in docs]
    uses = Counter(k for ls in lines for k in {key(x) for x in ls})
    first: dict[str, tuple] = {}
    order = sorted(range(len(docs)), key=lambda i: (docs[i][0] is not None, docs[i][0] or 0))
    for i in order:
        for at, line in enumerate(lines[i]):
            first.setdefault(key(line), (docs[i], at))
    rows = []
    for doc, ls in zip(docs, lines):
        kept = [x for at, x in enumerate(ls) if len(key(x)) < min_chars or uses[key(x)] < min_docs
                or keep_first and first[key(x)] == (doc, at)]
        rows.append((doc[0], "\n".join(kept), len(ls), len(ls) - len(kept)))
    return rows


def jump_shard(key: int, shards: int) -> int:
    """Jump consistent hashing of a single key."""
    key, shard, target = key % 2**64, -1, 0
    while target < shards:
        shard = target
        key = (key * 2862933555777941757 + 1) % 2**64
        target = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


class _Page(HTMLParser):
    """Walks a page tag by tag and keeps what a reader sees, its title and its links."""

    blocks = set("p div br li ul ol tr table h1 h2 h3 h4 h5 h6 article section header footer nav blockquote pre".split())
    hidden = {"script", "style", "template", "noscript", "title"}

    def __init__(self) -> None:
        super().__init__()
        self.lines, self.title, self.links, self.inside = [""], "", [], None

    def handle_starttag(self, tag, attrs):
        if tag in self.hidden and not self.inside:
            self.inside = tag
        if tag in self.blocks and not self.inside:
            self.lines.append("")
        if tag == "a" and dict(attrs).get("href"):
            self.links.append(dict(attrs)["href"])

    def handle_endtag(self, tag):
        if tag == self.inside:
            self.inside = None
            self.lines[-1] += " "
        elif tag in self.blocks and not self.inside:
            self.lines.append("")

    def handle_comment(self, data):
        self.lines[-1] += " "

    def handle_data(self, data):
        if not self.inside:
            self.lines[-1] += data.replace("\n", " \n ")
        elif self.inside == "title":
            self.title += data


def page(html: str) -> tuple[str, str, list[str]]:
    """Visible text, title and links of a well-formed page."""
    walk = _Page()
    walk.feed(html)
    walk.close()
    lines = [" ".join(line.split()) for whole in walk.lines for line in whole.split("\n")]
    return "\n".join(filter(None, lines)), " ".join(walk.title.split()), walk.links
