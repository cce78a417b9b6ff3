"""Plain single-process versions of the text operators, for comparison."""

import hashlib
import re
import zlib

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def without_repeated_lines(docs, least_chars=40, least_documents=5):
    """{doc: (n_lines, n_dropped, kept text)} for (doc, text) rows with distinct ids."""
    holders = {}
    key = lambda line: line.strip("\x20\x09\x0a\x0b\x0c\x0d").translate(LOWER)
    for doc, text in docs:
        for k in {key(x) for x in (text or "").split("\n")}:
            if len(k) >= least_chars:
                holders.setdefault(k, []).append(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), [])) < least_documents or max(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def contamination(docs, items, window=13):
    """{doc: (n_words, n_hit, [item ids])}"""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if t := windows.get(tuple(w[i : i + size])):
                    found |= t
                    hit |= set(range(i, i + size))
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def near_copy_groups(docs, words_each, percent=80):
    """{doc: (n_shingles, component)}"""
    sets, owners = {}, {}
    for doc, text in docs:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if x]
        n = min(words_each, len(w))
        sets[doc] = frozenset(tuple(w[i : i + n]) for i in range(len(w) - n + 1)) if w else frozenset()
        for s in sets[doc]:
            owners.setdefault(s, []).append(doc)
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for doc, mine in sets.items():
        common = {}
        for s in mine:
            for other in owners[s]:
                if other > doc:
                    common[other] = common.get(other, 0) + 1
        for other, n in common.items():
            if 100 * n >= percent * (len(mine) + len(sets[other]) - n):
                a, b = sorted((find(doc), find(other)))
                root[b] = a
    return {d: (len(sets[d]), find(d)) for d in sets}


SECRET_PATTERNS = {
    "assign": r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def secret_spans(text):
    """Sorted kind:start:end of the fixed patterns."""
    found = []
    for order, (kind, pattern) in enumerate(SECRET_PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            value = m[2] if kind == "assign" else m[0]
            if len(value) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [x for *_, x in sorted(found)]


def url_verdict(url, rules, default="allow"):
    """(host, path, rule, verdict)"""
    after = url.split("://", 1)[1] if url and "://" in url else None
    if after is None:
        host = path = ""
    else:
        host = re.split("[/?#]", after, maxsplit=1)[0]
        path = re.split("[?#]", after[len(host) :], maxsplit=1)[0]
    host = host.translate(LOWER)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, default)


def crc(ids):
    return zlib.crc32(b"".join(int(i).to_bytes(4, "little") for i in ids))
