"""Plain-Python statements of the text rules, used as brute-force references."""

import re
import unicodedata

from tunestack.functions.text import LATIN_EXPANSIONS


def fold(s):
    out = []
    for ch in unicodedata.normalize("NFC", s):
        if ch in LATIN_EXPANSIONS:
            out.append(LATIN_EXPANSIONS[ch])
        elif "LATIN" in unicodedata.name(ch, ""):
            out.append("".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c)))
        else:
            out.append(ch)
    return "".join(out)


def canon(v):
    if v is None:
        return ""
    s = re.sub(r"[‐-―−-]", "-", fold(v))
    s = re.sub(r"\(feat\..*?\)", "", s, flags=re.I)
    s = re.sub(r"-\s*(remaster|remix|edit|mix).*", "", s, flags=re.I | re.S)
    return re.sub(r"[\W_]+", " ", s.lower()).strip()


def safe(v, fallback):
    if v is None:
        return fallback
    c = re.sub(r'[<>:"/\\|?*]', "", fold(v.strip())).strip()
    return fallback if c in ("", ".", "..") else c


def stem(name):
    i = name.rfind(".")
    return name[:i] if 0 < i < len(name) - 1 else name


def suffix(name):
    m = re.match(r"^.+\.([^.]*)$", name)
    return m.group(1).lower() if m else ""


def tag(tags, name):
    for t in tags or []:
        if t["name"] == name:
            return t["values"][0] if t["values"] else None
    return None


def playlist_name(f):
    return stem(f).replace("_", " ").strip()


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        self.parent[self.find(a)] = self.find(b)
