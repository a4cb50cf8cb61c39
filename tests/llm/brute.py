"""Plain single-machine versions of the corpus operators, for comparison in tests."""

from __future__ import annotations

import re
from hashlib import sha256

WORD = re.compile("[^\x20\x09-\x0d]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def personal_data(text: str | None) -> list[tuple[int, int, str, int]]:
    """(start, rank, kind, end) of the plain kinds, sorted."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((m.start(), rank, kind, m.end()))
    return sorted(found)


def span_digest(text: str | None) -> str:
    return sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in personal_data(text)).encode()).hexdigest()


def shingles(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """id: (set size, smallest id reached by links)."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 4 * max(len(x), len(y)) <= 5 * min(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD.findall(text)
    where: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        where.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for at in where.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def longest_repeats(words: list[str]) -> list[int]:
    """For each word, the longest sequence starting there that starts elsewhere too."""
    out = []
    for i in range(len(words)):
        best = 0
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            best = max(best, n)
        out.append(best)
    return out


def without_repeated_lines(texts: dict[int, str | None]) -> dict[int, str | None]:
    """Texts whose blank lines stand nowhere, without lines covered by later windows of three."""
    seen, out = set(), {}
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        keys = [x.strip() for x in lines]
        covered = set()
        for at in range(len(lines) - 2):
            window = tuple(keys[at:at + 3])
            if window in seen:
                covered |= {at, at + 1, at + 2}
            seen.add(window)
        out[i] = None if texts[i] is None else "\n".join(x for n, x in enumerate(lines) if n not in covered)
    return out
