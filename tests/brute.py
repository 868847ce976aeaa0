"""Plain-Python reference implementations used by the tests (row by row, no Spark)."""

from __future__ import annotations

import math
import re

import regex

TOKEN_RE = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:['.][\p{L}\p{M}\p{N}_]+)*")


def tokens(text):
    return [] if text is None else TOKEN_RE.findall(text.lower())


def osa(a: str, b: str) -> int:
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) + 1):
        d[i][0] = i
    for j in range(len(b) + 1):
        d[0][j] = j
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[len(a)][len(b)]


def allowed(n: int) -> int:
    return 0 if n <= 2 else (1 if n <= 5 else 2)


def glob_regex(pattern: str):
    out = []
    for ch in pattern:
        out.append(".*" if ch == "*" else "." if ch == "?" else re.escape(ch))
    return re.compile("".join(out), re.DOTALL)


def bm25_scores(docs: dict, terms: list[str]) -> dict:
    """docs: key -> token list. Returns key -> score for docs holding any term."""
    lengths = [len(t) for t in docs.values() if t]
    n_docs = len(lengths)
    avgdl = sum(lengths) / n_docs if n_docs else 0.0
    df = {t: sum(1 for toks in docs.values() if t in toks) for t in terms}
    out = {}
    for key, toks in docs.items():
        s, hit = 0.0, False
        for t in terms:
            tf = toks.count(t)
            if tf:
                hit = True
                idf = math.log(1 + (n_docs - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))
        if hit:
            out[key] = s
    return out


def query_matches(products, q) -> set:
    """Document keys matched by one logged request (mode, field, query_text)."""
    mode, field, text = q["mode"], q["field"], q["query_text"]
    keys = set()
    fields = field.split(",")
    for p in products:
        for f in fields:
            value = p[f]
            toks = [value] if (f == "category" and value is not None) else tokens(value)
            if mode in ("match", "multi_match"):
                qt = ([text] if text is not None else []) if f == "category" else tokens(text)
                ok = any(t in toks for t in qt)
            elif mode in ("term", "keyword"):
                ok = text is not None and text in toks
            elif mode == "prefix":
                ok = text is not None and any(t.startswith(text) for t in toks)
            elif mode == "wildcard":
                ok = text is not None and any(glob_regex(text).fullmatch(t) for t in toks)
            elif mode == "fuzzy":
                ok = bool(text) and any(abs(len(t) - len(text)) <= allowed(len(text))
                                        and osa(t, text) <= allowed(len(text)) for t in toks)
            else:
                ok = False
            if ok:
                keys.add(p["doc_key"])
    return keys
