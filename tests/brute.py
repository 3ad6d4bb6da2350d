"""Plain-Python versions of the per-record rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import html
import re


def ptrim(s):
    return s.strip()


def tidy(s, keep_quotes=False, keep_dot=False):
    s = s.strip()
    s = s.replace("( ", "(").replace(" )", ")")
    s = re.sub(" *-- *", "--", s)
    s = re.sub(r"[ \t]{2,}", " ", s)
    lead = ".' \r\t\n;,\""
    if keep_quotes:
        lead = lead.replace('"', "")
    trail = lead.replace(".", "") if keep_dot else lead
    return s.lstrip(lead).rstrip(trail)


def clean_punctuation(rec):
    out = {}
    for f in ["language", "title", "creator", "relation", "publisher", "subject", "date", "format", "extent", "rights"]:
        v = rec[f]
        out[f] = None if v is None else [
            None if x is None else tidy(x, f == "title", f in ("format", "extent", "rights")) for x in v
        ]
    return out


def capitalize_values(rec):
    out = {}
    for f in ["language", "title", "rights", "creator", "publisher", "subject", "description", "contributor", "extent", "format"]:
        v = rec[f]
        out[f] = None if v is None else [None if x is None else x[:1].upper() + x[1:] for x in v]
    return out


def strip_one(x):
    x = re.sub(r"<!--.*?-->|<[A-Za-z/][^>]*>", "", x, flags=re.S)
    x = html.unescape(x)
    return re.sub(r"\s+", " ", x).strip()


def strip_html(rec):
    return {f: None if rec[f] is None else [None if x is None else strip_one(x) for x in rec[f]]
            for f in ["title", "description", "subject", "creator"]}


def normalize_subjects(rec):
    v = rec["subject"]
    if not v:
        return {"subject": None}
    out = []
    for x in v:
        if x is None:
            continue
        s = x.strip()
        s = re.sub(r"\s*-{2,4}\s*", "--", s, flags=re.ASCII)
        s = re.sub(r"\s*-\s*-\s*", "--", s, flags=re.ASCII)
        s = s.strip(".' \";")
        s = s[:1].upper() + s[1:]
        if s:
            out.append(s)
    return {"subject": out or None}


def _ext(url):
    path = re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "", url)
    path = re.split(r"[?#]", path)[0]
    seg = path.rsplit("/", 1)[-1]
    import os.path
    return os.path.splitext(seg)[1][1:]


MIME = ("application/", "audio/", "image/", "message/", "model/", "multipart/", "text/", "video/")


def repair(x):
    raw = _ext(x) if x.startswith("http") else x
    s = raw.lower().strip()
    s = s.replace("audio/mp3", "audio/mpeg")
    for old in ("images/jpeg", "image/jpg", "img/jpg"):
        s = s.replace(old, "image/jpeg")
    s = re.sub(r"image/jp$", "image/jpeg", s)
    if s in ("jpeg", "jpg"):
        s = "image/jpeg"
    s = re.sub(r"\W$", "", s, flags=re.ASCII)
    s = re.sub(r"^([a-z0-9/]+)\s.*$", r"\1", s, flags=re.S | re.ASCII)
    return s if s.startswith(MIME) else raw


def normalize_formats(rec):
    fmt = rec["format"]
    out = None
    if fmt is not None:
        out = []
        for x in fmt:
            y = None if x is None else repair(x)
            if y not in out:
                out.append(y)
    typ = rec["type"]
    if not typ:
        kinds = {"audio": "sound", "image": "image", "video": "moving image", "text": "text"}
        derived = []
        for y in out or []:
            k = kinds.get(y.split("/")[0]) if y is not None and "/" in y else None
            if k and k not in derived:
                derived.append(k)
        typ = derived or None
    return {"format": out, "type": typ}


def dedupe_values(rec):
    out = {}
    for f in ["title", "subject", "type", "rights"]:
        v = rec[f]
        if not v or v == ["none"] or v == ["[none]"]:
            out[f] = None
        else:
            seen = []
            for x in v:
                if x not in seen:
                    seen.append(x)
            out[f] = seen
    return out


def extract_labelled_fields(rec):
    text = rec["description"][0] if rec["description"] else None
    if text is None:
        return {"photographer": None, "date_found": None, "description_rest": None}
    res, rest, found = {}, text, False
    for out, label in (("photographer", "Photographer"), ("date_found", "Date")):
        m = re.search(re.escape(label) + r": (.*?)\. ", text, flags=re.S)
        res[out] = m.group(1).strip() if m else None
        if m:
            found = True
            m2 = re.search(re.escape(label) + r": .*?\. ", rest, flags=re.S)
            if m2:
                rest = rest[: m2.start()] + rest[m2.end():]
    res["description_rest"] = rest.strip() if found else text
    return res


def is_date(text):
    """Numbers joined by '-' or '/', told by their digits; or a decade, century, 'circa' or period."""
    low = text.lower()
    if "circa" in low or low.endswith("period"):
        return True
    parts = [p.strip(" ") for p in re.split("[-/]", low)]
    if all(p.isascii() and p.isdigit() and len(p) <= 4 for p in parts):
        n = [len(p) for p in parts]
        alternating = [[k == 4 for k in n] == pattern for pattern in ([True, False] * 2, [False, True] * 2)]
        return {1: n == [4], 2: 4 in n, 3: True, 4: any(alternating) and 3 not in n, 6: True}.get(len(n), False)
    century = low.removesuffix("century").strip(" ") if low.endswith("century") else ""
    return len(low) == 5 and low[:4].isdigit() and low[4] == "s" or (
        century[-2:] in ("st", "nd", "rd", "th") and century[:-2].strip(" ").isdigit() and len(century[:-2].strip(" ")) <= 2)


def move_date_values(rec):
    subj, temporal = rec["subject"], rec["temporal"]
    if subj is None:
        return {"subject": None, "temporal": temporal}
    keep, moved = [], []
    for x in subj:
        if x is None:
            keep.append(x)
            continue
        c = re.sub(r"[().?]", "", x).strip()
        if is_date(c):
            moved.append(c)
        else:
            keep.append(x)
    t = list(temporal or [])
    new = []
    for c in moved:
        if c not in t and c not in new:
            new.append(c)
    return {"subject": keep or None, "temporal": (t + new) if new else temporal}


def sort_key(text):
    if text is None:
        return "~title unknown"
    s = re.sub(r"[^a-z0-9\s]", "", text.lower())
    words = s.split()
    if words and words[0] in ("the", "a", "an"):
        s = " ".join(words[1:])
    return "~title unknown" if s in ("", "title unknown") else s


def _bound(s):
    try:
        if re.fullmatch(r"\d{4}", s):
            return dt.date(int(s), 1, 1)
        m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s)
        if m:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None
    return None


def add_sort_dates(rec):
    begins, ends = [], []
    b = r"\d{4}(?:-\d{1,2}-\d{1,2})?"
    for x in rec["date"] or []:
        if x is None:
            continue
        m = re.fullmatch(f"({b})-({b})", x)
        lo, hi = (m[1], m[2]) if m else (x, x)
        if _bound(lo):
            begins.append(_bound(lo))
        if _bound(hi):
            ends.append(_bound(hi))
    s, e = (min(begins) if begins else None), (min(ends) if ends else None)
    return {"sort_date_start": s or e, "sort_date_end": e or s}
