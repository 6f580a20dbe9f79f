"""Plain-Python statements of what the jobs compute, for brute-force comparison.

Rows come from ``pyarrow`` as dicts; nothing here uses Spark.
"""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq

UNINDEXED = ("allJobDescs", "allNormalizedJobTitles")
STANDARD = dict(states=["PUBLISHED", "SEARCHABLE"], countries=["ROW"], lo=1609459200000, hi=1704067200000)


def rows(table_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{table_dir}/{name}.parquet").to_pylist()


def body(doc):
    return None if doc is None else {k: v for k, v in doc.items() if k not in UNINDEXED}


def _text(v):
    return "" if v is None else v


def _items(v):
    return v or []


def selected(doc, states, countries, lo, hi) -> bool:
    if doc is None or doc.get("state") not in states:
        return False
    country = doc.get("country")
    if countries is not None:
        if "ROW" in countries:
            if country is None or country == "US":
                return False
        elif country not in countries:
            return False
    dates = [doc.get("lastModified"), doc.get("jsLastAppliedDate")]
    if lo is not None and not any(d is not None and d >= lo for d in dates):
        return False
    if hi is not None and not any(d is not None and d < hi for d in dates):
        return False
    return True


def aligned_experiences(doc):
    d, t, c = _items(doc.get("allJobDescs")), _items(doc.get("allNormalizedJobTitles")), _items(doc.get("anycompany"))
    if len(d) == len(t) and len(d) > 0:
        return [{"jobDescription": d[i], "jobTitle": t[i], "company": c[i] if len(c) == len(d) else ""}
                for i in range(len(d))]
    return [{"jobDescription": "", "jobTitle": "", "company": x} for x in c]


def _attrs(doc):
    return doc.get("allAttrs") or {}


def skills(doc):
    return [{"label": _text((s or {}).get("label")), "monthsOfExperience": (s or {}).get("monthsOfExperience") or 0}
            for s in _items(_attrs(doc).get("skills"))]


def labels(doc, field):
    return [_text((x or {}).get("label")) for x in _items(_attrs(doc).get(field))]


def payload(doc) -> dict:
    return {
        "accountId": doc.get("accountId"),
        "experiences": aligned_experiences(doc),
        "summary": _text(doc.get("summary")),
        "additionalInfo": _text(doc.get("additionalInfo")),
        "skills": skills(doc),
        "educations": [{"degreeName": _text((e or {}).get("label")), "schoolName": _text((e or {}).get("schoolName")),
                        "fieldOfStudy": _text((e or {}).get("fieldOfStudy"))}
                       for e in _items(_attrs(doc).get("educations"))],
        "occupationNames": labels(doc, "occupations"),
        "certificationsTitles": labels(doc, "certifications"),
    }


def payload_structured(doc) -> dict:
    return {
        "accountId": doc.get("accountId"),
        "experiences": [{"title": _text((e or {}).get("title")), "company": _text((e or {}).get("company")),
                         "description": _text((e or {}).get("description")), "startDate": (e or {}).get("startDate"),
                         "endDate": (e or {}).get("endDate"), "isCurrent": bool((e or {}).get("isCurrent") or False)}
                        for e in _items(_attrs(doc).get("experiences"))],
        "summary": _text(doc.get("summary")),
        "additionalInfo": _text(doc.get("additionalInfo")),
        "skills": skills(doc),
        "educations": [{"degree": _text((e or {}).get("degree")), "field": _text((e or {}).get("field")),
                        "school": _text((e or {}).get("school"))} for e in _items(_attrs(doc).get("educations"))],
        "occupationNames": labels(doc, "occupations"),
        "certificationsTitles": labels(doc, "certifications"),
    }


# ---- versioned writes ------------------------------------------------------------------


def valid(action) -> bool:
    return action["id"] is not None and action["version"] is not None and action["version"] >= 0


def classify(actions: list[dict], stored_versions: dict) -> dict:
    """``_id -> (outcome, reason)`` under the versioned rule."""
    winners = {}
    for a in actions:
        if valid(a):
            key = (-a["version"], a["_id"])
            if a["id"] not in winners or key < winners[a["id"]]:
                winners[a["id"]] = key
    out = {}
    for a in actions:
        if a["id"] is None:
            out[a["_id"]] = ("failed", "missing id")
        elif not valid(a):
            out[a["_id"]] = ("failed", "invalid version")
        elif winners[a["id"]][1] != a["_id"]:
            out[a["_id"]] = ("conflict", "superseded in batch")
        elif a["id"] not in stored_versions or a["version"] > stored_versions[a["id"]]:
            out[a["_id"]] = ("indexed", None)
        else:
            out[a["_id"]] = ("conflict", "not newer")
    return out


def stored_snapshot(table_dir: str) -> dict:
    """``id -> (version, body without vector, vector)`` of the stored index."""
    snap = {}
    for r in rows(table_dir, "index_docs"):
        b = dict(r["body"])
        vec = b.pop("resumeVector", None)
        snap[r["id"]] = (r["version"], b, vec)
    return snap


def account_actions(table_dir: str, keep=None) -> list[dict]:
    return [{"_id": r["_id"], "id": r["accountId"], "version": r["version"], "body": body(r["esDocument"])}
            for r in rows(table_dir, "accounts") if keep is None or keep(r)]


def merge_versioned(snap: dict, actions: list[dict]) -> dict:
    outcome = classify(actions, {k: v[0] for k, v in snap.items()})
    nxt = dict(snap)
    for a in actions:
        if outcome[a["_id"]][0] == "indexed":
            nxt[a["id"]] = (a["version"], a["body"], None)
    return nxt


def merge_fields(new, old):
    if isinstance(new, dict) and isinstance(old, dict):
        merged = dict(old)
        for k, v in new.items():
            merged[k] = merge_fields(v, old.get(k))
        return merged
    return old if new is None else new


def upsert_winners(actions: list[dict]) -> dict:
    win = {}
    for a in actions:
        if a["id"] is not None and (a["id"] not in win or a["_id"] > win[a["id"]]["_id"]):
            win[a["id"]] = a
    return win


def merge_upsert(snap: dict, actions: list[dict], vectors: dict | None = None) -> dict:
    nxt = dict(snap)
    for i, a in upsert_winners(actions).items():
        vec = (vectors or {}).get(i)
        if i in snap:
            v, b, old_vec = snap[i]
            nxt[i] = (a["version"], merge_fields(a["body"], b), vec if vec is not None else old_vec)
        else:
            nxt[i] = (a["version"], a["body"], vec)
    return nxt


# ---- comparison helpers ---------------------------------------------------------------------


class Vector(tuple):
    """A vector compared with a float32 tolerance."""

    def __eq__(self, other):
        return (isinstance(other, tuple) and len(self) == len(other)
                and all((a is None and b is None) or (a is not None and b is not None
                                                      and math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-6))
                        for a, b in zip(self, other)))

    def __ne__(self, other):
        return not self == other

    __hash__ = tuple.__hash__


def rounded(vec):
    return None if vec is None else Vector(None if x is None else float(x) for x in vec)


def parse(text):
    return None if text is None else json.loads(text)


def snapshot_rows(df) -> dict:
    """A Spark snapshot view ``(id, version, body JSON, resumeVector)`` as a model snapshot."""
    return {r["id"]: (r["version"], json.loads(r["body"]) if r["body"] is not None else None,
                      rounded(r["resumeVector"])) for r in df.collect()}


def model_snapshot(snap: dict) -> dict:
    return {k: (v, b, rounded(vec)) for k, (v, b, vec) in snap.items()}


def finite(x) -> bool:
    return x is not None and not math.isnan(x) and not math.isinf(x)
