"""Feed ingestion checked against a brute-force Python restatement over the collected tables."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from credence import jobs
from credence.sources.tables import CORPUS_COLUMNS


def brute_records(body):
    """Character-by-character CSV state machine, written independently of the library."""
    recs, fields, cur, state, i, n = [], [], None, "start", 0, len(body)
    while i < n:
        c = body[i]
        crlf = c == "\r" and body[i + 1:i + 2] == "\n"
        if state == "start":
            if c == '"':
                state, cur, i = "quoted", "", i + 1
            elif c == ",":
                fields.append(None)
                i += 1
            elif c == "\n" or crlf:
                fields.append(None)
                recs.append((fields, True))
                fields, i = [], i + (2 if crlf else 1)
            else:
                state, cur, i = "plain", c, i + 1
        elif state in ("plain", "after"):
            if c == ",":
                fields.append(cur)
                cur, state, i = None, "start", i + 1
            elif c == "\n" or crlf:
                fields.append(cur)
                recs.append((fields, True))
                fields, cur, state, i = [], None, "start", i + (2 if crlf else 1)
            else:
                cur += c
                i += 1
        else:
            if c == '"' and body[i + 1:i + 2] == '"':
                cur += '"'
                i += 2
            elif c == '"':
                state, i = "after", i + 1
            else:
                cur += c
                i += 1
    if state == "quoted":
        fields.append(cur)
        recs.append((fields, False))
    elif state in ("plain", "after"):
        fields.append(cur)
        recs.append((fields, True))
    elif fields:
        fields.append(None)
        recs.append((fields, True))
    return recs


def _expected(folder):
    rows = pq.read_table(f"{folder}/feed_files.parquet").to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: (r["received_at"] is None, r["received_at"], r["file_id"])):
        first.setdefault((r["file_name"], r["body"]), r["file_id"])
    known = {r["id"] for r in pq.read_table(f"{folder}/articles.parquet", columns=["id"]).to_pylist()}
    valid, quarantine, summary = [], [], []
    for r in rows:
        recs = brute_records(r["body"])
        counted_id = first[(r["file_name"], r["body"])]
        header = recs[0][0] if recs else None
        header_ok = bool(recs) and recs[0][1] and all(h in CORPUS_COLUMNS for h in header)
        n_valid = n_rejected = n_rev = 0
        if counted_id == r["file_id"]:
            if not header_ok:
                quarantine.append((r["file_id"], r["file_name"], 0, "bad_header"))
                n_rejected = 1
            else:
                for no, (fields, closed) in enumerate(recs[1:], start=1):
                    bound = {c: (fields[header.index(c)] if c in header and
                                 header.index(c) < len(fields) else None) for c in CORPUS_COLUMNS}
                    if not closed:
                        reason = "unclosed_quote"
                    elif len(fields) != len(header):
                        reason = "field_count"
                    elif bound["id"] is None or not re.fullmatch(r"[0-9]+", bound["id"]):
                        reason = "bad_id"
                    else:
                        reason = None
                    if reason:
                        quarantine.append((r["file_id"], r["file_name"], no, reason))
                        n_rejected += 1
                    else:
                        valid.append((r["file_id"], no, *[bound[c] for c in CORPUS_COLUMNS]))
                        n_valid += 1
                        n_rev += bound["id"] in known
        summary.append((r["file_id"], r["file_name"], r["received_at"],
                        None if counted_id == r["file_id"] else counted_id,
                        len(recs) - 1 if header_ok else None, n_valid, n_rejected, n_rev))
    return valid, quarantine, summary


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_ingest_quarantine_and_summary(spark, request, which):
    folder = request.getfixturevalue(which)
    valid, quarantine, summary = _expected(folder)
    assert sorted(map(tuple, jobs.ingest_feed_files(spark, folder).collect()), key=_key) == \
        sorted(valid, key=_key)
    assert sorted(map(tuple, jobs.feed_quarantine(spark, folder).collect()), key=_key) == \
        sorted(quarantine, key=_key)
    assert sorted(map(tuple, jobs.feed_file_summary(spark, folder).collect()), key=_key) == \
        sorted(summary, key=_key)


def _parse_time(text):
    if text is None:
        return None
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?", None),
                         (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", "%Y-%m-%dT%H:%M:%SZ"),
                         (r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}", "%Y/%m/%d %H:%M")):
        if re.fullmatch(pattern, text):
            try:
                if fmt is None:
                    base, _, frac = text.partition(".")
                    value = datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
                    return value.replace(microsecond=int((frac or "0").ljust(6, "0")))
                return datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_merge_keeps_the_newest_version(spark, request, which):
    folder = request.getfixturevalue(which)
    valid, _, _ = _expected(folder)
    corpus = pq.read_table(f"{folder}/articles.parquet").to_pylist()
    candidates = [(dict(zip(CORPUS_COLUMNS, v[2:])), 0, v[0], v[1]) for v in valid]
    candidates += [({c: r[c] for c in CORPUS_COLUMNS}, 1, 0, 0) for r in corpus]
    best = {}
    for row, from_corpus, file_id, row_no in candidates:
        ts = _parse_time(row["updated_at"])
        key = (ts is None, -(ts.replace(tzinfo=timezone.utc).timestamp()) if ts else 0,
               from_corpus, -file_id, -row_no,
               *[(row[c] is not None, row[c] or "") for c in ("type", "title", "content")],
               *[(row[c] is not None, row[c] or "") for c in CORPUS_COLUMNS])
        if row["id"] not in best or key < best[row["id"]][0]:
            best[row["id"]] = (key, tuple(row[c] for c in CORPUS_COLUMNS))
    expected = sorted((v[1] for v in best.values()), key=_key)
    got = sorted(map(tuple, jobs.merge_feed_into_corpus(spark, folder).collect()), key=_key)
    assert got == expected


def _rows_of(df):
    return sorted(map(tuple, df.collect()), key=_key)
