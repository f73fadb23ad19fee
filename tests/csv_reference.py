"""A plain character-by-character CSV reader, written from the parsing rules,
to check the Spark parser against.

Rules: a leading U+FEFF is ignored; a record ends at LF (a CR before it is
part of the line end); a field that starts with a quote and whose closing
quote is followed by a comma, a line end or the end of the body is quoted
(doubled quotes inside); any other field runs to the next comma or LF.
"""

from __future__ import annotations

FIELDS = ("customer_id", "customer_name", "email", "phone", "city", "state", "postcode",
          "loyalty_segment", "updated_at", "region")


def _quoted_end(body: str, i: int) -> int | None:
    """Index just past a quoted field starting at ``i``, or None if it is not one."""
    j = i + 1
    n = len(body)
    while j < n:
        if body[j] == '"':
            if j + 1 < n and body[j + 1] == '"':
                j += 2
                continue
            end = j + 1
            if end == n or body[end] in ",\n" or body.startswith("\r\n", end):
                return end
            return None
        j += 1
    return None


def records(body: str) -> list[tuple[int, list[str]]]:
    """(start line, raw field texts) of every record, blank ones included."""
    if body.startswith("﻿"):
        body = body[1:]
    out = []
    i, line, n = 0, 1, len(body)
    while True:
        start_line = line
        fields = []
        while True:
            end = _quoted_end(body, i) if i < n and body[i] == '"' else None
            if end is None:
                end = i
                while end < n and body[end] not in ",\n":
                    end += 1
            fields.append(body[i:end])
            line += body.count("\n", i, end)
            i = end
            if i < n and body[i] == ",":
                i += 1
                continue
            break
        if fields and fields[-1].endswith("\r") and i < n and body[i] == "\n":
            fields[-1] = fields[-1][:-1]
        out.append((start_line, fields))
        if i >= n:
            break
        i += 1  # the LF
        line += 1
    return out


def value(field: str) -> str | None:
    if len(field) >= 2 and field[0] == '"' and field[-1] == '"' and _quoted_end(field, 0) == len(field):
        return field[1:-1].replace('""', '"')
    return None if field == "" else field


def parse(file_id: int, body: str):
    """(rows, malformed, header) of one file, per the rules of the raw loader."""
    recs = records(body)
    stripped = body[1:] if body.startswith("﻿") else body
    if stripped == "":
        return [], [], []
    header = [(value(f) or "").strip(" ").lower() if value(f) is not None else None for f in recs[0][1]]
    rows, bad = [], []
    for line_no, fields in recs[1:]:
        if fields == [""]:
            continue
        if len(fields) != len(header):
            bad.append((file_id, line_no, len(fields), len(header)))
            continue
        by_name = {}
        for name, f in zip(header, fields):
            if name not in by_name:
                by_name[name] = value(f)
        rows.append((file_id, line_no, *[by_name.get(c) for c in FIELDS]))
    return rows, bad, header
