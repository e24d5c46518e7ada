"""A plain, character-by-character CSV reader used to check the Spark parser in tests."""

from __future__ import annotations


def parse_body(body: str):
    """Yield (record_no, fields or None, reason or None, raw) for each data record."""
    if body.startswith("﻿"):
        body = body[1:]
    i, n = 0, len(body)
    recs = []
    while i < n:
        start = i
        fields, cur, opened = [], [], False
        quoted_field = False
        at_field_start = True
        while i < n:
            ch = body[i]
            if at_field_start and ch == '"':
                quoted_field, at_field_start = True, False
                i += 1
                closed = False
                while i < n:
                    if body[i] == '"':
                        if i + 1 < n and body[i + 1] == '"':
                            cur.append('"')
                            i += 2
                            continue
                        closed = True
                        i += 1
                        break
                    cur.append(body[i])
                    i += 1
                if not closed:
                    opened = True
                    break
                continue
            if ch == ",":
                fields.append(("".join(cur), quoted_field))
                cur, quoted_field, at_field_start = [], False, True
                i += 1
                continue
            if ch == "\n":
                break
            if not quoted_field:
                cur.append(ch)
            at_field_start = False
            i += 1
        end = i
        fields.append(("".join(cur), quoted_field))
        raw = body[start:end]
        if i < n and body[i] == "\n":
            i += 1
        if raw.endswith("\r\n") and opened:
            raw = raw[:-2]
        elif raw.endswith("\n") and opened:
            raw = raw[:-1]
        elif raw.endswith("\r"):
            raw = raw[:-1]
            if not fields[-1][1]:
                fields[-1] = (fields[-1][0][:-1] if fields[-1][0].endswith("\r") else fields[-1][0],
                              fields[-1][1])
        if raw == "":
            continue
        recs.append((raw, fields, opened))
    out = []
    for no, (raw, fields, opened) in enumerate(recs[1:], start=1):
        if opened:
            out.append((no, None, "unterminated_quote", raw))
        elif len(fields) != 2:
            out.append((no, None, "field_count", raw))
        else:
            vals = [v if (q or v != "") else None for v, q in fields]
            out.append((no, vals, None, raw))
    return out
