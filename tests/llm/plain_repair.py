"""Repairs one conversation by trying all edits in order of their cost, for comparison."""

import hashlib
import heapq
import re

AFTER = {"s": "s", "u": "u", "a": "a"}


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """`turns` has (role, fault) with fault b, d, t or -."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", i, wanted))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last))
            if fault in "-t":
                more = 3 * (fault == "t")
                heapq.heappush(heap, (cost + 3 + more, edits + "R", i + 1, wanted))
                if role[:1] == wanted or (role[:1] == "s" and last == ""):
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, role[:1]))
    raise AssertionError("every conversation can be repaired")


def repaired(rows: list[tuple]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) of the rows (turn, role, text)."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        signs = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("b" if not signs else "d" if (role, text) in seen else "t" if signs[-1] not in ".!?" else "-")
        seen.add((role, text))
    numbers = [row[0] for row in rows if row[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest_edits([(role, fault) for (_, role, _), fault in zip(rows, faults, strict=True)])
    lines, left, last = [], iter(rows), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[:1]
            lines.append(f"{role}:{text}")
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *(faults.count(fault) for fault in "bdt"), illegal, cost, audit, digest
