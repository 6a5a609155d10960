"""Conversation repair on one machine, by trying every edit at every row."""

import hashlib
from functools import cache

BLANKS = " \t\n\r\x0b\x0c"


def cheapest(rows):
    """(cost, audit, repaired turns) of (role, text, fault) rows: least cost, then least audit."""

    @cache
    def best(at, before, inserted):
        """The best way on from row ``at`` when ``before`` is the last role's initial."""
        options = []
        if at == len(rows) and before in ("", "a"):
            options.append((0, "", ()))

        def add(cost, edit, turn, rest):
            if rest is not None:
                options.append((cost + rest[0], edit + rest[1], (turn, *rest[2]) if turn else rest[2]))

        def fits(initial):
            return initial in {"": "su", "s": "u", "u": "a", "a": "u"}[before] and initial != ""

        if inserted < 3:
            for role in ("user", "assistant"):
                if fits(role[0]):
                    add(2, "I", (role, ""), best(at, role[0], inserted + 1))
        if at < len(rows):
            role, text, fault = rows[at]
            add(3, "D", None, best(at + 1, before, 0))
            if fault not in ("blank", "duplicate"):
                cut = int(fault == "truncated")
                if fits(role[:1]):
                    add(cut, "K", (role, text), best(at + 1, role[0], 0))
                for other in ("user", "assistant"):
                    if fits(other[0]):
                        add(2 + cut, "R", (other, text), best(at + 1, other[0], 0))
        return min(options, default=None, key=lambda o: o[:2])

    return best(0, "", 0)


def report(rows):
    """What :func:`repair_report` returns for the (turn, role, text) rows of one conversation."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, marked = set(), []
    for _, role, text in rows:
        core = text.rstrip(BLANKS)
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None
        seen.add((role, text))
        marked.append((role, text, fault))
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, repaired = cheapest(tuple(marked))
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{k: sum(f == k for _, _, f in marked) for k in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest(),
    }
