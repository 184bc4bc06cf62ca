"""Plain-Python models that insert rows one at a time, for checking the guards."""

from __future__ import annotations

from collections import Counter


def key_of(*columns, transform=None):
    """A key function over row dicts; None when any part is None."""

    def key(row):
        parts = tuple(row[c] for c in columns)
        if any(p is None for p in parts):
            return None
        return transform(parts) if transform else parts

    return key


def insert_one_at_a_time(stored, incoming, row_rules=(), quotas=()):
    """Verdict per seq: the first rule a row breaks, or None when it is stored.

    ``row_rules``: (violation, breaks(row)); ``quotas``: (violation, key(row), cap).
    """
    counts = [Counter(k for r in stored if (k := key(r)) is not None) for _, key, _ in quotas]
    verdicts = {}
    for row in sorted(incoming, key=lambda r: r["seq"]):
        violation = None
        for name, breaks in row_rules:
            if breaks(row):
                violation = name
                break
        if violation is None:
            for (name, key, cap), count in zip(quotas, counts):
                k = key(row)
                if k is not None and count[k] >= cap:
                    violation = name
                    break
        if violation is None:
            for (_, key, _), count in zip(quotas, counts):
                k = key(row)
                if k is not None:
                    count[k] += 1
        verdicts[row["seq"]] = violation
    return verdicts
