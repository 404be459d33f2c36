"""Example user checks: each ``.sql`` file here is one Spark SQL check over
the fleet tables (registered as views under their table names) and becomes
a report section named after the file."""

from __future__ import annotations

import os


def load_checks(folder: str | None = None) -> dict[str, str]:
    """Check name (file stem) -> SQL text for every ``.sql`` file in folder."""
    folder = folder or os.path.dirname(__file__)
    checks = {}
    for entry in sorted(os.listdir(folder)):
        if entry.endswith(".sql"):
            with open(os.path.join(folder, entry), encoding="utf-8") as fh:
                checks[entry[:-4]] = fh.read()
    return checks
