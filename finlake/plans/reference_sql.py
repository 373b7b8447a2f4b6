"""DuckDB SQL stating the result of the jobs simple enough to be written
that way, one ``.sql`` file per job in ``sql/``, named after the job. They
serve as an independent statement of what each job returns, over the
input tables registered as views under their own names."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as handle:
                out[name[: -len(".sql")]] = handle.read()
    return out
