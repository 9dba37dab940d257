"""Reference SQL for the queries, one ``<query>.sql`` file beside the plan modules.

Each file is DuckDB SQL over the input tables registered as views under their
own names; the tests compare the Spark query with it. A second line such as
``-- curated_tables to profile`` puts the common table expressions of
``shared/curated_tables.sql``, up to and with `profile`, before the file's own.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(*path: str) -> str:
    with open(os.path.join(SQL_DIR, *path), encoding="utf-8") as file:
        return file.read()


def _whole(text: str) -> str:
    """The file's text with the shared expressions that it names."""
    title, _, rest = text.partition("\n")
    named = re.match(r"-- (\w+) to (\w+)\n", rest)
    if not named:
        return text
    _, _, shared = _read("shared", f"{named[1]}.sql").partition("\n")
    start = re.search(rf"(?m)^(?:WITH )?{named[2]} AS \(", shared).end()
    following = re.search(r"(?m),\n(?=\w+ AS \()", shared[start:])
    shared = shared[:start + following.start()] if following else shared.rstrip()
    own = rest[named.end():]
    return f"{title}\n{shared}{'' if own.startswith('SELECT') else ','}\n{own}"


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {f[:-4]: _whole(_read(f)) for f in sorted(os.listdir(SQL_DIR)) if f.endswith(".sql")}
