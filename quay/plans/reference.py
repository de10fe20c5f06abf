"""DuckDB reference SQL for jobs whose result SQL can state exactly.

Each ``<job>.sql`` file in this folder reads the landing tables as views
named after them and returns what the Spark job of the same name returns.
Files starting with ``_`` are shared fragments (classification of listed
objects, bucket settings) inserted where a file names them as
``{{fragment}}``. Tests compare each job with its SQL; jobs with
approximate, streaming or file-writing results have no reference SQL.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL, one entry per ``.sql`` file beside the jobs."""
    fragments = {p.stem[1:]: p.read_text().strip() for p in HERE.glob("_*.sql")}
    out = {}
    for p in sorted(HERE.glob("[!_]*.sql")):
        text = p.read_text()
        for name, fragment in fragments.items():
            text = text.replace("{{" + name + "}}", fragment)
        out[p.stem] = text
    return out
