"""What the plans compute, stated a second time in plain DuckDB SQL. The tests compare the two.

The statements favour the obvious method over the scalable one: every point against every edge, one global
sort. Each file holds one query over the raw inputs, and names the files it builds on in a `-- uses:` line.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_query(name: str, folder: Path = SQL_DIR) -> str:
    """The query in `folder`/`name`.sql, with the files it uses put before it as common table expressions."""
    used: dict[str, str] = {}

    def load(path: Path) -> str:
        text = path.read_text(encoding="utf-8")
        for names in re.findall(r"^-- uses: (.*)$", text, re.MULTILINE):
            for other in names.split(", "):
                if other not in used:
                    used[other] = load(SQL_DIR / f"{other}.sql")
        return text

    query = load(folder / f"{name}.sql")
    if not used:
        return query
    expressions = ",\n".join(f"{other} AS (\n{text})" for other, text in used.items())
    return f"WITH {expressions}\nSELECT * FROM (\n{query})"
