"""What the jobs compute, stated as plain DuckDB SQL over the same tables.

These statements favour being obviously right over being fast: they use self-joins and sliding
frames where the jobs may not. The tests compare every job with its statement.

`<job>.sql` may begin with a line `-- uses: a, b`, which puts `shared/a.sql` and `shared/b.sql` in
scope under those names. `alias = part` brings a part in under another name.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def names() -> list[str]:
    """The jobs that have a statement."""
    found = (file.name for file in _FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in found if name.endswith(".sql"))


def load_statement(job: str) -> str:
    """The job's statement, complete with the shared parts that it uses."""
    parts: dict[str, str] = {}
    body = _load(f"{job}.sql", parts)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in parts.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body})" if parts else body


def _load(file_name: str, parts: dict[str, str]) -> str:
    text = _FOLDER.joinpath(file_name).read_text(encoding="utf-8")
    uses = re.match(r"-- uses: (.*)", text)
    for use in uses[1].split(", ") if uses else ():
        alias, _, part = use.partition(" = ")
        if alias not in parts:
            parts[alias] = _load(f"shared/{part or alias}.sql", parts)
    return text
