"""Spec SQL (DuckDB dialect) stating what several queries return.

The files in ``sql/`` are written independently of the Spark plans, in the
plainest relational form, over the raw tables under their source names.
They serve as executable specifications: the tests run them in DuckDB and
compare results with the Spark jobs. A first line ``-- needs: a=b`` makes
the query ``b`` available as the relation ``a``.
"""

from __future__ import annotations

from importlib import resources

_NEEDS = "-- needs:"


def _read(name: str) -> str:
    return resources.files("paymatch.plans").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    lines = text.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def spec_sql(name: str) -> str:
    """The self-contained spec query ``name``."""
    text = _read(name)
    first = text.splitlines()[0] if text else ""
    if not first.startswith(_NEEDS):
        return _strip_comments(text)
    deps = [d.strip().split("=") for d in first[len(_NEEDS):].split(",")]
    ctes = ",\n".join(f"{alias} AS (\n{spec_sql(src)}\n)" for alias, src in deps)
    body = _strip_comments(text)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
