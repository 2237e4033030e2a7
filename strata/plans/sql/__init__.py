"""Reference SQL: each query restated in plain SQL over the raw tables.

These are independent restatements used to test the DataFrame jobs: run
them in an embedded SQL engine over the same tables (registered under
their own names) and compare results.  Surrogate keys use a plain global
``row_number()`` window here, which is what the bucketed numbering must
reproduce.  ``_silver.sql``, ``_gold.sql`` and ``_extract.sql`` hold the
shared definitions; every other file is one query over them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = __name__


def _text(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of the queries with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(_PACKAGE).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """Self-contained SQL of one query: the layer definitions, then the query."""
    shared = ",\n".join(_text(part) for part in ("_silver", "_gold", "_extract"))
    layers = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    return f"WITH {layers.rstrip()}{_text(name)}" if _text(name).startswith(",") else f"WITH {layers}\n{_text(name)}"
