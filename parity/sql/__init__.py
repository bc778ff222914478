"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each ``.sql`` file in this folder is named after the job it checks and reads
the tables as views under their own names.  Parts that several files need are in
``shared`` and stand in them as ``{name}``.  Two more placeholders are expanded when loading: ``{ws}`` is the Unicode whitespace class (DuckDB's ``\\s`` is
ASCII only) and ``{prefix}`` the strip_prefix pattern written with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Unicode White_Space characters, as a bracket-expression body.
WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
PREFIX = rf"^[^{WS}_]+_[{WS}]*(?:[a-z0-9]+_[{WS}]*)*([^{WS}].*)$"


def expand(sql: str) -> str:
    """Expand the placeholders of a reference SQL text."""
    for part in ("dataset_sides", "dataset_runs", "mapping_errors"):
        sql = sql.replace(f"{{{part}}}", (_HERE / "shared" / f"{part}.sql").read_text())
    return sql.replace("{prefix}", PREFIX).replace("{ws}", WS)


def load_folder(folder: Path) -> dict[str, str]:
    """Job name -> expanded SQL for every ``.sql`` file of ``folder``."""
    return {p.stem: expand(p.read_text()) for p in sorted(folder.glob("*.sql"))}


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text for the jobs of the library."""
    return load_folder(_HERE)
