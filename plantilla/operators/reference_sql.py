"""Reference SQL (DuckDB dialect) stating what some queries return, over the
squad tables registered as views under their own names.  Used by the tests to
check the Spark jobs; never run by the jobs themselves."""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in _FOLDER.glob("*.sql"))


def statement(name: str) -> str:
    return (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    return {name: statement(name) for name in available()}
