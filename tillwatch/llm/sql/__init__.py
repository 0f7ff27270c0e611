"""Reference DuckDB SQL for the corpus queries that have exact results. Tests validate the queries against it."""

from importlib.resources import files


def read_definition(name: str) -> str:
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
