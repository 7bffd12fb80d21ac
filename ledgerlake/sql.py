"""DuckDB statements that state what some queries return, for checking the Spark jobs against.

Each statement reads the raw tables registered as views under their names. A
file may refer to a shared first step with ``{name}``; it is filled in from
the file of that name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"
SHARED_STEPS = ["payment_checks", "loan_checks", "fx_daily", "loan_state_steps", "new_loans_steps", "adjusted_steps",
                "snapshot_steps"]


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def oracle_statements() -> dict[str, str]:
    """Query name -> DuckDB SQL (the gold refresh's row counts included)."""
    out = _file_statements()
    out["gold_marts_refresh"] = gold_row_counts_statement(out)
    return out


def _file_statements() -> dict[str, str]:
    """Query name -> DuckDB SQL, one per statement file."""
    shared = {n: "\n".join(line for line in _text(n).splitlines() if not line.startswith("--")) for n in SHARED_STEPS}
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem in SHARED_STEPS:
            continue
        text = path.read_text()
        for n, body in shared.items():
            text = text.replace("{" + n + "}", body)
        out[path.stem] = text
    return out


GOLD_TABLES = ["fx_gold_daily_rates", "dim_currency", "dim_date", "dim_borrower", "fct_new_loans",
               "fct_collections_daily", "fct_settlements"]


def gold_row_counts_statement(statements: dict[str, str]) -> str:
    """Row counts of every gold mart, each counted over its own statement."""
    parts = [f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM ({statements[name]})"
             for name in GOLD_TABLES]
    return "\nUNION ALL\n".join(parts)
