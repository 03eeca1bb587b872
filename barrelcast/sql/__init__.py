"""DuckDB statements of what the jobs compute, used to test the Spark jobs.

Each ``<name>.sql`` file reads the tables as views named after them and states one
job's result independently of the Spark code.
"""

from __future__ import annotations

from importlib import resources


# Streaming jobs whose final table must equal a batch job's result.
SAME_AS = {
    "tick_stream_daily_stats": "tick_daily_stats",
    "fx_latest_mid_stream": "fx_latest_mid",
}


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The statement for ``name``, with shared decoding steps (``_*.sql``) spliced in."""
    text = _read(SAME_AS.get(name, name))
    for whole in (
        "volume_rejects", "tick_rejects", "fx_message_decode", "fx_page_failures", "policy_rate_extract", "volume_resent_files",
        "fx_rate_extract", "policy_rate_series", "indicator_breach_history",
    ):
        if "{" + whole + "}" in text:
            text = text.replace("{" + whole + "}", statement(whole))
    if "{fx_page_quote_rows}" in text:
        rows = (
            "SELECT page_id, row_no, currency, CAST(mid AS DOUBLE) AS page_mid, observed_at AS fetched_at FROM ("
            + statement("fx_rate_extract") + ")"
        )
        text = text.replace("{fx_page_quote_rows}", rows)
    if "{valid_ticks}" in text:
        text = text.replace("{valid_ticks}", _read("_valid_ticks"))
    if "{fx_quotes}" in text:
        text = text.replace("{fx_quotes}", _read("_fx_quotes"))
    for part in ("fx_page_quotes", "policy_records", "policy_series", "policy_messages", "recent_digests"):
        if "{" + part + "}" in text:
            text = text.replace("{" + part + "}", _read("_" + part))
    if "{fx_snapshots}" in text:
        text = text.replace("{fx_snapshots}", _read("_fx_snapshots"))
    return text


def available() -> list[str]:
    files = [
        p.name[:-4] for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith(("_", "partial_"))
    ]
    return sorted(files + list(SAME_AS))


def partial(name: str) -> str:
    """A statement of every column of ``name`` except those whose layout is left open (digests)."""
    return statement(f"partial_{name}")


def partial_available() -> list[str]:
    return sorted(
        p.name[len("partial_"):-4] for p in resources.files(__name__).iterdir()
        if p.name.startswith("partial_") and p.name.endswith(".sql")
    )
