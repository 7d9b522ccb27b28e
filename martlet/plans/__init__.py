"""End-to-end jobs: marts for one month or the whole history, backfills, store upkeep, text counts."""
