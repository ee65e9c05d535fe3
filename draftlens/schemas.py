"""Explicit schemas for the input tables. Jobs never rely on schema inference."""

INDEX_PAGES = "page_id BIGINT, html STRING, fetched_at TIMESTAMP"
MATCHUP_PAGES = (
    "name STRING, fetch_seq BIGINT, html STRING, page_id BIGINT, fetched_at TIMESTAMP"
)
MATCHUPS = "name STRING, adv DOUBLE, other STRING"
RAW_MATCHES = "match_id BIGINT, ingest_seq BIGINT, payload STRING, error STRING, fetched_at TIMESTAMP"
MATCH_HEROES = "match_id BIGINT, radiant_win BOOLEAN, hero STRING, radiant_team BOOLEAN"
PROMPT_EVENTS = "session_id BIGINT, seq BIGINT, token STRING, typed_at TIMESTAMP"
DRAFTS = "draft_id BIGINT, enemies ARRAY<STRING>, allies ARRAY<STRING>, requested_at TIMESTAMP"
PREFIXES = "request_id BIGINT, prompt STRING, prefix STRING"

INPUT_TABLES = {
    "index_pages": INDEX_PAGES,
    "matchup_pages": MATCHUP_PAGES,
    "matchups": MATCHUPS,
    "raw_matches": RAW_MATCHES,
    "match_heroes": MATCH_HEROES,
    "counter_events": PROMPT_EVENTS,
    "pick_events": PROMPT_EVENTS,
    "counter_drafts": DRAFTS,
    "pick_drafts": DRAFTS,
    "prefixes": PREFIXES,
}
