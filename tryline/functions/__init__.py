"""Column-level functions: parsing, keying and naming of scraped texts."""

from tryline.functions.columns import (
    canonical_pair,
    capture_name,
    capture_parts,
    date_keys,
    detail_url,
    fixture_season,
    fixture_team,
    game_key,
    landing_path,
    match_id_from_path,
    match_result,
    parse_int_text,
    parse_kickoff,
    parse_match_date,
    point_difference,
    slug_to_name,
    stat_column_for_label,
    stat_season,
    strip_chars,
    teams_from_url,
)

__all__ = [
    "canonical_pair", "capture_name", "capture_parts", "date_keys",
    "detail_url", "fixture_season", "fixture_team", "game_key", "landing_path",
    "match_id_from_path", "match_result", "parse_int_text", "parse_kickoff",
    "parse_match_date", "point_difference", "slug_to_name",
    "stat_column_for_label", "stat_season", "strip_chars", "teams_from_url",
]
