"""Column expressions that type, key and name the scraped texts.

Every function maps Columns to a Column built from Spark's own functions, so
they run inside whole-stage codegen and are safe under ANSI mode: malformed
text gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tryline.schemas import ARTIFACT_KINDS, LABEL_NAME_EXCEPTIONS

# Whitespace inside the texts: ASCII whitespace and the no-break space.
_WS = r"[\s\x{00A0}]"

# Separator used to return several regex groups from one regex pass. Texts
# that contain it are treated as malformed.
_SEP = "\u0001"

# English month names and their three-letter abbreviations.
_MONTHS = [
    "january", "february", "march", "april", "may", "june", "july",
    "august", "september", "october", "november", "december",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(c: Column | str) -> Column:
    """Integer text to int: optional sign, digits, optionally '.' and digits.

    Surrounding whitespace is ignored and a fraction truncates toward zero.
    Anything else, or a value outside 32 bits, gives NULL.
    """
    c = _col(c)
    whole = F.regexp_extract(c, rf"^{_WS}*([+-]?[0-9]+)(\.[0-9]+)?{_WS}*$", 1)
    return F.when(whole != "", whole.try_cast("int"))


def strip_chars(c: Column | str, chars: str) -> Column:
    """Removes every occurrence of each character in ``chars``."""
    c = _col(c)
    for ch in chars:
        c = F.replace(c, F.lit(ch), F.lit(""))
    return c


def month_number(name: Column) -> Column:
    """English month name or three-letter abbreviation, any case, to 1-12."""
    pairs = []
    for i, m in enumerate(_MONTHS, start=1):
        pairs += [F.lit(m), F.lit(i)]
        if len(m) > 3:
            pairs += [F.lit(m[:3]), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), F.lower(name))


def _split_groups(c: Column, pattern: str, n: int) -> Column:
    """The ``n`` groups of an anchored pattern as an array, from one regex pass.

    The text is rewritten to a separator followed by the groups joined by it,
    then split with that literal separator, giving ['', g1, ..., gn]. A text
    that does not match comes back as itself, so its group slots are NULL.
    """
    joined = F.regexp_replace(c, f"(?s){pattern}.*$", _SEP + _SEP.join(f"${i}" for i in range(1, n + 1)))
    return F.split(joined, _SEP)


def _group(parts: Column | str, i: int) -> Column:
    return F.try_element_at(_col(parts), F.lit(i + 1))


def date_parts(c: Column | str, trailing_text: bool = True) -> Column:
    """['', day, month, year] of a '<weekday> <day> <month>, <year>' text.

    Project this once and pass the column to ``date_from_parts``, so the
    regex runs once per row. With ``trailing_text`` any text after the year
    is ignored; otherwise the year must end the text.
    """
    end = "" if trailing_text else f"{_WS}*$"
    pattern = rf"^{_WS}*\S+{_WS}+([0-9]{{1,2}}){_WS}+([A-Za-z]+),{_WS}*([0-9]{{4}}){end}"
    return _split_groups(_col(c), pattern, 3)


def date_from_parts(parts: Column | str) -> Column:
    """The date of ``date_parts``; NULL when unmatched or not a real day."""
    stamp = F.try_make_timestamp_ntz(
        _group(parts, 3).try_cast("int"), month_number(_group(parts, 2)), _group(parts, 1).try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0))
    return stamp.cast("date")


def parse_match_date(c: Column | str, trailing_text: bool = True) -> Column:
    """Reads '<weekday> <day> <month>, <year>' as a date.

    The weekday word is ignored even when wrong. The month is an English
    name or its three-letter abbreviation in any case. With
    ``trailing_text`` any text after the year is ignored; otherwise the year
    must end the text. A day that does not exist in that month gives NULL.
    """
    return date_from_parts(date_parts(c, trailing_text))


def time_parts(c: Column | str) -> Column:
    """['', hour, minute, am/pm] of an 'h:mm am/pm' text (see ``date_parts``)."""
    pattern = rf"^{_WS}*([0-9]{{1,2}}):([0-9]{{2}}){_WS}*([AaPp][Mm])"
    return _split_groups(_col(c), pattern, 3)


def kickoff_from_parts(date: Column | str, parts: Column | str) -> Column:
    """Kick-off timestamp from a date and the ``time_parts`` of a time text.

    Hours run 1-12 with an optional leading zero, a space may precede the
    am/pm marker, case is ignored and trailing text such as a zone name is
    ignored; 12am is midnight. Any other time text gives NULL.
    """
    hour, minute = _group(parts, 1).try_cast("int"), _group(parts, 2).try_cast("int")
    hour24 = (hour % 12) + F.when(F.lower(_group(parts, 3)) == "pm", 12).otherwise(0)
    d = _col(date)
    return F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.when(hour.between(1, 12) & minute.between(0, 59), hour24), minute, F.lit(0))


def parse_kickoff(date: Column | str, time: Column | str) -> Column:
    """Kick-off as a zone-free timestamp from a date and an 'h:mm am/pm' text."""
    return kickoff_from_parts(date, time_parts(time))


def canonical_pair(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """The two names in binary string order (least and greatest skip NULLs)."""
    a, b = _col(a), _col(b)
    return F.least(a, b), F.greatest(a, b)


def game_key(home: Column | str, away: Column | str, date: Column | str, canonical: bool = True) -> Column:
    """Lower-case hex MD5 of 'A||B||yyyy-MM-dd' with A <= B; NULL if any part is.

    With ``canonical=False`` the names keep their home/away order, which
    keys a match differently depending on who hosted it.
    """
    home, away = _col(home), _col(away)
    first, second = canonical_pair(home, away) if canonical else (home, away)
    key = F.md5(F.concat(first, F.lit("||"), second, F.lit("||"), F.date_format(_col(date), "yyyy-MM-dd")))
    return F.when(home.isNotNull() & away.isNotNull(), key)


def point_difference(home_score: Column | str, away_score: Column | str) -> Column:
    """Winning margin, never negative; NULL when a score is missing."""
    return F.abs(_col(home_score) - _col(away_score))


def match_result(home: Column | str, away: Column | str,
                 home_score: Column, away_score: Column) -> Column:
    """Winner's name, 'draw' on level scores, NULL when a score is unusable."""
    return (
        F.when(home_score > away_score, _col(home))
        .when(away_score > home_score, _col(away))
        .when(home_score == away_score, F.lit("draw"))
    )


def slug_to_name(slug: Column | str) -> Column:
    """'south-africa' -> 'South Africa': raise each first letter, keep the rest."""
    parts = F.split(_col(slug), "-")
    return F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        " ",
    )


def split_match_id(match_id: Column | str) -> tuple[Column, Column, Column]:
    """'{home}_{away}_{yyyyMMdd}' -> (home slug, away slug, 'yyyyMMdd' text)."""
    m = _col(match_id)
    return tuple(F.split_part(m, F.lit("_"), F.lit(i)) for i in (1, 2, 3))


def compact_date(text: Column) -> Column:
    """A 'yyyyMMdd' text as a date; NULL unless eight digits of a real day."""
    part = lambda start, n: F.substring(text, start, n).try_cast("int")
    stamp = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike("^[0-9]{8}$"), stamp.cast("date"))


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def remove_prefix(c: Column, prefix: str) -> Column:
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def remove_suffix(c: Column, suffix: str) -> Column:
    return F.when(
        c.endswith(suffix), F.substring(c, F.lit(1), F.length(c) - len(suffix))
    ).otherwise(c)


def match_id_from_path(path: Column | str) -> Column:
    """'…/rpi_a-vs-b_20230102_game_stats.txt' -> 'a_b_20230102'."""
    name = remove_suffix(remove_prefix(file_name(path), "rpi_"), "_game_stats.txt")
    return F.replace(name, F.lit("-vs-"), F.lit("_"))


def digits_to_int(c: Column) -> Column:
    """An all-digit text as int, else NULL."""
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def fixture_season(path: Column | str) -> Column:
    """Season of a fixture page: last '_' part of the file name, less '.txt'."""
    last = F.substring_index(file_name(path), "_", -1)
    return digits_to_int(remove_suffix(last, ".txt"))


def stat_season(path: Column | str) -> Column:
    """Season of a stat page: the folder right after 'raw/game_stat/'."""
    return digits_to_int(F.regexp_extract(_col(path), r"^raw/game_stat/([^/]*)/", 1))


def fixture_team(path: Column | str) -> Column:
    """Owner of a fixture page: the folder right after 'raw/game/' ('' if none)."""
    return F.regexp_extract(_col(path), r"^raw/game/([^/]*)/", 1)


def stat_column_for_label(label: Column | str) -> Column:
    """Silver column named by a page label, by the catalogue's naming rule."""
    name = F.replace(F.replace(F.lower(_col(label)), F.lit(" %"), F.lit("_percent")),
                     F.lit(" "), F.lit("_"))
    out = name
    for src, dst in LABEL_NAME_EXCEPTIONS.items():
        out = F.when(name == src, F.lit(dst)).otherwise(out)
    return out


def date_keys(date_text: Column | str) -> tuple[Column, Column]:
    """'Fri 21 Apr, 2023' -> ('20230421', '2023'); NULLs when malformed."""
    d = parse_match_date(date_text, trailing_text=False)
    game_date = F.date_format(d, "yyyyMMdd")
    return game_date, F.substring(game_date, 1, 4)


def teams_from_url(url: Column | str) -> tuple[Column, Column, Column]:
    """Home and away slugs and the pair part of '…/live/{home}-vs-{away}/…'.

    All three are NULL when the url has no 'live/' part containing '-vs-'.
    """
    u = _col(url)
    has = F.instr(u, "live/") > 0
    part = F.regexp_extract(u, r"live/([^/]*)", 1)
    ok = has & (F.instr(part, "-vs-") > 0)
    home = F.substring_index(part, "-vs-", 1)
    away = F.substring(part, F.length(home) + 5, 1 << 30)
    return F.when(ok, home), F.when(ok, away), F.when(ok, part)


def capture_name(home_slug: Column, away_slug: Column, game_date: Column) -> Column:
    """'rpi_{home}-vs-{away}_{yyyyMMdd}', the folder a match capture lands in."""
    return F.concat(F.lit("rpi_"), home_slug, F.lit("-vs-"), away_slug, F.lit("_"), game_date)


def landing_path(root: str, team: Column, year: Column, prefix: Column,
                 stat: Column | None = None) -> Column:
    """Where a captured page is stored under the raw root.

    A fixture list goes to 'games/{prefix}_{team}_{year}.txt'; a match page
    of one stat kind to 'game_stats/{year}/{prefix}/{prefix}_{stat}.txt'.
    """
    base = root.rstrip("/")
    games = F.concat(F.lit(f"{base}/games/"), prefix, F.lit("_"), team, F.lit("_"), year, F.lit(".txt"))
    if stat is None:
        return games
    stats = F.concat(F.lit(f"{base}/game_stats/"), year, F.lit("/"), prefix, F.lit("/"), prefix, F.lit("_"),
                     stat, F.lit(".txt"))
    return F.when(stat.isNull(), games).otherwise(stats)


def detail_url(url: Column | str, kind: Column | str) -> Column:
    """Link to a match's tab: '/?g' becomes '/teams/?g' or '/stats/?g'."""
    tab = F.when(_col(kind) == "teams", F.lit("/teams/?g")).otherwise(F.lit("/stats/?g"))
    return F.replace(_col(url), F.lit("/?g"), tab)


def capture_parts(path: Column | str) -> tuple[Column, Column]:
    """(capture, kind) of 'raw/game_stat/{season}/{capture}/{capture}_{kind}.txt'.

    The season must be digits, the capture must start with 'rpi_' and be the
    same text both times, and the kind must be one of the known artifact
    kinds exactly; otherwise both are NULL.
    """
    p = _col(path)
    pattern = r"^raw/game_stat/[0-9]+/(rpi_[^/]*)/\1_([^/]*)\.txt$"
    capture = F.regexp_extract(p, pattern, 1)
    kind = F.regexp_extract(p, pattern, 2)
    ok = (capture != "") & kind.isin(ARTIFACT_KINDS)
    return F.when(ok, capture), F.when(ok, kind)
