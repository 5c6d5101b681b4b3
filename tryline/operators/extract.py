"""Documents to rows: the HTML extraction jobs.

Each job is one ``mapInArrow`` over a table of (key columns, content): Arrow
batches go to a Python worker, each page is read by ``tryline.operators.html``
and the records come back as Arrow batches. There is no shuffle, and the
only Python in any plan is here. Filters and column selection must be applied
before these jobs, since Catalyst cannot push them through a Python map.

The reader module is pickled by value, so executors need not have this
package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tryline.operators import html

cloudpickle.register_pickle_by_value(html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pages whose records a task holds at once, however many Spark hands it.
PAGES = 64

_ARROW_TYPES = {
    T.StringType: pa.string(),
    T.IntegerType: pa.int32(),
    T.LongType: pa.int64(),
    T.TimestampNTZType: pa.timestamp("us"),
    T.BooleanType: pa.bool_(),
}


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    return _ARROW_TYPES[type(dt)]


def few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``PAGES``."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES):
            yield batch.slice(start, PAGES)


def _map_pages(docs: DataFrame, keep: list[str], reader, record: list[tuple[str, T.DataType]],
               marker: bool = False) -> DataFrame:
    """Runs ``reader(content)`` on every page, one output row per record.

    ``keep`` columns are copied to every record of their page. With
    ``marker``, a page with no record gives one row whose ``no_records`` is
    true and whose record fields are NULL, with ordinal 0.
    """
    in_fields = {f.name: f.dataType for f in docs.schema.fields}
    fields = [T.StructField(k, in_fields[k]) for k in keep]
    fields += [T.StructField(n, t) for n, t in record]
    if marker:
        fields.append(T.StructField("no_records", T.BooleanType()))
    schema = T.StructType(fields)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in fields])
    names = [n for n, _ in record]
    empty = (0,) + (None,) * (len(names) - 1)

    def run(batches):
        for batch in few_pages(batches):
            kept = {k: batch.column(k).to_pylist() for k in keep}
            out = {f.name: [] for f in fields}
            for i, content in enumerate(batch.column("content").to_pylist()):
                rows = reader(content)
                flags = [False] * len(rows)
                if marker and not rows:
                    rows, flags = [empty], [True]
                for row, flag in zip(rows, flags):
                    for k in keep:
                        out[k].append(kept[k][i])
                    for n, v in zip(names, row):
                        out[n].append(v)
                    if marker:
                        out["no_records"].append(flag)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return docs.select(*keep, "content").mapInArrow(run, schema)


def extract_fragments(pages: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
    """The wanted sections of each page as (keep…, ordinal, fragment).

    ``kind`` picks the selector: 'fixtures' (fixture lists), 'game_stats'
    (match-stat sections), 'player_stats' or 'teams'. Matches nested in other
    matches count too; ordinals follow the start tags, and each fragment is
    the exact text from its start tag to the end of its closing tag.
    """
    keep = keep or ["path"]

    def reader(content):
        return html.read_fragments(content, kind)

    return _map_pages(pages, keep, reader, [("ordinal", T.IntegerType()), ("fragment", T.StringType())])


def extract_game_rows(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Raw match records of fixture pages, with a marker row for empty pages."""
    record = [("ordinal", T.IntegerType())] + [
        (c, T.StringType())
        for c in ("date", "time", "venue", "home_team", "away_team", "home_score", "away_score")
    ]
    return _map_pages(pages, keep, html.read_games, record, marker=True)


def extract_stat_rows(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Raw stat records of match-stat pages, with a marker row for empty pages."""
    record = [
        ("ordinal", T.IntegerType()), ("stat", T.StringType()),
        ("home_team_stat", T.StringType()), ("away_team_stat", T.StringType()),
    ]
    return _map_pages(pages, keep, html.read_game_stats, record, marker=True)


def extract_link_rows(pages: DataFrame, keep: list[str]) -> DataFrame:
    """(keep…, ordinal, date_text, game_url) for every listed match."""
    record = [("ordinal", T.IntegerType()), ("date_text", T.StringType()), ("game_url", T.StringType())]
    return _map_pages(pages, keep, html.read_match_links, record)


def extract_listings(pages: DataFrame, keep: list[str]) -> DataFrame:
    """(keep…, ordinal, the seven texts, game_url) for every match listed on fixture pages."""
    record = [("ordinal", T.IntegerType())] + [(c, T.StringType()) for c in (
        "date", "time", "venue", "home_team", "away_team", "home_score", "away_score", "game_url")]

    def reader(content):
        return [(*game, link[-1]) for game, link in zip(html.read_games(content), html.read_match_links(content))]

    return _map_pages(pages, keep, reader, record)


_LISTING = [("ordinal", T.IntegerType()), ("side", T.StringType()), ("player", T.StringType()),
            ("first", T.BooleanType())]


def extract_player_stats(pages: DataFrame, keep: list[str]) -> DataFrame:
    """(keep…, ordinal, side, player, first, value) for every player listed on player-stat pages."""
    return _map_pages(pages, keep, html.read_player_stats, [*_LISTING, ("value", T.StringType())])


def extract_team_sheets(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Every player listed on team sheets, with shirt number, substitution texts, tries and yellow cards."""
    texts = T.ArrayType(T.StringType())
    record = [*_LISTING, ("number", T.StringType()), ("times_on", texts), ("times_off", texts),
              ("tries", T.IntegerType()), ("yellow_cards", T.IntegerType())]
    return _map_pages(pages, keep, html.read_team_sheet, record)


def extract_date_texts(pages: DataFrame, keep: list[str]) -> DataFrame:
    """(keep…, date_texts) with the trimmed texts of a page's date elements."""
    def reader(content):
        return [(html.read_date_texts(content),)]

    return _map_pages(pages, keep, reader, [("date_texts", T.ArrayType(T.StringType()))])


def first_year(texts: str = "date_texts") -> F.Column:
    """First whole-word year 19xx/20xx in the first text that has one."""
    word = r"(?U)(?<![\w])((?:19|20)[0-9]{2})(?![\w])"
    hit = F.filter(F.col(texts), lambda t: t.rlike(word))
    return F.regexp_extract(F.try_element_at(hit, F.lit(1)), word, 1).try_cast("int")
