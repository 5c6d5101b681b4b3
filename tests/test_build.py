"""The first full load from a folder of page files."""

from __future__ import annotations
from pathlib import Path
from tryline.plans import flows

# Invented pages of one match: a fixture list, and two stat files of the same match in two season folders.
FIXTURE = """[<div class="fixtures-results"><div class="games-list-item"><div class="date">Sat 28 Oct, 2023</div>
<div class="game-time">8:00pm</div><div class="venue">Oak Park</div><div class="team home">Oak</div>
<div class="score home">12</div><div class="team away">Elm Town</div><div class="score away">9</div></div></div>]"""
STAT = '[<section class="poss-ter component-box"><div class="stat"><div>%s</div><div class="mid smaller">Carries</div><div>7</div></div></section>]'


def test_page_files_are_read_once(spark, scratch_dir, monkeypatch):
    name = "rpi_oak-vs-elm-town_20231028"
    pages = Path(scratch_dir, "pages")
    for path, text in {"raw/game/oak/fixtures_oak_2023.txt": FIXTURE, f"raw/game_stat/2023/{name}/{name}_game_stats.txt": STAT % 5}.items():
        (pages / path).parent.mkdir(parents=True, exist_ok=True)
        (pages / path).write_text(text)
    opened, scan = spark.sparkContext.accumulator(0), flows.scan_documents

    def counted(*args, **named):
        docs = scan(*args, **named)

        def count(batches):
            for batch in batches:
                opened.add(batch.num_rows)
                yield batch
        return docs.mapInArrow(count, docs.schema)

    monkeypatch.setattr(flows, "scan_documents", counted)
    aliases = spark.createDataFrame([("oak", "Oak")], "slug string, name string")
    assert flows.build_from_folder(spark, str(pages), aliases, flows.Lakehouse(f"{scratch_dir}/lake")).count() == 2
    assert opened.value == 2
