"""Stored statistics pages → typed tables.

HTML cannot be parsed with built-in Spark functions, so :func:`table_rows`
runs the standard library's ``html.parser`` inside ``mapInPandas`` (Arrow
batches of pages, one pass per page) and emits one row per table row with
its cells, links and the promoted header names.  Everything after that —
filtering, typing, renaming, joins — is built-in column expressions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_SCHEMA = ("page_id long, url string, table_id string, row_number int, header array<string>, "
              "names array<string>, cells array<string>, links array<string>, link_texts array<string>, "
              "row_class string")


def snake_names(labels: list[str]) -> list[str]:
    """Header labels → unique snake-case names; ``%`` reads ``percent``, repeats get ``_2``, ``_3``."""
    out, used, seen = [], set(), {}
    for label in labels:
        text = (label or "").replace("%", " percent ").lower()
        name = re.sub(r"[^0-9a-z]+", "_", text).strip("_") or "x"
        if name[0].isdigit():
            name = "x" + name
        seen[name] = seen.get(name, 0) + 1
        unique = name if seen[name] == 1 else f"{name}_{seen[name]}"
        while unique in used:
            seen[name] += 1
            unique = f"{name}_{seen[name]}"
        used.add(unique)
        out.append(unique)
    return out


class _Tables(HTMLParser):
    """Collects every table's rows as (in_head, all_th, class, cells, links, link texts)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[tuple[str, list]] = []
        self._table: list | None = None
        self._row = None
        self._cell = None
        self._in_head = False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table":
            self._table = []
            self.tables.append((a.get("id") or "", self._table))
        elif self._table is None:
            return
        elif tag == "thead":
            self._in_head = True
        elif tag == "tbody":
            self._in_head = False
        elif tag == "tr":
            self._row = {"head": self._in_head, "class": a.get("class"), "cells": [], "th": []}
        elif tag in ("td", "th") and self._row is not None:
            self._cell = {"text": [], "href": None, "link": []}
            self._row["th"].append(tag == "th")
        elif tag == "a" and self._cell is not None and self._cell["href"] is None:
            self._cell["href"] = a.get("href")
            self._cell["in_link"] = True

    def handle_endtag(self, tag):
        if tag == "a" and self._cell is not None:
            self._cell["in_link"] = False
        elif tag in ("td", "th") and self._cell is not None and self._row is not None:
            self._row["cells"].append(self._cell)
            self._cell = None
        elif tag == "tr" and self._row is not None and self._table is not None:
            self._table.append(self._row)
            self._row = None
        elif tag == "thead":
            self._in_head = False
        elif tag == "table":
            self._table = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell["text"].append(data)
            if self._cell.get("in_link"):
                self._cell["link"].append(data)


def parse_page(page_id: int, url: str, html: str, header_row: int = -1) -> list[dict]:
    """Body rows of every table of one page, with header names promoted.

    The header is the ``header_row``-th row of the table head (the last by
    default); body rows made only of ``th`` cells (repeated headers) are
    skipped.
    """
    parser = _Tables()
    parser.feed(html or "")
    parser.close()
    out = []
    for table_id, rows in parser.tables:
        head = [r for r in rows if r["head"]]
        header = [("".join(c["text"])).strip() for c in head[header_row]["cells"]] if head else []
        names = snake_names(header)
        n = 0
        for r in rows:
            if r["head"] or (r["th"] and all(r["th"])):
                continue
            n += 1
            cells = r["cells"]
            out.append({
                "page_id": page_id, "url": url, "table_id": table_id, "row_number": n, "header": header,
                "names": names, "cells": [("".join(c["text"])).strip() for c in cells],
                "links": [c["href"] for c in cells],
                "link_texts": [("".join(c["link"])).strip() if c["href"] is not None else None for c in cells],
                "row_class": r["class"],
            })
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split(" ")[0] for c in ROW_SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for page_id, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
            rows.extend(parse_page(int(page_id), url, html))
        yield pd.DataFrame(rows, columns=columns)


def latest_pages(pages: DataFrame) -> DataFrame:
    """One page per url: the latest fetch (ties: larger page id)."""
    keep = pages.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return pages.join(keep, ["url", "page_id"], "left_semi")


def _ship_parser() -> None:
    """Pickle this module's parser by value, so executors need no installed package."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def table_rows(pages: DataFrame) -> DataFrame:
    """One row per HTML table body row: cells, links and a ``record`` map by header name."""
    _ship_parser()
    rows = latest_pages(pages).select("page_id", "url", "html").mapInPandas(_parse_batches, ROW_SCHEMA)
    return rows.withColumns({
        "record": F.map_from_arrays(F.slice("names", 1, F.size("cells")),
                                    F.slice("cells", 1, F.size("names"))),
        "link_of": F.map_from_arrays(F.slice("names", 1, F.size("links")),
                                     F.slice("links", 1, F.size("names"))),
        "link_text_of": F.map_from_arrays(F.slice("names", 1, F.size("link_texts")),
                                          F.slice("link_texts", 1, F.size("names"))),
    })


# --- typed tables -----------------------------------------------------------------

def _v(name: str) -> Column:
    return F.try_element_at(F.col("record"), F.lit(name))


def _int(name: str) -> Column:
    return F.trim(_v(name)).try_cast("int")


def _dbl(name: str) -> Column:
    return F.trim(_v(name)).try_cast("double")


def url_season(url: Column) -> Column:
    """The four digits starting the url's last path segment."""
    return F.regexp_extract(url, r"/([0-9]{4})[^/]*$", 1).try_cast("int")


def player_id_of(link: Column) -> Column:
    return F.regexp_extract(link, r"/players/[^/]+/([0-9]+)\.html", 1).try_cast("long")


def clean_player_name(text: Column) -> Column:
    """Strip the ``*``, ``(C)`` and ``(A)`` marks around a player's name."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"\((C|A)\)", ""), r"\*", ""))


def minutes_of(clock: Column) -> Column:
    """``M:SS`` → minutes as a decimal."""
    parts = F.split(F.trim(clock), ":")
    return F.get(parts, 0).try_cast("double") + F.get(parts, 1).try_cast("double") / 60.0


SKATER_COLUMNS = {
    "gp": "games_played", "g": "goals", "a": "assists", "pts": "points", "x": "plus_minus",
    "pim": "penalty_minutes", "ev": "goals_even", "pp": "goals_power_play", "sh": "goals_short_handed",
    "gw": "goals_game_winning", "ev_2": "assists_even", "pp_2": "assists_power_play",
    "sh_2": "assists_short_handed", "s": "shots", "toi": "time_on_ice", "blk": "blocks", "hit": "hits",
    "fow": "faceoff_wins", "fol": "faceoff_losses",
}


def skater_season_stats(rows: DataFrame) -> DataFrame:
    """League skater tables: no repeated headers or ``TOT`` rows; typed, renamed columns.

    Shooting and faceoff fractions are recomputed from the counts; average
    time on ice is always converted to minutes.  Seasons before 2014-15 have
    no blocks, hits or faceoffs (those columns are null).
    """
    t = rows.where((F.col("table_id") == "stats") & F.array_contains("names", "pos"))
    t = t.where((F.coalesce(_v("rk"), F.lit("")) != "Rk") & (F.coalesce(_v("tm"), F.lit("")) != "TOT"))
    cols = [
        url_season(F.col("url")).alias("season"),
        player_id_of(F.try_element_at(F.col("link_of"), F.lit("player"))).alias("player_id"),
        clean_player_name(_v("player")).alias("player"),
        _v("tm").alias("team"), _v("pos").alias("position"),
        _dbl("ps").alias("point_shares"),
    ] + [_int(src).alias(dst) for src, dst in SKATER_COLUMNS.items()]
    out = t.select(*cols, minutes_of(_v("atoi")).alias("avg_time_on_ice"))
    return out.withColumns({
        "shooting_percent": F.try_divide(F.col("goals").cast("double"), F.col("shots")),
        "faceoff_percent": F.try_divide(F.col("faceoff_wins").cast("double"),
                                        F.col("faceoff_wins") + F.col("faceoff_losses")),
    })


GOALIE_COLUMNS = {
    "gp": ("games_played", "int"), "gs": ("games_started", "int"), "w": ("wins", "int"), "l": ("losses", "int"),
    "t_o": ("ties_overtime", "int"), "ga": ("goals_against", "int"), "sa": ("shots_against", "int"),
    "sv": ("saves", "int"), "sv_percent": ("save_percent", "double"), "gaa": ("goals_against_average", "double"),
    "so": ("shutouts", "int"), "min": ("minutes", "int"), "qs": ("quality_starts", "int"),
    "qs_percent": ("quality_start_percent", "double"), "rbs": ("really_bad_starts", "int"),
    "gps": ("goalie_point_shares", "double"), "ga_percent": ("goals_against_percent", "int"),
    "gsaa": ("goals_saved_above_average", "double"), "g": ("goals", "int"), "a": ("assists", "int"),
    "pts": ("points", "int"), "pim": ("penalty_minutes", "int"),
}


def goalie_season_stats(rows: DataFrame) -> DataFrame:
    """League goalie tables as 23 renamed, typed columns (plus the season)."""
    t = rows.where((F.col("table_id") == "stats") & F.array_contains("names", "gaa"))
    t = t.where((F.coalesce(_v("rk"), F.lit("")) != "Rk") & (F.coalesce(_v("tm"), F.lit("")) != "TOT"))
    return t.select(
        url_season(F.col("url")).alias("season"),
        player_id_of(F.try_element_at(F.col("link_of"), F.lit("player"))).alias("player_id"),
        clean_player_name(_v("player")).alias("player"), _v("tm").alias("team"),
        *[F.trim(_v(src)).try_cast(kind).alias(dst) for src, (dst, kind) in GOALIE_COLUMNS.items()])


CAREER_TABLES = ("stats_basic_plus_nhl", "stats_basic_nhl")


def season_end_of_label(label: Column) -> Column:
    """``1999-00`` → 2000: the start year plus one."""
    return (F.regexp_extract(label, r"^([0-9]{4})-[0-9]{2}", 1).try_cast("int") + 1)


def page_players(pages: DataFrame) -> DataFrame:
    """``player_id`` of every player with a page of their own, whether or not it holds statistics."""
    player = F.regexp_extract("url", r"/players/[^/]+/([0-9]+)", 1).try_cast("long")
    return pages.select(player.alias("player_id")).where(F.col("player_id").isNotNull()).distinct()


def player_career_stats(rows: DataFrame, seasons: list[int] | None = None, league: str = "NHL", players: DataFrame | None = None) -> DataFrame:
    """Career tables of player pages: one league, the career row or the given seasons.

    A page with the fuller table uses it; ``TOT`` and yearly subtotal rows are
    dropped.  With a table of ``players`` (``player_id`` and any columns to
    keep), each of them has at least one row, with nulls if no statistics match.
    """
    t = rows.where(F.col("table_id").isin(*CAREER_TABLES))
    rank = F.when(F.col("table_id") == CAREER_TABLES[0], 0).otherwise(1)
    best = t.groupBy("page_id").agg(F.min(rank).alias("_best"))
    t = t.join(best, "page_id").where(rank == F.col("_best"))
    t = t.where((F.coalesce(_v("tm"), F.lit("")) != "TOT") & ~F.coalesce(_v("season"), F.lit("")).rlike("yr")
                & (F.coalesce(_v("lg"), F.lit("")) == league))
    is_career = F.coalesce(_v("season"), F.lit("")) == "Career"
    season_end = season_end_of_label(_v("season"))
    t = t.where(is_career) if seasons is None else t.where(season_end.isin(*seasons))
    stats = t.select(
        F.regexp_extract("url", r"/players/[^/]+/([0-9]+)", 1).try_cast("long").alias("player_id"),
        F.when(is_career, F.lit(None)).otherwise(season_end).cast("int").alias("season"),
        _v("season").alias("season_label"), _v("tm").alias("team"), _v("lg").alias("league"),
        _int("gp").alias("games_played"), _int("g").alias("goals"), _int("a").alias("assists"),
        _int("pts").alias("points"), _int("x").alias("plus_minus"), _int("pim").alias("penalty_minutes"),
        _int("ev").alias("goals_even"), _int("pp").alias("goals_power_play"), _int("sh").alias("goals_short_handed"))
    return stats if players is None else players.join(stats, "player_id", "left")


def roster_bios(rows: DataFrame) -> DataFrame:
    """Team roster pages → bios: number, position, height, weight, shoots, experience."""
    t = rows.where(F.col("table_id") == "roster")
    ht = F.split(F.trim(_v("ht")), "-")
    height = F.get(ht, 0).try_cast("double") * 30.48 + F.get(ht, 1).try_cast("double") * 2.54
    exp = F.trim(_v("exp"))
    return t.select(
        "url",
        F.try_element_at(F.col("link_of"), F.lit("player")).alias("player_link"),
        clean_player_name(F.coalesce(F.try_element_at(F.col("link_text_of"), F.lit("player")), _v("player")))
        .alias("player_name"),
        _int("no").alias("jersey"), _v("pos").alias("position"),
        F.round(height, 2).alias("height_cm"), _int("wt").alias("weight"), _v("s_c").alias("shoots"),
        F.when(exp == "R", F.lit(0)).otherwise(exp.try_cast("int")).alias("experience"))


def jersey_history(rows: DataFrame) -> DataFrame:
    """Jersey pages' ``Team (yy, yy)`` lists → one row per player, team and season.

    Two-digit years starting 0, 1 or 2 read as 20yy, others as 19yy.
    """
    t = rows.where(F.col("table_id") == "numbers")
    number = F.regexp_extract("url", r"/([0-9]+)_[^/]*$", 1).try_cast("int")
    teams_cell = F.coalesce(_v("team_s"), F.lit(""))
    groups = F.arrays_zip(F.regexp_extract_all(teams_cell, F.lit(r"([^(),]+)\(([^)]*)\)"), F.lit(1)).alias("team"),
                          F.regexp_extract_all(teams_cell, F.lit(r"([^(),]+)\(([^)]*)\)"), F.lit(2)).alias("years"))
    exploded = t.select(number.alias("number"),
                        F.try_element_at(F.col("link_of"), F.lit("player")).alias("player_link"),
                        F.coalesce(F.try_element_at(F.col("link_text_of"), F.lit("player")), _v("player")).alias("player_name"),
                        F.explode(groups).alias("g"))
    years = exploded.select("number", "player_link", "player_name", F.trim(F.col("g.team")).alias("team"),
                            F.explode(F.split(F.col("g.years"), ",")).alias("yy"))
    yy = F.trim(F.col("yy"))
    season = F.when(F.substring(yy, 1, 1).isin("0", "1", "2"), F.lit(2000)).otherwise(F.lit(1900)) + yy.try_cast("int")
    return years.where(yy.rlike("^[0-9]{2}$")).select(
        "number", "player_link", "player_name", "team", season.cast("int").alias("season")).distinct()


def team_season_index(rows: DataFrame) -> DataFrame:
    """Team-versus-team tables: the n-th row's team with the n-th abbreviation column."""
    t = rows.where(F.col("table_id") == "team_vs_team")
    abbr = F.get(F.col("header"), F.col("row_number") + 1)
    name = F.get(F.col("link_texts"), 1)
    return t.select(url_season(F.col("url")).alias("season"), abbr.alias("team_abbr"),
                    F.coalesce(name, F.get(F.col("cells"), 1)).alias("team_name")) \
        .where(F.col("team_abbr").isNotNull()).dropDuplicates(["season", "team_abbr"])


def _records(rows: DataFrame) -> DataFrame:
    """Rows of expanded standings: page, season, team, wins, losses, overtime losses and points."""
    t = rows.where(F.col("table_id") == "expanded_standings")
    rec = F.split(F.trim(_v("overall")), "-")
    out = t.select(
        "page_id", url_season(F.col("url")).alias("season"),
        F.coalesce(F.try_element_at(F.col("link_text_of"), F.lit("team")), _v("team")).alias("team_name"),
        F.get(rec, 0).try_cast("int").alias("wins"), F.get(rec, 1).try_cast("int").alias("losses"),
        F.get(rec, 2).try_cast("int").alias("otl"))
    return out.withColumn("st_points", (2 * F.col("wins") + F.col("otl")).cast("int"))


def team_records(rows: DataFrame) -> DataFrame:
    """Expanded standings: wins, losses, overtime losses and points, with abbreviations."""
    index = team_season_index(rows)
    return _records(rows).join(index, ["season", "team_name"], "left").select(
        "season", "team_name", "wins", "losses", "otl", "st_points", "team_abbr")


def team_leaders(rows: DataFrame, pages: DataFrame, teams: DataFrame, by: str = "st_points", k: int = 10) -> DataFrame:
    """Each season's top ``k`` teams by ``st_points`` or ``wins``, with team colours.

    If several pages give a team's season, the latest fetched counts.  The
    franchise table is broadcast: it has one row per franchise.
    """
    from pyspark.sql import Window
    values = F.struct("wins", "losses", "otl", "st_points")
    records = (_records(rows).join(pages.select("page_id", "fetched_at"), "page_id").groupBy("season", "team_name")
               .agg(F.max_by(values, F.struct("fetched_at", "page_id")).alias("v")).select("season", "team_name", "v.*"))
    order = Window.partitionBy("season").orderBy(F.desc_nulls_last(by), F.desc_nulls_last("wins"), "team_name")
    top = records.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    colours = ["team_abbr", "team_color1", "team_color2", "team_logo_espn"]
    clubs = teams.groupBy(F.col("full_team_name").alias("team_name")).agg(F.min_by(F.struct(*colours), "team_id").alias("club"))
    return top.join(F.broadcast(clubs), "team_name", "left").select(
        "season", "place", "team_name", "wins", "losses", "otl", "st_points", *[F.col(f"club.{c}").alias(c) for c in colours])


def stat_leaders(stats: DataFrame, teams: DataFrame, by: str = "goals", k: int = 10,
                 name_col: str = "player", team_col: str = "team") -> DataFrame:
    """Top ``k`` rows of a stats table by ``by`` (ties by name), with team colours.

    The franchise table is broadcast (its size is bounded by the number of
    franchises); the rank filter runs as a per-partition top-k.
    """
    from pyspark.sql import Window
    order = Window.orderBy(F.col(by).desc_nulls_last(), F.col(name_col))
    top = stats.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    colours = teams.select(F.col("team_abbr").alias(team_col), "team_color1", "team_color2")
    return top.join(F.broadcast(colours), team_col, "left").orderBy("rank")
