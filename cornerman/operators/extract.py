"""Field extraction from landed statistics pages, one narrow projection per page kind.

Each parser maps a DataFrame with an `html` column to typed columns using
built-in regular expression and array functions, so parsing runs map-side with
no shuffle and no Python. Elements are found by tag and class; a one-word class
matches any element that carries it, a multi-word class must equal the whole
attribute. Parsing is two projections: the first cuts each page into the arrays
of elements it needs (each regular expression runs once per page), the second
reads fields out of those arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cornerman import schemas
from cornerman.functions.numbers import clock_seconds, control_seconds, r2, to_double, to_int
from cornerman.functions.text import (
    all_inner, attr_value, blank_to_null, class_exact, class_token, clean_text, first_inner, html_text, last16, opening_tag,
    strip, until,
)

LISTING_LINK = class_exact("b-link b-link_style_black")
CARD_ROW = class_exact("b-fight-details__table-row b-fight-details__table-row__hover js-fight-details-click")
WINNER_CELL = class_exact("b-fight-details__table-col l-page_align_left")
PROFILE_ITEM = class_exact("b-list__box-list-item b-list__box-list-item_type_block")
TEXT_ITEM = class_token("b-fight-details__text-item")

# Cell positions of the red corner's statistics among the fight page's 58 table
# cells; the blue corner's value is the next cell.
SINGLE_CELLS = {"kd": 2, "sub_att": 16, "ctrl": 20}
ATTEMPT_CELLS = {"sig_str": 4, "total_str": 8, "td": 12, "head": 22, "body": 26, "leg": 30,
                 "dist": 34, "clinch": 38, "ground": 42}
SHARE_CELLS = {"head": 46, "body": 48, "leg": 50, "dist": 52, "clinch": 54, "ground": 56}

# Profile items by position, with the label each one carries.
PROFILE_ITEMS = {
    "height": (0, "Height:"), "weight": (1, "Weight:"), "reach": (2, "Reach:"), "stance": (3, "STANCE:"),
    "dob": (4, "DOB:"), "splm": (5, "SLpM:"), "str_acc": (6, "Str. Acc.:"), "sapm": (7, "SApM:"),
    "str_def": (8, "Str. Def:"), "td_avg": (10, "TD Avg.:"), "td_acc": (11, "TD Acc.:"),
    "td_def": (12, "TD Def.:"), "sub_avg": (13, "Sub. Avg.:"),
}

CM_PER_INCH = 2.54
KG_PER_POUND = 0.45359237


def anchor_pattern(attr_pattern: str) -> str:
    """Whole anchor (group 0), its attributes (group 1) and inner HTML (group 2)."""
    return opening_tag("a", attr_pattern) + r"([^>]*)>(" + until(r"/a\s*>") + r")</a\s*>"


def _escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in s)


def without_label(text: Column, label: str, case_insensitive: bool = False) -> Column:
    flags = "(?i)" if case_insensitive else ""
    return strip(F.regexp_replace(text, F.lit(flags + _escape(label)), F.lit("")))


def href(attrs: Column) -> Column:
    return strip(attr_value(attrs, "href"))


def _two_step(df: DataFrame, keep: list[str], parts: dict[str, Column], fields) -> DataFrame:
    staged = df.select(*keep, *[v.alias(k) for k, v in parts.items()])
    out = fields() if callable(fields) else fields
    return staged.select(*keep, *[v.alias(k) for k, v in out.items()])


# ---------------------------------------------------------------- listings

def listing_links(html: Column) -> Column:
    """hrefs of listing-class anchors in document order."""
    return F.transform(F.regexp_extract_all(html, F.lit(anchor_pattern(LISTING_LINK)), 1), href)


def parse_listings(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*keep, listing_links(F.col("html")).alias("links"))


# ---------------------------------------------------------------- event pages

def event_parts(html: Column, ns: str = "") -> dict[str, Column]:
    """First projection for event pages: the elements the fields are read from."""
    row_pattern = opening_tag("tr", CARD_ROW) + "[^>]*>" + until(r"/tr\s*>") + r"</tr\s*>"
    link = anchor_pattern(LISTING_LINK)

    def row_parts(row: Column) -> Column:
        cell = first_inner(row, "td", WINNER_CELL)
        return F.struct(
            strip(F.regexp_extract(row, r'^<tr\b[^>]*?\sdata-link\s*=\s*"([^">]*)"[^>]*>', 1)).alias("link"),
            first_inner(row, "i", class_token("b-flag__text")).alias("flag"),
            F.regexp_extract_all(F.regexp_extract(cell, link, 0), F.lit(link), 2).alias("name"),
            strip(F.regexp_extract(F.regexp_extract(cell, link, 1), r'\shref\s*=\s*"([^"]*)"', 1)).alias("id_link"),
        )

    return {
        f"{ns}_name": first_inner(html, "span", class_token("b-content__title-highlight")),
        f"{ns}_items": all_inner(html, "li", class_token("b-list__box-list-item")),
        f"{ns}_rows": F.transform(F.regexp_extract_all(html, F.lit(row_pattern), 0), row_parts),
    }


def _event_row_fields(r: Column) -> Column:
    # Rows have no shared subexpressions, so each field reads its own part once.
    return F.struct(
        blank_to_null(r["link"]).alias("fight_url"),
        clean_text(r["flag"]).alias("flag"),
        clean_text(F.get(r["name"], 0)).alias("first_name"),
        last16(r["id_link"]).alias("first_id"),
    )


def event_fields(ns: str = "") -> dict[str, Column]:
    """Second projection for event pages, over the columns of `event_parts`."""
    items = F.col(f"{ns}_items")
    return {
        "event_name": blank_to_null(clean_text(F.col(f"{ns}_name"))),
        "date": F.when(F.size(items) > 0, without_label(html_text(F.get(items, 0)), "Date:")),
        "location": F.when(F.size(items) > 1, without_label(html_text(F.get(items, 1)), "Location:")),
        "card": F.transform(F.col(f"{ns}_rows"), _event_row_fields),
    }


def parse_events(df: DataFrame, keep: list[str]) -> DataFrame:
    """Event name, date, location and the card rows of event pages."""
    return _two_step(df, keep, event_parts(F.col("html")), event_fields)


# ---------------------------------------------------------------- fight pages

PERSON = anchor_pattern(class_token("b-fight-details__person-link"))
EVENT_LINK = anchor_pattern(class_token("b-link"))


def fight_parts(html: Column, ns: str = "", stats: bool = True) -> dict[str, Column]:
    """First projection for fight pages."""
    person = anchor_pattern(class_token("b-fight-details__person-link"))
    para = first_inner(html, "p", class_token("b-fight-details__text"))
    item_pattern = opening_tag("i", TEXT_ITEM) + "[^>]*>(" + until(r"i\b[^>]*?" + TEXT_ITEM) + ")"
    parts = {
        f"{ns}_event": F.regexp_extract(html, EVENT_LINK, 0),
        f"{ns}_people": F.regexp_extract_all(html, F.lit(person), 0),
        f"{ns}_title": first_inner(html, "i", class_token("b-fight-details__fight-title")),
        f"{ns}_method": first_inner(html, "i", r'\sstyle\s*=\s*"font-style: normal"'),
        f"{ns}_items": F.transform(F.regexp_extract_all(para, F.lit(item_pattern), 1), lambda x: strip(html_text(x))),
    }
    if stats:
        parts[f"{ns}_cells"] = F.transform(all_inner(html, "p", class_token("b-fight-details__table-text")), clean_text)
    return parts


def fight_fields(ns: str = "", stats: bool = True) -> dict[str, Column]:
    """Second projection for fight pages, over the columns of `fight_parts`."""
    person = PERSON
    event = F.nullif(F.col(f"{ns}_event"), F.lit(""))
    people = F.col(f"{ns}_people")

    def person_name(i: int) -> Column:
        return clean_text(F.regexp_extract(F.get(people, i), person, 2))

    def person_id(i: int) -> Column:
        return last16(href(F.regexp_extract(F.get(people, i), person, 1)))

    title = F.lower(clean_text(F.col(f"{ns}_title")))
    division = title
    for word in ("ufc", "title", "bout"):
        division = F.replace(division, F.lit(word), F.lit(""))

    def labelled(label: str) -> Column:
        hit = F.get(F.filter(f"{ns}_items", lambda x: F.lower(x).startswith(label.lower())), 0)
        return without_label(hit, label, case_insensitive=True)

    fmt = labelled("Time format:")
    out = {
        "event_name": clean_text(F.regexp_extract(event, EVENT_LINK, 2)),
        "event_id": last16(href(F.regexp_extract(event, EVENT_LINK, 1))),
        "r_name": person_name(0), "r_id": person_id(0),
        "b_name": person_name(1), "b_id": person_id(1),
        "division": strip(division),
        "title_fight": title.contains("title").cast("int"),
        "method": blank_to_null(clean_text(F.col(f"{ns}_method"))),
        "finish_round": labelled("Round:").try_cast("int"),
        "match_time_sec": clock_seconds(labelled("Time:")),
        "total_rounds": F.when(F.lower(fmt) == "no time limit", F.lit(None).cast("int"))
                         .otherwise(F.substring(fmt, 1, 1).try_cast("int")),
        "referee": blank_to_null(labelled("Referee:")),
    }
    if stats:
        out.update(corner_stats(F.col(f"{ns}_cells")))
    return out


def parse_fights(df: DataFrame, keep: list[str], stats: bool = True) -> DataFrame:
    """Header, outcome and (optionally) the 72 corner statistics of fight pages."""
    return _two_step(df, keep, fight_parts(F.col("html"), "", stats), lambda: fight_fields("", stats))


def corner_stats(cells: Column) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for side, shift in (("r", 0), ("b", 1)):
        vals: dict[str, Column] = {}
        vals["kd"] = to_double(F.get(cells, SINGLE_CELLS["kd"] + shift))
        vals["sub_att"] = to_double(F.get(cells, SINGLE_CELLS["sub_att"] + shift))
        vals["ctrl"] = control_seconds(F.get(cells, SINGLE_CELLS["ctrl"] + shift))
        for fam, pos in ATTEMPT_CELLS.items():
            parts = F.split(F.get(cells, pos + shift), " of ")
            vals[f"{fam}_landed"] = to_double(F.get(parts, 0))
            vals[f"{fam}_atmpted"] = to_double(F.get(parts, 1))
            vals[f"{fam}_acc"] = to_double(F.get(cells, pos + 2 + shift))
        for fam, pos in SHARE_CELLS.items():
            vals[f"landed_{fam}_per"] = to_double(F.get(cells, pos + shift))
        for name, typ in schemas.CORNER_FIELDS:
            out[f"{side}_{name}"] = vals[name].cast(typ)
    return out


# ---------------------------------------------------------------- profile pages

def profile_parts(html: Column, ns: str = "") -> dict[str, Column]:
    """First projection for profile pages."""
    return {
        f"{ns}_name": first_inner(html, "span", class_token("b-content__title-highlight")),
        f"{ns}_nick": first_inner(html, "p", class_token("b-content__Nickname")),
        f"{ns}_record": first_inner(html, "span", class_token("b-content__title-record")),
        f"{ns}_items": F.transform(all_inner(html, "li", PROFILE_ITEM), html_text),
    }


def profile_fields(ns: str = "") -> dict[str, Column]:
    """Second projection for profile pages, over the columns of `profile_parts`."""
    record = F.split(without_label(clean_text(F.col(f"{ns}_record")), "Record:"), "-")

    def rec(i: int) -> Column:
        return F.get(F.split(strip(F.get(record, i)), r"\s+"), 0).try_cast("int")

    def item(name: str) -> Column:
        pos, label = PROFILE_ITEMS[name]
        return without_label(F.get(F.col(f"{ns}_items"), pos), label)

    h = F.split(strip(F.replace(F.replace(item("height"), F.lit("'"), F.lit("")), F.lit('"'), F.lit(""))), r"\s+")
    feet, inches = F.get(h, 0).try_cast("int"), F.get(h, 1).try_cast("int")
    weight = F.replace(item("weight"), F.lit(" lbs"), F.lit("")).try_cast("double")
    reach = F.replace(item("reach"), F.lit('"'), F.lit("")).try_cast("int")
    return {
        "name": blank_to_null(clean_text(F.col(f"{ns}_name"))),
        "nick_name": blank_to_null(clean_text(F.col(f"{ns}_nick"))),
        "wins": rec(0), "losses": rec(1), "draws": rec(2),
        "height": r2((feet * 12 + inches) * F.lit(CM_PER_INCH)),
        "weight": r2(weight * F.lit(KG_PER_POUND)),
        "reach": r2(reach * F.lit(CM_PER_INCH)),
        "stance": blank_to_null(item("stance")),
        "dob": F.nullif(item("dob"), F.lit("--")),
        "splm": item("splm").try_cast("double"),
        "str_acc": to_int(item("str_acc")),
        "sapm": item("sapm").try_cast("double"),
        "str_def": to_int(item("str_def")),
        "td_avg": item("td_avg").try_cast("double"),
        "td_acc": to_int(item("td_acc")),
        "td_def": to_int(item("td_def")),
        "sub_avg": item("sub_avg").try_cast("double"),
    }


def parse_profiles(df: DataFrame, keep: list[str]) -> DataFrame:
    """Name, nickname, record, body measures and career rates of profile pages."""
    return _two_step(df, keep, profile_parts(F.col("html")), profile_fields)
