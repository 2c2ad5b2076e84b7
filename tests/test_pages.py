"""Round trips: rows rendered into pages come back out of the extractors; bad
pages are set aside with a reason."""

import datetime

import pytest
from pyspark.sql import functions as F

from cornerman import schemas
from cornerman.operators import crawl, extract as X, ingest
from cornerman.operators.pages import Landed, latest_page_fetches

import pages_html as H
from rows import full_row, profile, result

HOST = H.HOST
EV1, EV2, UP1 = "aaaaaaaaaaaaaaa1", "aaaaaaaaaaaaaaa2", "bbbbbbbbbbbbbbb1"
F1, F2, F3, F4 = "ccccccccccccccc1", "ccccccccccccccc2", "ccccccccccccccc3", "ddddddddddddddd1"
RED, BLUE = ("0123456789012345", "Seán O’Brien-Vale"), ("1234567890e12345", "Zoë &amp; Co")

# 58 made-up statistic cells for one fight; "---" marks an unreadable takedown cell.
CELLS = ["R", "B", "1", "0", "20 of 40", "10 of 30", "50%", "33%", "30 of 50", "15 of 35", "60%", "43%",
         "--- of 3", "0 of 1", "33%", "0%", "0", "1", "R", "B", "1:00", "0:10", "10 of 20", "5 of 15", "50%", "33%",
         "6 of 10", "3 of 8", "60%", "37%", "4 of 10", "2 of 7", "40%", "28%", "15 of 30", "8 of 25", "50%", "32%",
         "3 of 6", "1 of 3", "50%", "33%", "2 of 4", "1 of 2", "50%", "50%", "50%", "50%", "30%", "30%", "20%", "20%",
         "75%", "80%", "15%", "10%", "10%", "10%"]
PROFILE_ITEMS = [("Height:", "5' 11\""), ("Weight:", "155 lbs."), ("Reach:", "--"), ("STANCE:", ""),
                 ("DOB:", "--"), ("SLpM:", "4.44"), ("Str. Acc.:", "37%"), ("SApM:", "0.30"), ("Str. Def:", "39%"),
                 ("", ""), ("TD Avg.:", "3.76"), ("TD Acc.:", "11%"), ("TD Def.:", "76%"), ("Sub. Avg.:", "2.4")]


def pages(spark):
    ts = datetime.datetime(2026, 1, 1)
    rows = [
        (1, f"{HOST}/statistics/events/completed?page=1",
         H.listing([(f"{HOST}/event-details/{EV1}", "Card One"), (f"{HOST}/event-details/{EV2}", "Card Two")])),
        (2, f"{HOST}/statistics/events/upcoming?page=1", H.listing([(f"{HOST}/event-details/{UP1}", "Next")])),
        (3, f"{HOST}/statistics/fighters?char=a&page=1",
         H.listing([(f"{HOST}/fighter-details/{RED[0]}", RED[1]), (f"{HOST}/fighter-details/{RED[0]}", RED[1])])),
        (4, f"{HOST}/event-details/{EV1}", H.event("Card One", "September 06, 2025", "Riverbend,\n Texas",
                                                   [(F1, "win", RED, BLUE), (F2, "draw", BLUE, RED)])),
        (5, f"{HOST}/event-details/{EV2}", None),
        (6, f"{HOST}/event-details/{EV2}", H.event("Card Two", "Sep 13, 2025", "Lisbourne", [(F3, "nc", RED, BLUE)])),
        (7, f"{HOST}/fight-details/{F1}", H.fight(EV1, "Card One", RED, BLUE, "UFC Women's Flyweight Title Bout",
                                                  "KO/TKO", 2, "4:35", "5 Rnd (5-5-5-5-5)", "Abe Castell", CELLS)),
        (8, f"{HOST}/fight-details/{F2}", H.fight(EV1, "Card One", BLUE, RED, "Lightweight Bout", "Decision - Split",
                                                  3, "", "No Time Limit", "Pavel Dorn", CELLS)),
        (9, f"{HOST}/event-details/{UP1}", H.event("Next", "February 08, 2027", "Sakuragawa", [(F4, None, RED, BLUE)])),
        (10, f"{HOST}/fight-details/{F4}", H.fight(UP1, "Next", RED, BLUE, "Heavyweight Bout")),
        (11, f"{HOST}/fighter-details/{RED[0]}", H.profile(RED[1], "", "12-3-0 (1 NC)", PROFILE_ITEMS)),
        (12, f"{HOST}/fighter-details/{BLUE[0]}", H.profile(BLUE[1], "Ace", "1-0-0", PROFILE_ITEMS)[:300]),
    ]
    data = [(pid, url, ts, 200 if html is not None else 503, html) for pid, url, html in rows]
    data.append((13, f"{HOST}/fight-details/{F3}", ts, 429, "<html><body><h1>Too Many Requests</h1></body></html>"))
    return spark.createDataFrame(data, schemas.LANDED_PAGES)


@pytest.fixture()
def landed(spark):
    return Landed(pages(spark))


def test_event_links_and_fighter_links(landed):
    links = crawl.event_links(landed).orderBy("page_id", "pos").collect()
    assert [(r.listing, r.pos, r.event_id) for r in links] == [("completed", 0, EV1), ("completed", 1, EV2),
                                                                ("upcoming", 0, UP1)]
    fl = crawl.fighter_links(landed).collect()
    assert [(r.id, r.url) for r in fl] == [(RED[0], f"{HOST}/fighter-details/{RED[0]}")]


def test_event_headers_and_results(landed):
    heads = {r.event_id: r for r in crawl.event_headers(landed).collect()}
    assert heads[EV1].date == "September 06, 2025" and heads[EV1].location == "Riverbend,\n Texas"
    assert heads[EV2].event_name == "Card Two"
    res = {r.fight_id: r for r in crawl.event_results(landed).collect()}
    assert res[F1].flag == "win" and res[F1].winner == RED[1] and res[F1].winner_id == RED[0]
    assert res[F2].flag == "draw" and res[F2].winner is None
    assert set(res) == {F1, F2, F3}


def test_fight_headers_and_outcomes(landed):
    heads = {r.fight_id: r for r in crawl.fight_headers(landed).collect()}
    assert heads[F1].division == "women's flyweight" and heads[F1].title_fight == 1
    assert heads[F1].b_name == "Zoë & Co" and heads[F1].b_id == "1234567890e12345"
    assert heads[F4].event_id == UP1 and heads[F4].title_fight == 0
    out = {r.fight_id: r for r in crawl.fight_outcomes(landed).collect()}
    assert set(out) == {F1}
    assert (out[F1].method, out[F1].finish_round, out[F1].match_time_sec, out[F1].total_rounds,
            out[F1].referee) == ("KO/TKO", 2, 275, 5, "Abe Castell")


def test_corner_statistics(landed):
    f = {r.fight_id: r for r in landed.fights.collect()}[F1]
    assert (f.r_kd, f.b_kd, f.r_sig_str_landed, f.r_sig_str_atmpted, f.b_sig_str_acc) == (1.0, 0.0, 20.0, 40.0, 33.0)
    assert f.r_td_landed is None and f.r_td_atmpted == 3.0
    assert (f.r_ctrl, f.b_ctrl, f.r_sub_att, f.b_sub_att) == (60, 10, 0.0, 1.0)
    assert (f.r_landed_head_per, f.b_landed_ground_per) == (50.0, 10.0)


def test_profiles(landed):
    p = {r.id: r for r in crawl.fighter_profile_pages(landed).collect()}[RED[0]]
    assert (p.name, p.nick_name, p.wins, p.losses, p.draws) == (RED[1], None, 12, 3, 0)
    assert (p.height, p.weight, p.reach, p.stance, p.dob) == (180.34, 70.31, None, None, None)
    assert (p.splm, p.str_acc, p.sapm, p.str_def, p.td_avg, p.td_acc, p.td_def, p.sub_avg) == \
        (4.44, 37, 0.3, 39, 3.76, 11, 76, 2.4)


def test_rejects(landed):
    rej = {r.page_id: r.reason for r in crawl.reject_bad_pages(landed).collect()}
    assert rej == {5: "fetch_failed", 8: "missing_fight_field", 12: "truncated", 13: "fetch_failed"}


def test_card_links_and_ingest(spark, landed):
    cl = crawl.card_links(landed).collect()
    assert [(r.event_id, r.pos, r.fight_id) for r in cl] == [(UP1, 0, F4)]
    empty = spark.createDataFrame([], schemas.BOUT_RESULTS)
    new = ingest.new_results(landed, empty).collect()
    assert [(r.fight_id, r.winner_id, r.date) for r in new] == [(F1, RED[0], "September 06, 2025")]
    up = ingest.ingest_upcoming(landed, spark.createDataFrame([], schemas.CARD_EVENTS),
                                spark.createDataFrame([], schemas.CARD_BOUTS))
    assert [(r.fight_id, r.event_id, r.division) for r in up.card_bouts.collect()] == [(F4, UP1, "heavyweight")]
    assert [r.event_id for r in up.card_events.collect()] == [UP1]


def test_profiles_to_refresh_depend_on_the_floor(spark, landed):
    stored = spark.createDataFrame([profile("Z")], schemas.FIGHTER_PROFILES)
    known = spark.createDataFrame([], schemas.BOUT_STATS)
    few = ingest.profiles_to_refresh(landed, stored, known, floor=2).collect()
    assert [(r.id, r.url) for r in few] == [(RED[0], f"{HOST}/fighter-details/{RED[0]}")]
    many = ingest.profiles_to_refresh(landed, stored, known, floor=1).collect()
    assert sorted(r.id for r in many) == [RED[0], BLUE[0]]


def test_date_gates(spark, landed):
    stored = spark.createDataFrame([result("old", "A", date="Sep 10, 2025", event_id="old"),
                                    result("odd", "A", date="Zember 99", event_id="odd")], schemas.BOUT_RESULTS)
    assert [tuple(r) for r in ingest.events_after_latest(landed, stored).collect()] == [(EV2, "Card Two", "2025/09/13", "Lisbourne")]
    assert [tuple(r) for r in ingest.late_events(landed, stored).collect()] == [(EV1, "2025/09/06", 4)]
    known = stored.unionByName(spark.createDataFrame([result(F1, "A", event_id=EV1, date=None)], schemas.BOUT_RESULTS))
    assert ingest.late_events(landed, known).count() == 0


def test_unseen_events_and_fights(spark, landed):
    results = spark.createDataFrame([result(F1, "A", event_id=EV1)], schemas.BOUT_RESULTS)
    stats = spark.createDataFrame([full_row(schemas.BOUT_STATS, fight_id=F1)], schemas.BOUT_STATS)
    got = ingest.unseen_landed_events(landed, latest_page_fetches(landed.pages), results, stats).collect()
    assert sorted((r.kind, r.id) for r in got) == [("event", EV2), ("fight", F2), ("fight", F4)]


def test_card_changes(spark, landed):
    def bout(fight_id, event_id=UP1, title=0):
        return full_row(schemas.CARD_BOUTS, event_name="Next", event_id=event_id, fight_id=fight_id, r_name=RED[1], r_id=RED[0],
                        b_name="Zoë & Co", b_id=BLUE[0], division="heavyweight", title_fight=title, seq=1)

    def changes(pages, *stored):
        rows = ingest.card_changes(pages, spark.createDataFrame(list(stored), schemas.CARD_BOUTS)).collect()
        return {(r.event_id, r.fight_id): r.change for r in rows}

    assert changes(landed) == {(UP1, F4): "added"}
    assert changes(landed, bout(F4), bout("gone"), bout("else", event_id=EV2)) == {(UP1, F4): "same", (UP1, "gone"): "dropped"}
    assert changes(landed, bout(F4, title=1)) == {(UP1, F4): "changed"}
    cut = landed.pages.withColumn("html", F.when(F.col("page_id") == 9, F.expr("left(html, length(html) - 20)")).otherwise(F.col("html")))
    assert changes(Landed(cut), bout(F4)) == {}


def test_landed_profiles_replace_stored_ones_whole(spark, landed):
    stored = spark.createDataFrame([profile(RED[0], wins=99, nick_name="Old", seq=10**6), profile("Z", wins=1)],
                                   schemas.FIGHTER_PROFILES)
    got = {r.id: r for r in ingest.merge_profiles(landed, stored).collect()}
    assert (got[RED[0]].wins, got[RED[0]].nick_name) == (12, None) and got["Z"].wins == 1


def test_a_card_row_reads_each_link_once(spark):
    """Repeated reads of one link made event pages several times as slow to parse."""
    page = spark.createDataFrame([(1, "<html></html>")], "page_id long, html string")
    plan = X.parse_events(page, ["page_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("shref") == 1 and plan.count("data-link") == 1
