"""Layouts, team repair and reject reasons on lines made up for the test."""

from gridiron.operators import parse

from helpers import line_a, line_b, raw_lines


def parsed_rows(spark, values):
    return parse.parse_lines(raw_lines(spark, values)).orderBy("line_no").collect()


def test_layouts_agree(spark):
    a, b = parsed_rows(spark, [
        "20050911_TA@TB,4,0,30,TA,TB,1,10,50,END GAME,7,3,2005",
        "20050911_TA@TB,4,0,30,TA,TB,1,10,50,0,0,END GAME,0,0,0,7,3,2005",
    ])
    assert a["layout"] == "A" and a["width"] == 13 and a["kept"]
    assert b["layout"] == "B" and b["width"] == 18 and b["kept"]
    columns = ["game", "quarter", "gameminutes", "gameseconds", "offense", "defense", "down",
               "yardstogo", "yardline", "playdesc", "offensescore", "defensescore", "year"]
    assert [a[c] for c in columns] == [b[c] for c in columns]
    assert a["hometeam"] == "TB" and a["awayteam"] == "TA" and a["dateplayed"] == "20050911"


def test_repair_teams(spark):
    rows = parsed_rows(spark, [
        "20050911_TA@TB,4,0,30,,TB,1,10,50,END GAME,7,3,2005",
        "20050911_TA@TB,4,0,30,TA,,1,10,50,END GAME,7,3,2005",
        "20050911_TA@TB,4,0,30,,,1,10,50,END GAME,7,3,2005",
        "20050911_TA@TB,4,0,30,TB,,1,10,50,END GAME,7,3,2005",
    ])
    assert [(r["offense"], r["defense"]) for r in rows] == [
        ("TA", "TB"), ("TA", ""), ("TB", ""), ("TB", "")]


def test_reject_reasons(spark):
    rows = parsed_rows(spark, [
        "a,b,c",
        "",
        ",,,,,,,,,,,,",
        "20050911_TA@TB,4,0,30,TA,TB,1,10,50,END GAME",
        "bad,4,0,30,TA,TB,1,10,50,END OF GAME,7,3,2005",
        "game,q,min,sec,off,def,down,togo,line,description,os,ds,year",
        "20050911_TA@TB,4,0,30,TA,TB,1,10,50,L.Legs left end, no gain,7,3,2005",
        "20050911_TA@TB,4,0,30,TA,TB,1,10,50,0,0,END GAME",
        "20050911_TA@TB,4,0,30,TA,TB,1,10,50,0,0,END GAME,0,0",
        "20050911_ta@tb,4,0,30,TA,TB,1,10,50,END GAME,7,3,2005",
        "TBD,4,0,30,TA,TB,1,10,50,END GAME,7,3,2005",
        "20050911_TA@TB,4,0,30,TA,TB,1,10,50,END GAME\tx,7,3,2005",
        "20050911_TA@TB,4,0,30,TA,TB,1,10,50,0\t,0,END GAME,0,0,0,7,3,2010",
    ])
    assert [r["reason"] for r in rows] == [
        "malformed", "malformed", "no_description", "too_short", "notfound", "gamenotfound",
        "bad_width", "too_short", "bad_width", "gamenotfound", "gamenotfound", "bad_width", None]
    assert all(r["kept"] == (r["reason"] is None) for r in rows)


def test_integer_fields(spark):
    rows = parsed_rows(spark, [
        line_a("END GAME", quarter="+4", minutes="-9", seconds="", year="2005\r"),
        line_b("END GAME", quarter="04", minutes="1.5", seconds=" 3", year="2011\r"),
    ])
    a, b = rows
    assert (a["quarter"], a["gameminutes"], a["gameseconds"], a["year"]) == (4, -9, None, None)
    assert (b["quarter"], b["gameminutes"], b["gameseconds"], b["year"]) == (4, None, None, None)


def test_game_key_inside_text(spark):
    row = parsed_rows(spark, [line_a("END GAME", game="x20050911_TA@TB extra")])[0]
    assert (row["dateplayed"], row["awayteam"], row["hometeam"]) == ("20050911", "TA", "TB")
    row = parsed_rows(spark, [line_a("END GAME", game="x_@")])[0]
    assert (row["found"], row["dateplayed"], row["awayteam"], row["hometeam"]) == (True, "", "", "")
