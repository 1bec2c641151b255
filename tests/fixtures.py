"""A small hand-made set of feeds (all rows invented) with the odd cases the job must handle."""

from __future__ import annotations

import datetime as dt

from mensa.sources.schemas import CARD_ACCOUNTS, CARD_MERCHANTS, CARD_TRADES, WEATHER_SAMPLES

R = dt.datetime(2031, 10, 1, 0, 0, 0)


def at(days: float) -> dt.datetime:
    return R + dt.timedelta(days=days)


ACCOUNTS = [
    ("0001", "S1", "男", 2012, 2030, "本科", 1),
    ("0002", "S2", "女", 2008, 2029, "硕士", 2),
    ("0003", "S3", "男", 2004, 2028, "博士", 3),
    ("0003", "S3", "女", 2010, 2027, "本科", 4),   # corrects line 3: study year 5, cohort W
    ("0004", "S4", "男", 2011, 2031, "本科", 5),
    ("0004", "S4", "男", 2011, 2031, "本科", 5),   # verbatim repeat
    ("0005", "S5", "女", 2011, 2031, "本科", 6),
    ("0005", "S5", "未知", 2011, 2031, "本科", 7),  # latest line undecodable: account left out
    ("0006", None, "男", None, 2031, "本科", 8),    # missing birth year: left out
]

MERCHANTS = [
    ("1", "POS-A", "m1", "Noodles", None, "2020-01-01", 1, 1),
    ("1", "POS-A", "m2", "noodles", None, "20200101", 1, 2),    # differs only in case: another stall
    ("2", "POS-B", "m3", "Grill, Bar", None, "", 2, 3),         # comma in the name
    ("2", "POS-B", "m3", "closed", None, None, 0, 4),            # a later closed line never hides it
    ("3", "POS-C", "m4", "Showers", "Block 2", None, 9, 5),      # not dining
    ("1", "POS-A", "m5", "Noodles", None, None, 2, 6),           # same name, other venue
    ("1", "POS-A", "m6", "Café", None, None, 3, 7),
    ("1", "POS-A", "m6", "Crêpes", None, None, 3, 8),            # moved to another stall later
]


def t(acc, mer, sys, ts, cents, recv):
    return (acc, mer, sys, ts, cents, recv)


TRADES = [
    t("0001", "m1", "1", "2031-10-01 07:09:59", "350", at(0.3)),
    t("0001", "m1", "9", "2031-10-01 07:09:59", "350.0", at(1.5)),  # resend, other syscode and text
    t("0001", "m1", "1", "2031-10-01 07:09:59", "350", at(0.3)),    # verbatim copy
    t("0001", "m2", "1", "2031-10-01 07:30:00", "800", at(0.32)),
    t("0001", "m3", "2", "2031-10-01 23:50:00", "1200", at(1.0)),
    t("0001", "m3", "2", "2031-10-02 00:10:00", "-300", at(1.01)),  # refund, across midnight
    t("0001", "m6", "1", "2031-10-04 12:00:00", "0", at(3.6)),       # Saturday, zero amount
    t("0001", "m5", "1", "2031-10-04 12:00:00", "500", at(3.6)),     # same second, other terminal
    t("0002", "m3", "2", "2031-10-01 12:00:00", "1000", at(0.6)),
    t("0002", "m1", "2", "2031-10-03 00:00:00", "900", at(2.1)),      # date without weather
    t("0003", "m2", "1", "2031-10-02 12:00:00", "600", at(1.6)),
    t("0003", "m1", "1", "2031-10-02 12:00:00", "250", at(1.6)),
    t("0004", "m2", "1", "2031-10-02 08:00:00", "400", at(4.5)),      # arrives days late
    t("0009", "m1", "1", "2031-10-01 08:00:00", "100", at(0.4)),      # unknown account
    t("0005", "m1", "1", "2031-10-01 08:00:00", "100", at(0.4)),      # undecodable account
    t("0001", "m4", "3", "2031-10-01 21:00:00", "100", at(0.9)),      # not dining
    t("0001", "x9", "3", "2031-10-01 21:00:00", "100", at(0.9)),      # unknown terminal
    t("0001", "m1", "1", "2031-13-01 08:00:00", "100", at(0.4)),      # bad timestamp
    t("0001", "m1", "1", "2031-10-01 08:00:00", "abc", at(0.4)),      # bad amount
    t("0001", "m1", "1", None, None, at(0.4)),                        # short line
    t(None, "m1", "1", "2031-10-01 08:00:00", "100", at(0.4)),        # no account
]

WEATHER = [
    ("203110010000", "ST-07", 18.0, 0.4, 60.0, 2.0),
    ("203110010010", "ST-07", 24.9, 0.6, 61.0, 3.5),
    ("203110010010", "ST-07", 24.9, 0.6, 61.0, 3.5),    # repeated sample counts once
    ("203110010010", "st-07 ", 24.9, 0.6, 61.0, 3.5),   # other station text: another sample
    ("203110010020", "ST-07", 40.0, None, 62.0, 9.0),   # incomplete: skipped whole
    ("203110020000", "ST-07", 31.0, 5.1, 70.0, 1.0),
    ("203110040000", "ST-07", -2.0, 0.0, 80.0, 4.0),
    ("203113010000", "ST-07", 10.0, 0.0, 80.0, 4.0),    # not a real date
]


def frames(spark):
    return (
        spark.createDataFrame(TRADES, CARD_TRADES),
        spark.createDataFrame(ACCOUNTS, CARD_ACCOUNTS),
        spark.createDataFrame(MERCHANTS, CARD_MERCHANTS),
        spark.createDataFrame(WEATHER, WEATHER_SAMPLES),
    )
