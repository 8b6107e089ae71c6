"""The lenient time parse against Python's calendar on many generated texts."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from phonelog.functions.times import lenient_seconds, lenient_time

PATTERN = re.compile(
    r" *([0-9]{1,4})- *([0-9]{1,4})- *([0-9]{1,4}) +([0-9]{1,4}): *([0-9]{1,4}): *([0-9]{1,4})(?![0-9])"
)
EPOCH_ORDINAL = dt.date(1970, 1, 1).toordinal()


def expected_seconds(text: str):
    """Seconds from the epoch by Python's proleptic calendar, or None when it does not parse."""
    m = PATTERN.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    year = y + (mo - 1) // 12
    month = (mo - 1) % 12 + 1
    if not 1 <= year <= 9999:
        return "out of range"
    days = dt.date(year, month, 1).toordinal() - EPOCH_ORDINAL + d - 1
    return days * 86400 + h * 3600 + mi * 60 + s


def generated_texts(n: int = 3000) -> list[str]:
    rng = random.Random(7)

    def num(lo, hi):
        width = rng.choice([0, 0, 0, 2, 4])
        value = rng.randint(lo, hi)
        return str(value).zfill(width) if width else str(value)

    def sp(max_n=2):
        return " " * rng.randint(0, max_n)

    texts = []
    for _ in range(n):
        text = (
            f"{sp()}{num(1, 9999)}-{sp()}{num(0, 40)}-{sp()}{num(0, 70)}{' ' * rng.randint(1, 3)}"
            f"{num(0, 99)}:{sp()}{num(0, 99)}:{sp()}{num(0, 9999)}"
        )
        tail = rng.choice(["", ".0", ".123", "x", "5", " rest", "\tmore"])
        broken = rng.random()
        if broken < 0.05:
            text = text.replace(" ", "T", 1)
        elif broken < 0.1:
            text = text.split(" ")[0]
        texts.append(text + tail)
    return texts


def test_lenient_parse_matches_the_calendar(spark):
    texts = generated_texts()
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {
        r.text: (r.seconds, r.ts)
        for r in df.select(
            "text",
            lenient_seconds(F.col("text")).alias("seconds"),
            lenient_time(F.col("text")).cast("string").alias("ts"),
        ).collect()
    }
    checked = 0
    for text in texts:
        want = expected_seconds(text)
        seconds, ts = got[text]
        if want == "out of range":
            continue
        assert seconds == want, text
        if want is not None:
            expected_ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=want)
            assert ts == expected_ts.isoformat(sep=" "), text
            checked += 1
        else:
            assert ts is None, text
    assert checked > 2000
