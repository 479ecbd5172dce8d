"""Fibre-content text chain and multi-run replay on small made-up rows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.fixtures import RUN_TS, base_rows, tables
from tidemark import schemas
from tidemark.operators.derived import fibre_texts
from tidemark.plans import change_feed as CF
from tidemark.plans.replay import replay
from tidemark.sources.state import FeedState

D = dt.datetime


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.INPUTS[name])


def test_fibre_text_is_newest_english_text(spark):
    key_a, key_b, key_c = "A" * 20, "B" * 20, "C" * 20
    bodies = frame(spark, "text_bodies", [(key_a, "Z_INT_FB_P", "cotton " * 300), (key_b, "Z_INT_FB_P", "wool"),
                                          (key_c, "Z_INT_FB_P", "silk"), (key_a, "OTHER", "care label")])
    languages = frame(spark, "text_languages", [(key_a + "tail", "Z_INT_LANG", "EN"),
                                                (key_b + "more", "Z_INT_LANG", "EN"),
                                                (key_c, "Z_INT_LANG", "DE")])
    values = frame(spark, "text_values", [(key_a, "VA"), (key_b, "VB"), (key_c, "VC")])
    headers = frame(spark, "text_headers", [("VA", "RA"), ("VB", "RB"), ("VC", "RC")])
    roots = frame(spark, "text_articles", [("RA", "M1", D(2020, 1, 1)), ("RB", "M1", D(2021, 1, 1)),
                                           ("RC", "M1", D(2022, 1, 1)), ("RA", "M2", D(2020, 1, 1))])
    resolved = spark.createDataFrame([(1, 0, "PC1", "M1"), (1, 1, "PC2", "M2"), (2, 0, "PC3", "M3")],
                                     "magtemplates_id long, row_id long, choice string, article string")
    got = {r.article: r.text for r in fibre_texts(resolved, bodies, languages, values, headers, roots).collect()}
    assert got["M1"] == "wool"                      # newer English text; German one ignored
    assert len(got["M2"]) > 1000 and got["M2"].startswith("cotton ")
    assert "M3" not in got


def test_replay_equals_consecutive_runs(spark):
    rows = base_rows()
    rows["cells"] = rows["cells"] + [(10, 0, 6, "G2", D(2020, 1, 1), D(2020, 1, 25))]
    t = tables(spark, rows)
    times = [RUN_TS, RUN_TS + dt.timedelta(days=10)]
    replayed = replay(spark, t, times, FeedState(spark, tempfile.mkdtemp(), CF.seed_state(t)))
    state = FeedState(spark, tempfile.mkdtemp(), CF.seed_state(t))
    singles = [CF.run(spark, t, state, ts)["staged"].withColumn("run_ts", F.lit(ts).cast("timestamp_ntz"))
               for ts in times]
    def key(df):
        return sorted(map(repr, df.collect()))

    assert key(replayed) == key(singles[0].unionByName(singles[1]))
    second = replayed.filter(F.col("run_ts") == times[1])
    assert second.filter(F.col("sf_fieldname") == "Generic_Number__c").first().fieldvalue == "G2"
