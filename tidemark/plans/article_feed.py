"""The article feed: one run from the article master to the marketplace article record.

A run finds the marketplace articles changed since the last logged article run, builds
their 36-column record and writes it as that run's output, then appends the article
run log (the commit marker). Price or other characteristic changes alone do not select
an article.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession

from tidemark.operators.articles import article_record, changed_articles, master_lookups
from tidemark.operators.runlog import watermark
from tidemark.plans.change_feed import DEFAULT_RUN_TS
from tidemark.sources.state import FeedState, materialise, new_state_root
from tidemark.sources.tables import Tables


def article_feed_record(t: Tables, since, until=DEFAULT_RUN_TS, workdir: str | None = None) -> DataFrame:
    """The lazy record of all articles changed in ``(since, until]``.

    Each lookup starts from the changed articles, so these are written once under ``workdir`` (by
    default a fresh folder under the shared folder). Otherwise every task would find them anew for
    each lookup, all at the same time.
    """
    workdir = workdir or new_state_root(t.spark, "article_feed_work")
    changed = changed_articles(t.articles, t.article_chars, since, until)
    changed = materialise(t.spark, changed, os.path.join(workdir, "changed"))
    lookups = master_lookups(t.article_codes, t.style_texts, t.article_details)
    return article_record(changed, t.articles, t.article_chars, t.char_texts, lookups)


def run(spark: SparkSession, t: Tables, state: FeedState, run_ts=DEFAULT_RUN_TS,
        initial_since=None) -> dict[str, DataFrame]:
    """Execute one article run: write the record, then the run-log row. The run's work folder is
    deleted at the end.

    The lower bound is the runtime of the last logged article run, or ``initial_since``
    before the first one (null: no lower bound).
    """
    last_id, since = watermark(state.run_log())
    since = since if since is not None else initial_since
    run_id = (last_id or 0) + 1
    workdir = state.new_work(run_id)
    counted = Observation("articles")
    record = state.write("article_record", run_id, article_feed_record(t, since, run_ts, workdir), observe=counted)
    run_log = state.commit(run_id, run_ts, counted.get["rows"])
    state.drop_work(workdir)
    return {"record": record, "run_log": run_log}
