"""What an incremental fetch still has to ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators import feed
from tremor.operators.ordered import running_aggregate
from tremor.plans.feed import RESPONSES_SQL, TIME_SLICES_SQL, time_slices
from tremor.session import prepare_session
from tremor.sources.tables import feed_responses


def uncovered(wanted: DataFrame, covered: DataFrame) -> DataFrame:
    """The longest spans of wanted time without any covered time: `gap_start`, `gap_end`.

    Both inputs hold `start` and `end`; spans that do not end after their start count as
    none.  Every start opens a span and every end closes one, so two running counts over
    all these instants tell where time is wanted and not covered.  Instants are aggregated
    first and the counts run over ranges of time, so neither many equal spans nor a
    long history lands in one task.
    """

    def instants(spans: DataFrame, is_wanted: int) -> DataFrame:
        edges = F.inline(F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("opened")) for c, n in (("start", 1), ("end", -1))]))
        opened = spans.where(F.col("end") > F.col("start")).select(edges)
        return opened.select(
            "at", (F.col("opened") * is_wanted).alias("wanted"), (F.col("opened") * (1 - is_wanted)).alias("covered")
        )

    at = instants(wanted, 1).unionByName(instants(covered, 0)).groupBy("at").agg(
        F.sum("wanted").alias("wanted"), F.sum("covered").alias("covered")
    )
    at = running_aggregate(at, ["at"], "wanted", "sum", "wanted_after")
    at = running_aggregate(at, ["at"], "covered", "sum", "covered_after")
    after = (F.col("wanted_after") > 0) & (F.col("covered_after") == 0)
    before = (F.col("wanted_after") > F.col("wanted")) & (F.col("covered_after") == F.col("covered"))
    turns = at.where(after != before).select("at", after.cast("int").alias("opens"))
    numbered = running_aggregate(turns, ["at"], "opens", "sum", "gap")
    return numbered.groupBy("gap").agg(F.min("at").alias("gap_start"), F.max("at").alias("gap_end")).drop("gap")


def fetch_gap_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The times that were requested but that no run has fetched yet.

    A response covers its slice only up to the moment of its request, as later events were
    still to come."""
    prepare_session(spark)
    requested = time_slices(spark, data_dir).select(F.col("slice_start").alias("start"), F.col("slice_end").alias("end"))
    fetched = feed.successful(feed.classify_responses(feed_responses(spark, data_dir), "text"))
    end = F.least("slice_end", "requested_at").alias("end")
    return uncovered(requested, fetched.select(F.col("slice_start").alias("start"), end))


# Cuts time at every bound, looks at each piece alone and joins those that touch.
FETCH_GAP_PLAN_SQL = f"""{RESPONSES_SQL.rstrip().rstrip(",")},
wanted AS (SELECT DISTINCT slice_start AS a, slice_end AS b FROM ({TIME_SLICES_SQL})),
fetched AS (SELECT DISTINCT slice_start AS a, least(slice_end, requested_at) AS b FROM resp
  WHERE reason IS NULL AND least(slice_end, requested_at) > slice_start),
bound AS (SELECT a AS t FROM wanted UNION SELECT b FROM wanted UNION SELECT a FROM fetched UNION SELECT b FROM fetched),
piece AS (SELECT t AS a, lead(t) OVER (ORDER BY t) AS b FROM bound),
open AS (SELECT a, b FROM piece p WHERE b IS NOT NULL
  AND EXISTS (SELECT 1 FROM wanted w WHERE w.a <= p.a AND w.b >= p.b)
  AND NOT EXISTS (SELECT 1 FROM fetched f WHERE f.a <= p.a AND f.b >= p.b)),
marked AS (SELECT *, CASE WHEN lag(b) OVER (ORDER BY a) = a THEN 0 ELSE 1 END AS first FROM open),
numbered AS (SELECT *, sum(first) OVER (ORDER BY a) AS gap FROM marked)
SELECT min(a) AS gap_start, max(b) AS gap_end FROM numbered GROUP BY gap"""
