"""Fetching busy times: a slice that the service refuses for its size is asked for in shorter ones."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.functions.features import flat_columns, parse_feature
from tremor.operators import feed
from tremor.sources import http
from tremor.sources.tables import RESPONSES_SCHEMA

# How the service says that a request matches too many events.  A request that it
# refuses for another reason is not made shorter, as that would not help.
REFUSED = 400
TOO_MANY = "exceeds search limit"
_MILLISECOND = 1_000
_MOST_PARTS = 10_000  # that one refused slice is cut into at once
_FINEST = 16  # least number of parts after some rounds

_REQUEST = ["run_id", "slice_id", "slice_start", "slice_end"]


def shorter(refused: DataFrame, least: int = 2) -> DataFrame:
    """Shorter slices in place of each refused one (with its answer's `body`), without a common instant.

    The service tells how many events it found and how many it sends at once.  A slice is
    cut into twice as many parts as that takes, and into `least` at least.  Event times are
    whole milliseconds, so each part starts one after the end of the part before."""
    told = lambda group: F.regexp_extract("body", rf"(\d{{1,15}}) matching events {TOO_MANY} of (\d{{1,15}})", group)
    found, limit = [F.coalesce(told(g).try_cast("double"), F.lit(1.0)) for g in (1, 2)]
    first, last = [F.floor(F.unix_micros(c) / _MILLISECOND) for c in ("slice_start", "slice_end")]
    wanted = F.greatest(F.ceil(2 * found / F.greatest(limit, F.lit(1.0))), F.lit(least))
    cut = refused.select(
        *_REQUEST, first.alias("first"), (last - first + 1).alias("length"),
        F.least(wanted, F.lit(_MOST_PARTS), last - first + 1).alias("parts"),
    )
    cut = cut.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    at = lambda part: (F.col("first") + F.floor(F.col("length") * part / F.col("parts"))) * _MILLISECOND
    start = F.when(F.col("part") == 0, F.unix_micros("slice_start")).otherwise(at(F.col("part")))
    end = F.when(F.col("part") == F.col("parts") - 1, F.unix_micros("slice_end"))
    end = end.otherwise(F.greatest(at(F.col("part") + 1) - _MILLISECOND, start))
    return cut.select("run_id", "slice_id", F.timestamp_micros(start).alias("slice_start"), F.timestamp_micros(end).alias("slice_end"))


@dataclass
class BusyFetch:
    """All that a fetch stored: every request with its answer, and the requests that stay
    refused because no shorter one is possible."""

    responses: DataFrame
    refused: DataFrame


def fetch_until_it_fits(
    slices: DataFrame, run_dir: str, ask: Callable[[DataFrame], DataFrame] = lambda requests: requests, **fetching
) -> BusyFetch:
    """Fetch `slices` (run_id, slice_id, slice_start, slice_end), and those that the service
    refuses in ever shorter pieces, down to a single millisecond.

    Each round sends all open requests in parallel and stores their answers once.  Slices
    that stay refused are crowded at some instant, so later rounds cut them finer: one of
    thirty days takes at most 11 rounds.  `ask` may add columns to
    the requests for the fetcher to see; `fetching` goes to `http.fetch_slices`."""
    spark = slices.sparkSession
    open_, number = slices.select(*_REQUEST), 0
    refused_schema = open_.schema
    while True:
        requests = ask(feed.slice_requests(open_, _REQUEST))
        attempts = http.fetch_slices(requests, **fetching).withColumn("request_id", F.xxhash64(*_REQUEST, "attempt"))
        path = f"{run_dir}/responses/round={number}"
        attempts.select(*RESPONSES_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(path)
        answers = spark.read.schema(RESPONSES_SCHEMA).parquet(path)
        refused = answers.where((F.col("status_code") == REFUSED) & F.contains("body", F.lit(TOO_MANY))).select(*_REQUEST, "body")
        longer = F.unix_micros("slice_end") - F.unix_micros("slice_start") >= _MILLISECOND
        refused.where(~longer).drop("body").write.mode("errorifexists").parquet(f"{run_dir}/refused/round={number}")
        open_, number = shorter(refused.where(longer), min(2 ** (number + 1), _FINEST)), number + 1
        if open_.isEmpty():
            stored = lambda name, schema: spark.read.schema(schema).parquet(f"{run_dir}/{name}/*")
            return BusyFetch(stored("responses", RESPONSES_SCHEMA), stored("refused", refused_schema))


def delivered_events(responses: DataFrame) -> DataFrame:
    """The flat row of every event in the good responses.  Slices share their bounds, so an
    event on one comes twice, in equal rows, of which one stays."""
    ok = feed.successful(feed.classify_responses(responses, "text"))
    features = feed.explode_features(ok, ["request_id"])
    return features.select(parse_feature(F.col("feature")).alias("f")).select(*flat_columns(F.col("f"))).distinct()
