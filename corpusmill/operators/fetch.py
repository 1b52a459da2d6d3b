"""Fetching: URL table -> payload table, with retries and per-host pacing.

A *transport* is any picklable callable ``transport(url, timeout_s)`` that
returns ``(format, bytes)`` (``format`` may be None, the site's payload format
is used then) and raises on any failure (timeout, HTTP error status...).
``sources.http.HttpGet`` is one; callers may pass their own.

Plan: distinct URLs -> site profile by exact host (a join) ->
a fixed number of *lanes* per host (``pmod(xxhash64(URL), lanes)``) ->
``repartition(tasks, host, lane)`` -> ``mapInArrow``. Every (host, lane) is
handled by exactly one task, which spaces its request starts by the site's
delay, so adding executors never adds load on a site. Failures are rows, never
task failures: a URL is tried up to ``max_attempts`` times with jittered
exponential backoff and then gets ``error = 'Failed after retries'``.

Fetching is a side effect in a lazy engine: every action re-runs it. Jobs that
fetch therefore write the result once (see ``plans.fetch``) and read the
written table; run them with speculation off.
"""

from __future__ import annotations

import hashlib
import math
import random
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.functions import text as tx

FAILED = "Failed after retries"

FETCHED = T.StructType([
    T.StructField("URL", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("format", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("host", T.StringType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("last_error", T.StringType()),
])


@dataclass(frozen=True)
class RetryPolicy:
    """Attempts per URL and the wait after a failed attempt ``k`` (from 0):
    ``b * factor**k`` scaled by a random factor in ``1 +- jitter``, with ``b``
    drawn once per URL from ``[backoff_min, backoff_max]``. No wait follows the
    last attempt."""

    max_attempts: int = 3
    backoff_min: float = 1.0
    backoff_max: float = 5.0
    factor: float = 2.0
    jitter: float = 0.1


class SystemClock:
    """Monotonic time for pacing, real sleeps, UTC wall time for timestamps."""

    def now(self) -> float:
        return time.monotonic()

    def sleep(self, seconds: float) -> None:
        if seconds > 0:
            time.sleep(seconds)

    def wall(self) -> datetime:
        return datetime.now(timezone.utc).replace(tzinfo=None)


def url_rng(url: str, salt: str = "") -> random.Random:
    """A random stream fixed by the URL, so a retried task waits the same way."""
    seed = int.from_bytes(hashlib.blake2b((salt + url).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big")
    return random.Random(seed)


def call_with_retries(call: Callable[[], object], policy: RetryPolicy, rng: random.Random, clock,
                      before_attempt: Callable[[], None] | None = None):
    """Run ``call`` until it succeeds or ``policy.max_attempts`` are used.

    Returns ``(result, last_error_or_None, attempts)``.
    """
    base = rng.uniform(policy.backoff_min, policy.backoff_max)
    last = None
    for k in range(max(policy.max_attempts, 1)):
        if before_attempt:
            before_attempt()
        try:
            return call(), None, k + 1
        except Exception as exc:  # any failure is retried
            last = f"{type(exc).__name__}: {exc}"
            if k + 1 < policy.max_attempts:
                wait = base * policy.factor ** k * (1 + rng.uniform(-policy.jitter, policy.jitter))
                clock.sleep(wait)
    return None, last, max(policy.max_attempts, 1)


#: Time slots are longer than a site's delay by this share, the room for a request that starts late.
LATE = 0.05


class _Pacer:
    """Start-to-start spacing of requests per (host, lane) inside one task.

    The lanes of a host run in different tasks that don't know of each other. So time
    itself tells them apart: it is cut into slots of the host's least delay, and each of
    ``n`` lanes only starts requests at its own point of a slot, 1/n after the lane before.
    """

    def __init__(self, clock):
        self.clock = clock
        self.next_start: dict[tuple, float] = {}

    def _now(self) -> float:
        return (self.clock.wall() - datetime(2000, 1, 1)).total_seconds()

    def wait_turn(self, host: str | None, lane: int, lanes: int, least: float, delay: float) -> None:
        """Wait until ``lane`` may start its next request, at least ``delay`` after its last one."""
        slot, now = least * (1 + LATE), self._now()
        start = max(now, self.next_start.get((host, lane), now))
        while True:
            if slot:
                offset = slot * lane / lanes
                start = offset + slot * math.ceil((start - offset) / slot - 1e-6)
            self.clock.sleep(start - now)
            now = self._now()
            if not slot or now - start <= (slot - least) / lanes:
                break
            start = now  # woken too late, which would come too close to the next lane
        self.next_start[host, lane] = now + delay


def _fetch_partition(transport, policy: RetryPolicy, clock_factory, max_batch_bytes: int, max_batch_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clock = clock_factory()
        pacer = _Pacer(clock)
        out: dict[str, list] = {f.name: [] for f in FETCHED.fields}
        size = 0

        def flush():
            nonlocal out, size
            arrays = [
                pa.array(out["URL"], pa.string()), pa.array(out["content"], pa.binary()),
                pa.array(out["format"], pa.string()), pa.array(out["error"], pa.string()),
                pa.array(out["fetched_at"], pa.timestamp("us")), pa.array(out["attempts"], pa.int32()),
                pa.array(out["host"], pa.string()), pa.array(out["lane"], pa.int32()),
                pa.array(out["last_error"], pa.string()),
            ]
            batch = pa.RecordBatch.from_arrays(arrays, names=[f.name for f in FETCHED.fields])
            out = {f.name: [] for f in FETCHED.fields}
            size = 0
            return batch

        for batch in batches:
            for r in batch.to_pylist():
                url = r["URL"]
                rng = url_rng(url, "fetch")
                lo, hi = r.get("delay_min_s") or 0.0, r.get("delay_max_s") or 0.0
                lane, lanes = r.get("lane") or 0, max(r.get("lanes") or 1, 1)
                attempts = int(r.get("max_attempts") or policy.max_attempts)
                p = RetryPolicy(attempts, policy.backoff_min, policy.backoff_max, policy.factor, policy.jitter)
                timeout = float(r.get("timeout_s") or 10.0)
                started: list[datetime] = []

                def before():
                    pacer.wait_turn(r.get("host"), lane, lanes, lo, rng.uniform(lo, hi) if hi > lo else lo)
                    started.append(clock.wall())

                result, err, n = call_with_retries(lambda: transport(url, timeout), p, rng, clock, before)
                if result is None:
                    fmt, body, error = None, None, FAILED
                else:
                    fmt, body = result
                    fmt = fmt or r.get("payload_format")
                    body = bytes(body) if body is not None else None
                    error = None
                out["URL"].append(url)
                out["content"].append(body)
                out["format"].append(fmt)
                out["error"].append(error)
                out["fetched_at"].append(started[-1] if started else clock.wall())
                out["attempts"].append(n)
                out["host"].append(r.get("host"))
                out["lane"].append(r.get("lane"))
                out["last_error"].append(err)
                size += len(body or b"") + len(url)
                if size >= max_batch_bytes or len(out["URL"]) >= max_batch_rows:
                    yield flush()
        if out["URL"]:
            yield flush()

    return run


def plan_requests(urls: DataFrame, sites: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Distinct URLs with their site profile and lane, partitioned by (host, lane)."""
    spark = urls.sparkSession
    u = urls.select("URL").distinct().withColumn("host", tx.url_host("URL"))
    cols = ["host", "payload_format", "delay_min_s", "delay_max_s", "lanes", "max_attempts", "timeout_s"]
    if sites is not None:
        prof = sites.select(*cols)
        u = u.join(prof, on="host", how="left")
    else:
        types = {"payload_format": "string", "delay_min_s": "double", "delay_max_s": "double", "lanes": "int",
                 "max_attempts": "int", "timeout_s": "double"}
        for c, t in types.items():
            u = u.withColumn(c, F.lit(None).cast(t))
    lanes = F.greatest(F.coalesce(F.col("lanes"), F.lit(1)), F.lit(1))
    u = u.withColumn("lane", F.pmod(F.xxhash64("URL"), lanes).cast("int"))
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return u.repartition(tasks, "host", "lane")


def fetch_pages(urls: DataFrame, transport, sites: DataFrame | None = None, policy: RetryPolicy = RetryPolicy(),
                clock_factory=SystemClock, tasks: int | None = None, max_batch_bytes: int = 32 << 20,
                max_batch_rows: int = 256) -> DataFrame:
    """Fetch every distinct URL once (with retries), one payload row per URL."""
    planned = plan_requests(urls, sites, tasks)
    return planned.mapInArrow(_fetch_partition(transport, policy, clock_factory, max_batch_bytes, max_batch_rows),
                              FETCHED)
