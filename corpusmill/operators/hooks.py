"""User hooks applied to tables: link functions, extractors, pair extractors.

Users extend the pipeline with plain Python callables instead of subclasses.
Each hook runs inside ``mapInArrow`` over Arrow batches; a hook failure costs
only the row it was called on, never the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.operators.fetch import RetryPolicy, SystemClock, call_with_retries, url_rng

EXPANDED = T.StructType([
    T.StructField("URL", T.StringType()),
    T.StructField("follow", T.ArrayType(T.StringType())),
    T.StructField("emit", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])


def expand_links(frontier: DataFrame, link_fn: Callable[[str], tuple[list, list]],
                 policy: RetryPolicy = RetryPolicy(), clock_factory=SystemClock) -> DataFrame:
    """Apply ``link_fn(url) -> (follow, emit)`` to each distinct frontier URL with
    retries; a URL whose attempts all fail gets null lists and an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clock = clock_factory()
        for batch in batches:
            rows = {"URL": [], "follow": [], "emit": [], "error": [], "attempts": []}
            for url in batch.column(0).to_pylist():
                def links():
                    follow, emit = link_fn(url)
                    return [str(u) for u in follow], [str(u) for u in emit]

                res, err, n = call_with_retries(links, policy, url_rng(url, "links"), clock)
                follow, emit = res if res is not None else (None, None)
                rows["URL"].append(url)
                rows["follow"].append(follow)
                rows["emit"].append(emit)
                rows["error"].append(None if res is not None else err or "failed")
                rows["attempts"].append(n)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("URL", pa.string()), ("follow", pa.list_(pa.string())), ("emit", pa.list_(pa.string())),
                ("error", pa.string()), ("attempts", pa.int32())]))

    return frontier.select("URL").distinct().mapInArrow(run, EXPANDED)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def _records(extractor: Callable[[dict], object], payload: dict, columns: pa.Schema) -> pa.RecordBatch:
    """What ``extractor`` finds in one payload, in the given columns; raises if it doesn't fit them."""
    found = extractor(payload) or []
    found = [dict(record) for record in (found if isinstance(found, list) else [found])]
    return pa.RecordBatch.from_pylist([{n: record.get(n) for n in columns.names} for record in found], schema=columns)


def _failed(payload: dict, error: Exception, columns: pa.Schema) -> pa.RecordBatch:
    row = {"URL": payload.get("URL"), "extract_error": f"{type(error).__name__}: {error}"}
    return pa.RecordBatch.from_pylist([{n: row.get(n) for n in columns.names}], schema=columns)


def _with_error(schema: T.StructType, keep_errors: bool) -> T.StructType:
    return T.StructType(schema.fields + ([T.StructField("extract_error", T.StringType())] if keep_errors else []))


def custom_extract(payloads: DataFrame, extractor: Callable[[dict], object], schema: T.StructType,
                   keep_errors: bool = False) -> DataFrame:
    """Flat-map each payload row (a dict) through ``extractor`` into zero, one or
    many records of ``schema``. A falsy result emits nothing; an exception
    loses only that payload (with ``keep_errors`` it emits one row holding only
    ``URL`` and ``extract_error``)."""
    out_schema = _with_error(schema, keep_errors)
    arrow = _arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                try:
                    rows.append(_records(extractor, r, arrow))
                except Exception as exc:  # this payload only, also if its result doesn't fit the columns
                    if keep_errors:
                        rows.append(_failed(r, exc, arrow))
            yield from pa.Table.from_batches(rows, schema=arrow).combine_chunks().to_batches()

    return payloads.mapInArrow(run, out_schema)


def register_extractor(spark: SparkSession, name: str, extractor: Callable[[dict], object], schema: T.StructType,
                       keep_errors: bool = False) -> None:
    """Make ``extractor`` a table function that SQL queries of this session call by ``name``.

    The function takes the columns that the extractor reads as named arguments::

        SELECT found.* FROM payloads p, LATERAL paragraphs(URL => p.URL, content => p.content) found

    It gives the rows that :func:`custom_extract` gives for the same payloads, and
    treats falsy results and exceptions alike.
    """
    out_schema = _with_error(schema, keep_errors)
    arrow = _arrow_schema(out_schema)

    class Extractor:
        def eval(self, **payload):
            row = {n: bytes(v) if isinstance(v, bytearray) else v for n, v in payload.items()}
            try:
                found = _records(extractor, row, arrow)
            except Exception as exc:
                if not keep_errors:
                    return
                found = _failed(row, exc, arrow)
            yield from zip(*(c.to_pylist() for c in found.columns))

    spark.udtf.register(name, F.udtf(Extractor, returnType=out_schema))


PAIR_FIELDS = T.StructType([
    T.StructField("source_text", T.StringType()),
    T.StructField("target_text", T.StringType()),
    T.StructField("source_lang", T.StringType()),
    T.StructField("target_lang", T.StringType()),
    T.StructField("quality_score", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("alignment_info", T.MapType(T.StringType(), T.StringType())),
])

_HOOK_OUT = T.StructType([
    T.StructField("URL", T.StringType()),
    T.StructField("fallback", T.BooleanType()),
    T.StructField("pairs", T.ArrayType(PAIR_FIELDS)),
    T.StructField("hook_error", T.StringType()),
])


def _pair(d: dict, source_lang: str, target_lang: str) -> dict:
    return {
        "source_text": d.get("source_text"), "target_text": d.get("target_text"),
        "source_lang": d.get("source_lang") or source_lang, "target_lang": d.get("target_lang") or target_lang,
        "quality_score": d.get("quality_score"), "category": d.get("category", d.get("domain")),
        "alignment_info": {str(k): str(v) for k, v in (d.get("alignment_info") or {}).items()} or None,
    }


def custom_pair_extract(payloads: DataFrame, pair_fn: Callable[[dict], list | None],
                        source_lang: str = "en", target_lang: str = "ka") -> tuple[DataFrame, DataFrame]:
    """Apply ``pair_fn(row) -> list of pair dicts or None`` to each payload.

    Returns ``(pairs, fallback)``: one row per returned pair, stamped with the
    payload's URL and numbered from 0 (``domain`` is read as ``category``); and
    the URLs for which the hook returned None, which go to the article
    extractor instead. An empty list yields nothing and does not fall back.
    """
    arrow = _arrow_schema(_HOOK_OUT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                try:
                    found = pair_fn(r)
                    pairs = None if found is None else [_pair(dict(p), source_lang, target_lang) for p in found]
                    row = pa.RecordBatch.from_pylist(
                        [{"URL": r.get("URL"), "fallback": found is None, "pairs": pairs, "hook_error": None}], schema=arrow)
                except Exception as exc:  # this payload only, also if its result doesn't fit the columns
                    row = pa.RecordBatch.from_pylist([{"URL": r.get("URL"), "fallback": False, "pairs": None,
                                                       "hook_error": f"{type(exc).__name__}: {exc}"}], schema=arrow)
                rows.append(row)
            yield from pa.Table.from_batches(rows, schema=arrow).combine_chunks().to_batches()

    out = payloads.mapInArrow(run, _HOOK_OUT)
    pairs = (out.filter(~F.col("fallback") & F.col("pairs").isNotNull())
             .select("URL", F.posexplode("pairs").alias("item_index", "p"))
             .select("URL", F.col("item_index").cast("int"), "p.*"))
    fallback = out.filter(F.col("fallback")).select("URL")
    return pairs, fallback


#: Reject reason of a payload whose pair function returned None.
TO_ARTICLES = "left to the article extractor"


def _finder(function: Callable[[dict], object], to_item: Callable[[int, dict], dict], item: str, on_none: str):
    """A column function (URL, content, format, site) -> (reason, items) around a caller's function."""
    kind = T.StructType.fromDDL(f"reason string, items array<struct<{item}>>")

    @F.arrow_udf(kind)
    def find(urls: pa.Array, contents: pa.Array, formats: pa.Array, sites: pa.Array) -> pa.Array:
        arrow, rows = pa.struct(list(_arrow_schema(kind))), []
        for values in zip(*(a.to_pylist() for a in (urls, contents, formats, sites))):
            try:
                found = function(dict(zip(("URL", "content", "format", "site"), values)))
                records = found if isinstance(found, list) else [] if found is None else [found]
                items = [to_item(i, dict(r)) for i, r in enumerate(records)]
                row = {"reason": on_none if found is None else None, "items": items}
                pa.array([row], arrow)  # a value that doesn't fit its column costs this payload only
            except Exception as exc:
                row = {"reason": f"{type(exc).__name__}: {exc}", "items": []}
            rows.append(row)
        return pa.array(rows, arrow)

    return find


def article_finder(extractor: Callable[[dict], object]):
    """Wrap ``extractor(payload) -> record, list of records or None`` for extraction runs.

    A payload is a dict of URL, content, format and site. A record may have
    ``header``, ``text``, ``category`` (a list) and ``time``, which is text in the
    site's time pattern. None rejects the payload; so does an exception or a
    malformed record.
    """
    def item(i: int, r: dict) -> dict:
        return {"item_index": i, "header": r.get("header"), "body_html": None, "body_md": r.get("text"),
                "category": r.get("category"), "time_str": r.get("time")}

    return _finder(extractor, item, "item_index:int,header:string,body_html:string,body_md:string,"
                                    "category:array<string>,time_str:string", "no_articles")


def pair_finder(pair_fn: Callable[[dict], object]):
    """Wrap ``pair_fn(payload) -> list of pair dicts or None`` for extraction runs."""
    def item(i: int, r: dict) -> dict:
        return {"item_index": i, "source_text": r.get("source_text"), "target_text": r.get("target_text"),
                "quality_score": r.get("quality_score"), "category": r.get("category", r.get("domain"))}

    return _finder(pair_fn, item, "item_index:int,source_text:string,target_text:string,quality_score:double,category:string",
                   TO_ARTICLES)
