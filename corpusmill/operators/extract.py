"""Extraction: payload table -> articles or translation pairs.

Each URL's *current* payload is its greatest (batch_id, fetched_at, content)
among rows whose error is null or ''; it is found with a partially aggregated
``max`` over a struct, so a polled URL with thousands of payloads never lands
whole in one task. The site, and with it the extractor, comes from the URL's
host through a join with the site profile table.

JSON is parsed in the JVM as VARIANT, which tells a missing key from a JSON
null. HTML goes through Arrow-batched Python (``html.parser``). Every payload
that yields nothing gets a reject row ``(URL, batch_id, reason)`` instead of
silently disappearing, so it stays visible and pending.

Reject reasons, first applicable wins: ``bad_encoding`` (not UTF-8),
``bad_json`` (not one JSON object; a listing without a ``data`` list),
``empty_payload`` (too few top-level keys), ``null_field`` (a required field is
JSON null), ``no_elements`` (empty listing), ``no_body`` (HTML without body).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions import html_udfs as hu
from corpusmill.functions import text as tx
from corpusmill.functions.timeparse import parse_time
from corpusmill.operators import hooks
from corpusmill.sources.tables import ARTICLES, PAIRS, conform

ARTICLE_EXTRACTORS = ("article_html", "article_json", "listing_json")
PAIR_EXTRACTORS = ("pairs_json", "pairs_html", "pairs_text")
MIN_KEYS = {"article_json": 1, "listing_json": 2}


def of_sites(payloads: DataFrame, sites: DataFrame, extractors=None) -> DataFrame:
    """The payloads of the given sites, or of those with one of ``extractors``.

    Applied before payloads are grouped by URL, so that the bytes of other sites
    are never shuffled.
    """
    wanted = sites if extractors is None else sites.filter(F.col("extractor").isin(*extractors))
    return (payloads.withColumn("_host", tx.url_host("URL"))
            .join(wanted.select(F.col("host").alias("_host")), on="_host", how="left_semi").drop("_host"))


def current_payloads(payloads: DataFrame) -> DataFrame:
    """One row per URL: its current payload among rows with error null or ''."""
    ok = payloads.filter(F.col("error").isNull() | (F.col("error") == ""))
    best = ok.groupBy("URL").agg(F.max(F.struct("batch_id", "fetched_at", "content", "format")).alias("_p"))
    return best.select("URL", "_p.batch_id", "_p.fetched_at", "_p.content", "_p.format")


def with_site(df: DataFrame, sites: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the site profile selected by the exact host of ``URL``."""
    prof = sites.select("host", "site", "extractor", "time_pattern")
    return df.withColumn("host", tx.url_host("URL")).join(prof, on="host", how=how)


def _decoded(df: DataFrame) -> DataFrame:
    s = F.col("content").cast("string")
    return (df.withColumn("_valid", F.coalesce(F.is_valid_utf8(s), F.lit(False)))
              .withColumn("_s", F.when(F.col("_valid"), s)))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that is computed once for each row.

    Spark moves a filter on a column before the step that makes it, and repeats
    the work there. It doesn't move filters before an explode.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def json_value(text: Column) -> Column:
    """The text's JSON value, null unless the text is exactly one.

    The parser stops after the first value. It therefore gets a list of the text
    and a number that depends on it, which only comes back as the second of two
    items if the text is one whole value.
    """
    check = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    items = F.array(F.try_variant_get(both, "$", "array<variant>"))
    # A list of one item binds the parsed list to a name, so that the text is parsed once.
    return F.transform(items, lambda two: F.when(
        (F.size(two) == 2) & (F.try_variant_get(F.get(two, F.lit(1)), "$", "bigint") == check), F.get(two, F.lit(0))))[0]


def json_payloads(df: DataFrame) -> DataFrame:
    """Add each payload's JSON object and its number of distinct top-level keys.

    Of repeated keys the last one counts. Spark's parser only allows them by a
    session setting, which this turns on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    d = _once(_decoded(df), "_v", json_value(F.col("_s")))
    return (d.withColumn("_obj", F.try_variant_get("_v", "$", "map<string,variant>"))
             .withColumn("_nkeys", F.size(F.map_keys("_obj"))))


def _get(v: str | Column, path: str, t: str = "string") -> Column:
    return F.try_variant_get(F.col(v) if isinstance(v, str) else v, path, t)


def _is_json_null(v: str | Column, path: str) -> Column:
    return F.is_variant_null(_get(v, path, "variant"))


def _item(idx, header, body_html, body_md, category, time_str) -> Column:
    return F.struct(
        F.lit(idx).cast("int").alias("item_index") if isinstance(idx, int) else idx.cast("int").alias("item_index"),
        header.cast("string").alias("header"),
        body_html.cast("string").alias("body_html"),
        body_md.cast("string").alias("body_md"),
        category.cast("array<string>").alias("category"),
        time_str.cast("string").alias("time_str"),
    )


_ITEMS_TYPE = "array<struct<item_index:int,header:string,body_html:string,body_md:string,category:array<string>,time_str:string>>"


def _no_items() -> Column:
    return F.array().cast(_ITEMS_TYPE)


def _json_articles(df: DataFrame) -> DataFrame:
    j = json_payloads(df)
    reason = (F.when(~F.col("_valid"), "bad_encoding")
              .when(F.col("_obj").isNull(), "bad_json")
              .when(F.col("_nkeys") < MIN_KEYS["article_json"], "empty_payload")
              .when(_is_json_null("_v", "$.fulltext") | _is_json_null("_v", "$.categories"), "null_field"))
    cats = _get("_v", "$.categories", "array<variant>")
    category = F.when(_get("_v", "$.categories", "variant").isNull(), F.array().cast("array<string>")).otherwise(
        F.coalesce(F.transform(cats, lambda c: F.try_variant_get(c, "$.title", "string")),
                   F.array().cast("array<string>")))
    item = _item(0, _get("_v", "$.title"), F.coalesce(_get("_v", "$.fulltext"), F.lit("")), F.lit(None),
                 category, _get("_v", "$.pub_dt"))
    return j.withColumn("_reason", reason).withColumn("_items", F.when(reason.isNull(), F.array(item)).otherwise(_no_items()))


def _json_listings(df: DataFrame) -> DataFrame:
    j = json_payloads(df)
    data = _get("_v", "$.data", "array<variant>")
    reason = (F.when(~F.col("_valid"), "bad_encoding")
              .when(F.col("_obj").isNull() | data.isNull(), "bad_json")
              .when(F.col("_nkeys") < MIN_KEYS["listing_json"], "empty_payload")
              .when(F.exists(data, lambda e: F.is_variant_null(F.try_variant_get(e, "$.text", "variant"))), "null_field")
              .when(F.size(data) == 0, "no_elements"))
    items = F.transform(data, lambda e, i: _item(
        i, F.try_variant_get(e, "$.title", "string"),
        F.coalesce(F.try_variant_get(e, "$.text", "string"), F.lit("")), F.lit(None),
        F.lit(None), F.try_variant_get(e, "$.publish_date", "string")))
    return j.withColumn("_reason", reason).withColumn("_items", F.when(reason.isNull(), items).otherwise(_no_items()))


def _html_articles(df: DataFrame, selectors: dict | None = None) -> DataFrame:
    d = _once(_decoded(df), "_page", hu.article_page(F.col("_s"), **(selectors or {})))
    reason = F.when(~F.col("_valid"), "bad_encoding").when(~F.col("_page.has_body"), "no_body")
    item = _item(0, F.coalesce(F.col("_page.title"), F.lit("Unknown Title")), F.lit(None), F.col("_page.body"),
                 F.lit(None), tx.strip_ws(F.col("_page.date_text")))
    return d.withColumn("_reason", reason).withColumn("_items", F.when(reason.isNull(), F.array(item)).otherwise(_no_items()))


_BRANCHES = {"article_json": _json_articles, "listing_json": _json_listings, "article_html": _html_articles}


def _kept(df: DataFrame, *more: str) -> list[str]:
    """The payload columns that parsing keeps, with the last run's reject reason if there is one."""
    return ["URL", "batch_id", "fetched_at", "content", "format", "site", "extractor", *more,
            *[c for c in ("last_error",) if c in df.columns]]


def _by_name(extractors, custom: dict | None) -> dict:
    return {name: name for name in extractors} | (custom or {})


def _custom(df: DataFrame, find, items_type: str) -> DataFrame:
    found = find("URL", "content", "format", "site")
    return (_once(df, "_found", found).withColumn("_reason", F.col("_found.reason"))
            .withColumn("_items", F.coalesce("_found.items", F.array()).cast(items_type)))


def parse_articles(current_with_site: DataFrame, extractors=ARTICLE_EXTRACTORS, custom: dict | None = None,
                   selectors: dict | None = None) -> DataFrame:
    """Per current payload of an article site: ``_reason`` (null when it yields
    articles) and ``_items``, the articles before Markdown and time parsing.

    ``custom`` maps further extractor names of the site profiles to a function
    (see :func:`corpusmill.operators.hooks.article_finder`) or to the name of a
    built-in extractor. ``selectors`` are the page elements of HTML articles.
    """
    keep = _kept(current_with_site, "time_pattern")
    parts = []
    for name, how in _by_name(extractors, custom).items():
        branch = current_with_site.filter(F.col("extractor") == name).select(*keep)
        if callable(how):
            branch = _custom(branch, hooks.article_finder(how), _ITEMS_TYPE)
        else:
            branch = _html_articles(branch, selectors) if how == "article_html" else _BRANCHES[how](branch)
        parts.append(branch.select(*keep, "_reason", "_items"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_pass(parsed: DataFrame, item_type: str) -> DataFrame:
    """Explode the parsed payloads once into item rows and reject rows: a
    payload with a reason yields one row with null item fields, or none if the
    last run rejected it for the same reason."""
    reject_item = F.array(F.lit(None).cast(item_type[len("array<"):-1]))
    if "last_error" in parsed.columns:
        # Not a filter: Spark would move it before the parsing and parse twice.
        reject_item = F.when(~F.col("_reason").eqNullSafe(F.col("last_error")), reject_item)
    return parsed.select(
        "URL", "batch_id", "fetched_at", "site", "content", "format", "_reason", *(
            ["time_pattern"] if "time_pattern" in parsed.columns else []),
        F.explode(F.when(F.col("_reason").isNull(), F.col("_items")).otherwise(reject_item)).alias("it"))


def article_stage_rows(parsed: DataFrame) -> DataFrame:
    """Articles and reject rows of :func:`parse_articles` output in one pass,
    in the stage schema plus ``site``, ``payload_batch_id``, ``payload_fetched_at``.

    Reject rows carry ``error`` = reason, the payload bytes in ``raw`` and null
    article fields.
    """
    rows = _one_pass(parsed, _ITEMS_TYPE)
    ok = F.col("_reason").isNull()
    text = F.when(ok, F.coalesce(F.col("it.body_md"), hu.markdown(F.col("it.body_html"))))
    out = rows.select(
        "URL", F.col("it.item_index").alias("item_index"), F.col("content").alias("raw"),
        F.when(ok, F.col("format")).alias("format"),
        F.col("it.header").alias("header"), text.alias("text"), F.col("it.category").alias("category"),
        parse_time(F.col("it.time_str"), F.col("time_pattern")).alias("time"),
        F.col("_reason").alias("error"), "site", "batch_id", "fetched_at",
    )
    return conform(out, ARTICLES, {"site": "site", "batch_id": "payload_batch_id", "fetched_at": "payload_fetched_at"})


def articles_from_parsed(parsed: DataFrame) -> DataFrame:
    """Article rows (the stage schema plus ``site``) from :func:`parse_articles` output."""
    return article_stage_rows(parsed).filter(F.col("error").isNull())


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("_reason").isNotNull()).select("URL", "batch_id", F.col("_reason").alias("reason"))


def extract_articles(payloads: DataFrame, sites: DataFrame, extractors=ARTICLE_EXTRACTORS) -> tuple[DataFrame, DataFrame]:
    """(articles, rejects) from the current payloads of the article sites."""
    wanted = of_sites(payloads, sites, extractors)
    parsed = parse_articles(with_site(current_payloads(wanted), sites), extractors)
    return articles_from_parsed(parsed), rejects_from_parsed(parsed)


# Translation pairs -----------------------------------------------------------

def _pair(idx, src, tgt, quality, category) -> Column:
    return F.struct(idx.cast("int").alias("item_index"), src.cast("string").alias("source_text"),
                    tgt.cast("string").alias("target_text"), quality.cast("double").alias("quality_score"),
                    category.cast("string").alias("category"))


_PAIRS_TYPE = "array<struct<item_index:int,source_text:string,target_text:string,quality_score:double,category:string>>"


def _no_pairs() -> Column:
    return F.array().cast(_PAIRS_TYPE)


def _pairs_json(df: DataFrame, src: str, tgt: str) -> DataFrame:
    j = json_payloads(df)
    tr = _get("_v", "$.translations", "array<variant>")
    reason = (F.when(~F.col("_valid"), "bad_encoding")
              .when(F.col("_obj").isNull() | tr.isNull(), "bad_json"))
    items = F.transform(tr, lambda e, i: _pair(
        i, F.try_variant_get(e, f"$.{src}", "string"), F.try_variant_get(e, f"$.{tgt}", "string"),
        F.try_variant_get(e, "$.quality", "double"), F.try_variant_get(e, "$.domain", "string")))
    return j.withColumn("_reason", reason).withColumn("_items", F.when(reason.isNull(), items).otherwise(_no_pairs()))


def _pairs_html(df: DataFrame, src: str, tgt: str) -> DataFrame:
    d = _once(_decoded(df), "_rows", hu.translation_table(F.col("_s")))
    reason = F.when(~F.col("_valid"), "bad_encoding")
    items = F.transform("_rows", lambda r, i: _pair(i, r["source_text"], r["target_text"], F.lit(None), F.lit(None)))
    return d.withColumn("_reason", reason).withColumn("_items", F.when(reason.isNull(), items).otherwise(_no_pairs()))


def marker_pairs(text: Column, src_marker: str = "EN:", tgt_marker: str = "KA:") -> Column:
    """Pairs of a line starting with ``src_marker`` directly followed by a line
    starting with ``tgt_marker``; marker text removed and whitespace trimmed."""
    # A list of one item binds the lines to a name, so that they are split once.
    return F.transform(F.array(F.split(text, "\n")), lambda lines: _marked(lines, src_marker, tgt_marker))[0]


def _marked(lines: Column, src_marker: str, tgt_marker: str) -> Column:
    n = F.size(lines)
    starts = F.filter(F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
                      lambda j: F.get(lines, j).startswith(src_marker) & F.coalesce(
                          F.get(lines, j + 1).startswith(tgt_marker), F.lit(False)))
    starts = F.when(n >= 2, starts).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda j, i: _pair(
        i, tx.strip_ws(F.substring(F.get(lines, j), len(src_marker) + 1, 1 << 30)),
        tx.strip_ws(F.substring(F.get(lines, j + 1), len(tgt_marker) + 1, 1 << 30)), F.lit(None), F.lit(None)))


def _pairs_text(df: DataFrame, src: str, tgt: str) -> DataFrame:
    d = _decoded(df)
    reason = F.when(~F.col("_valid"), "bad_encoding")
    items = marker_pairs(F.col("_s"), f"{src.upper()}:", f"{tgt.upper()}:")
    return d.withColumn("_reason", reason).withColumn("_items", F.when(reason.isNull(), items).otherwise(_no_pairs()))


_PAIR_BRANCHES = {"pairs_json": _pairs_json, "pairs_html": _pairs_html, "pairs_text": _pairs_text}


def by_pair_form(current_with_site: DataFrame) -> DataFrame:
    """Name the pair extractor of every payload that has a pair form, whatever its site.

    That is text, a JSON object with a ``translations`` list, and HTML with a translation
    table, with pairs in them or not. Other payloads keep the extractor of their site if it
    finds articles, and have none otherwise.
    """
    d = json_payloads(current_with_site)
    page = F.when((F.col("format") == "html") & F.col("_valid"), F.col("_s"))
    listed = (F.col("format") == "json") & F.col("_obj").isNotNull() & _get("_v", "$.translations", "array<variant>").isNotNull()
    form = (F.when(F.col("format") == "text", "pairs_text").when(listed, "pairs_json")
            .when(F.col("_table"), "pairs_html")
            .when(F.col("extractor").isin(*ARTICLE_EXTRACTORS), F.col("extractor")))
    return d.withColumn("_table", hu.has_translation_table(page)).withColumn("extractor", form).select(*current_with_site.columns)


def without_extractor(current_with_site: DataFrame) -> DataFrame:
    """The payloads that no extractor reads, as rejects in the form of :func:`parse_articles`."""
    return (current_with_site.filter(F.col("extractor").isNull()).select(*_kept(current_with_site, "time_pattern"))
            .withColumn("_reason", F.lit("no_extractor")).withColumn("_items", _no_items()))


def parse_pairs(current_with_site: DataFrame, extractors=PAIR_EXTRACTORS, src: str = "en", tgt: str = "ka",
                custom: dict | None = None) -> DataFrame:
    """Like :func:`parse_articles`, for pair sites. A ``custom`` function that
    returns None leaves the payload to the article extractor, with the reason
    ``hooks.TO_ARTICLES``."""
    keep = _kept(current_with_site)
    parts = []
    for name, how in _by_name(extractors, custom).items():
        branch = current_with_site.filter(F.col("extractor") == name).select(*keep)
        branch = _custom(branch, hooks.pair_finder(how), _PAIRS_TYPE) if callable(how) else _PAIR_BRANCHES[how](branch, src, tgt)
        parts.append(branch.select(*keep, "_reason", "_items"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pair_stage_rows(parsed: DataFrame, src: str = "en", tgt: str = "ka") -> DataFrame:
    """Pairs and reject rows of :func:`parse_pairs` output in one pass."""
    rows = _one_pass(parsed, _PAIRS_TYPE)
    ok = F.col("_reason").isNull()
    out = rows.select(
        "URL", F.col("it.item_index").alias("item_index"), F.col("it.source_text").alias("source_text"),
        F.col("it.target_text").alias("target_text"),
        F.when(ok, F.lit(src)).alias("source_lang"), F.when(ok, F.lit(tgt)).alias("target_lang"),
        F.col("it.quality_score").alias("quality_score"), F.col("it.category").alias("category"),
        F.col("_reason").alias("error"), "site", "batch_id", "fetched_at",
    )
    return conform(out, PAIRS, {"site": "site", "batch_id": "payload_batch_id", "fetched_at": "payload_fetched_at"})


def pairs_from_parsed(parsed: DataFrame, src: str = "en", tgt: str = "ka") -> DataFrame:
    return pair_stage_rows(parsed, src, tgt).filter(F.col("error").isNull())


def extract_pairs(payloads: DataFrame, sites: DataFrame, extractors=PAIR_EXTRACTORS,
                  src: str = "en", tgt: str = "ka") -> tuple[DataFrame, DataFrame]:
    """(pairs, rejects) from the current payloads of the pair sites."""
    wanted = of_sites(payloads, sites, extractors)
    parsed = parse_pairs(with_site(current_payloads(wanted), sites), extractors, src, tgt)
    return pairs_from_parsed(parsed, src, tgt), rejects_from_parsed(parsed)
