"""Translation mode: pairs where a payload has them, else articles."""

import json

from corpusmill.plans import extract as X

PAIR = ["URL", "item_index", "source_text", "target_text", "quality_score"]
ARTICLE = ["URL", "item_index", "header", "text", "category", "time"]


def rows(df, columns):
    return sorted(map(repr, df.select(*columns).collect()))


def test_stored_payloads_give_the_rows_of_the_single_extractors(spark, tables):
    got = X.translation_mode_run(spark, tables).cache()
    articles, pairs = got.where("kind = 'article'"), got.where("kind = 'pair'")
    assert rows(articles, ARTICLE) == rows(X.extract_articles_run(spark, tables), ARTICLE)
    assert rows(pairs, PAIR) == rows(X.extract_pairs_run(spark, tables), PAIR)
    assert pairs.where("source_lang != 'en' or target_lang != 'ka' or header is not null or category is not null").isEmpty()
    assert pairs.count() and articles.count() and not pairs.where("domain is not null").isEmpty()


ARTICLE_PAGE = "<div class=title>T</div><div id=nw_txt><p>body words</p></div>"
#: Made-up payloads: what they hold decides, not the site they come from.
PAYLOADS = {
    "https://news.example/1": ("html", ARTICLE_PAGE),
    "https://news.example/2": ("html", ARTICLE_PAGE + "<table class='a translation-table'><tr><td>one</td><td>ერთი</td></tr></table>"),
    "https://news.example/3": ("html", ARTICLE_PAGE + "<table class=translation-table></table>"),
    "https://news.example/4": ("html", "<p>about translation-table</p>" + ARTICLE_PAGE),
    "https://news.example/5": ("json", json.dumps({"translations": [{"en": "two", "ka": "ორი", "domain": "d"}]})),
    "https://news.example/6": ("json", json.dumps([{"translations": []}])),
    "https://other.example/7": ("text", "EN: three\nKA: სამი"),
    "https://files.example/8": ("pdf", "%PDF"),
}
