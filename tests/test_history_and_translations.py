"""Page history and learned word lists on small made-up rows, against plain Python."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from corpusmill.operators import history
from corpusmill.operators.translations import word_translations


def test_changes_of_a_page_polled_over_many_ranges_of_runs(spark, monkeypatch):
    monkeypatch.setattr(history, "RUNS", 10)
    rng, start, rows = random.Random(4), datetime(2024, 1, 1), []
    for url, runs in (("feed", 200), ("rare", 3), ("failed", 2)):
        for run in rng.sample(range(200), runs):
            for _ in range(rng.randint(1, 3)):  # several contents of one run, often at the same moment
                body = None if url == "failed" else rng.choice([b"", b"a", b"b", b"a\0", b"\xff"])
                rows.append((url, body, rng.choice([None, "", "HTTP 500"]), run, start + timedelta(seconds=rng.randint(0, 1))))
    best = {}
    for url, body, error, run, at in rows:
        if body is not None and not error:
            best[url, run] = max(best.get((url, run), (at, body)), (at, body))
    want = {}
    for url in {u for u, _ in best}:
        runs = sorted(r for u, r in best if u == url)
        changed = [b for a, b in zip(runs, runs[1:]) if best[url, a][1] != best[url, b][1]]
        want[url] = (len(runs), len(changed), changed)
    table = spark.createDataFrame(rows * 2, "URL string, content binary, error string, batch_id bigint, fetched_at timestamp_ntz")
    assert {r.URL: (r.runs, r.changes, r.changed_runs) for r in history.content_changes(table).collect()} == want


def test_word_list_matches_plain_expectation_maximisation(spark, tmp_path):
    rng = random.Random(6)
    lexicon = {w: w[::-1].upper() for w in ("house", "red", "big", "dog", "the", "sees")}
    texts = []
    for _ in range(60):
        words = rng.choices(list(lexicon), k=rng.randint(1, 6))
        texts.append((" ".join(words), " \n".join(rng.sample([lexicon[w] for w in words], len(words)))))
    odd = [texts[0], ("same", "same"), (None, "X"), ("x", None), ("", "X"), ("  ", "X"), ("x", " ")]
    split = [(s.split(), t.split()) for s, t in sorted(set(texts))]
    likely = defaultdict(lambda: 1.0)
    for _ in range(5):
        count = Counter()
        for source, target in split:
            for t in target:
                whole = sum(likely[s, t] for s in source)
                for s in source:
                    count[s, t] += likely[s, t] / whole
        total = Counter()
        for (s, _), n in count.items():
            total[s] += n
        likely = {(s, t): n / total[s] for (s, t), n in count.items()}
    got = {(r.source_word, r.target_word): r.probability for r in word_translations(
        spark.createDataFrame(texts + odd, "source string, target string"), str(tmp_path / "work")).collect()}
    assert got.keys() == likely.keys() and all(abs(got[k] - p) < 1e-9 for k, p in likely.items())
    assert all(max((p, t) for (s, t), p in got.items() if s == w)[1] == lexicon[w] for w in lexicon)


def test_word_list_is_the_same_when_frequent_words_are_dealt_to_several_tasks(spark, tmp_path):
    rng = random.Random(8)
    texts = [(" ".join(["the", *rng.choices("abcdef", k=4)]), " ".join(["THE", *rng.choices("ABCDEF", k=3)])) for _ in range(50)]
    rows = spark.createDataFrame(texts, "source string, target string")
    one, many = ({(r.source_word, r.target_word): r.probability for r in word_translations(rows, str(tmp_path / str(n)), per_task=n).collect()}
                 for n in (10_000, 20))
    assert one.keys() == many.keys() and all(abs(many[k] - p) < 1e-9 for k, p in one.items())
